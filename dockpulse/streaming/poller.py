"""Poll the station feeds or the weather service at a fixed interval and log every response.

Requests are sent from the executors. Responses are stored unparsed: the ingest jobs stream from the
log, so a response that was parsed incorrectly can be reprocessed later.
"""

import datetime
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import StreamingQuery

from dockpulse.schemas import INT, LONG, STRING, TIMESTAMP, make_struct
from dockpulse.session import get_task_count
from dockpulse.sources import files, parquet
from dockpulse.sources.sequence import IdSequence
from dockpulse.streaming.runtime import StreamJob

FEEDS_SCHEMA = make_struct(feed_id=LONG, url=STRING)
REQUESTS_PER_TASK = 16
TIMEOUT_SECONDS = 20

_RESPONSE_SCHEMA = make_struct(
    feed_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

Response = tuple[int | None, str | None]


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the URLs to poll from a CSV file with the header ``feed_id,url``."""
    return spark.read.csv(
        path, FEEDS_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def http_get(url: str) -> Response:
    """Return the HTTP status and body for a URL; both are ``None`` if there is no response."""
    request = urllib.request.Request(url, headers={"User-Agent": "dockpulse"})
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_feeds(
    feeds: DataFrame, get: Callable[[str], Response] = http_get
) -> DataFrame:
    """Return one response per feed. Requests are sent each time the DataFrame is evaluated.

    URLs often contain an API key, so they are excluded from the output.
    """
    response_type = to_arrow_type(_RESPONSE_SCHEMA)

    def fetch_feed(feed: dict) -> tuple:
        status, body = get(feed["url"])
        return (
            feed["feed_id"],
            datetime.datetime.now(datetime.timezone.utc),
            status,
            body,
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                for row in pool.map(fetch_feed, batch.to_pylist()):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array([row], response_type)
                    )

    partitioned_feeds = feeds.repartition(get_task_count(feeds.sparkSession), "feed_id")
    return partitioned_feeds.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)


def start_poller(
    job: StreamJob,
    feeds: DataFrame,
    poll_log: str,
    get: Callable[[str], Response] = http_get,
) -> StreamingQuery:
    """Poll every feed once per trigger and append the responses to the poll log."""
    id_sequence = IdSequence(job.spark, f"{poll_log}/_next_id", "poll_id")

    def process_batch(_: DataFrame, batch_id: int) -> None:
        parquet.append_once(
            fetch_feeds(feeds, get), poll_log, job.load_name(batch_id), ids=id_sequence
        )

    files.make_folder(job.spark, poll_log)
    ticks = (
        job.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return job.for_each_batch(ticks, process_batch)
