"""Chat clients that post notifications to live services or replay recorded responses.

Both clients take rows with ``message_id``, ``channel``, ``payload``, ``attempt`` (the attempt
number) and ``pause_seconds`` (the delay before sending). They add ``http_status``, which is null
if there was no response, and the service's ``retry_after`` hint.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from dockpulse.operators.rows import top_n_per_key
from dockpulse.schemas import INT, make_struct

MAX_ATTEMPTS = 5
RATE_LIMITED = 429

# HTTP status and Retry-After delay in seconds; either is None if unknown.
ChatResponse = tuple[int | None, int | None]

_RESPONSE_SCHEMA = make_struct(http_status=INT, retry_after=INT)
_TIMEOUT_SECONDS = 10
_MAX_CONCURRENT_REQUESTS = 32


def http_post(url: str, payload: str) -> ChatResponse:
    """POST a JSON payload. Errors are suppressed because their messages may leak the secret URL."""
    headers = {"Content-Type": "application/json", "User-Agent": "dockpulse"}
    try:
        request = urllib.request.Request(url, payload.encode(), headers)
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, None
    except urllib.error.HTTPError as error:
        delay = error.headers.get("Retry-After", "")
        return error.code, int(delay) if delay.isdecimal() and len(delay) < 10 else None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveChatClient:
    """A client for live chat services. One task per channel throttles posts to meet rate limits.

    Attributes:
        urls: Endpoint URL for each channel.
        posts_per_second: Rate limit per channel. Requests run concurrently, so a slow response
            does not reduce throughput.
        transport: Function that sends a single request.
    """

    urls: Mapping[str, str] = field(repr=False)
    posts_per_second: float = 1.0
    transport: Callable[[str, str], ChatResponse] = http_post

    def post(self, posts_df: DataFrame) -> DataFrame:
        """Add the response columns. Every evaluation sends the posts, so write the result once."""
        partition_id = array_position(
            lit(list(self.urls)).cast("array<string>"), col("channel")
        )
        partitioned_df = posts_df.repartitionById(
            len(self.urls) + 1, partition_id.cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("pause_seconds", "message_id")
        return sorted_df.mapInArrow(
            self._send, StructType([*posts_df.schema, *_RESPONSE_SCHEMA])
        )

    def _send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started_at = next_allowed_at = time.monotonic()
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                futures = []
                for post in batch.select(
                    ["channel", "payload", "pause_seconds"]
                ).to_pylist():
                    if url := self.urls.get(post["channel"]):
                        send_at = max(
                            next_allowed_at, started_at + post["pause_seconds"]
                        )
                        time.sleep(max(0, send_at - time.monotonic()))
                        next_allowed_at = time.monotonic() + 1 / self.posts_per_second
                    futures.append(
                        url and pool.submit(self.transport, url, post["payload"])
                    )
                responses = [
                    future.result() if future else (None, None) for future in futures
                ]
                for name, column in zip(_RESPONSE_SCHEMA.names, zip(*responses)):
                    batch = batch.append_column(name, pa.array(column, pa.int32()))
                yield batch


@dataclass(frozen=True)
class RecordedChatClient:
    """A replay client that never sends or sleeps: attempt n gets the nth recorded response."""

    responses: DataFrame

    def post(self, posts_df: DataFrame) -> DataFrame:
        """Add the response columns, which are null for attempts with no recorded response."""
        key_cols = ["message_id", "channel"]
        order_cols = ["responded_at", "response_id"]
        ranked_df = top_n_per_key(
            self.responses, key_cols, order_cols, MAX_ATTEMPTS, "attempt"
        )
        responses_df = ranked_df.select(*key_cols, "attempt", *_RESPONSE_SCHEMA.names)
        return posts_df.join(responses_df, [*key_cols, "attempt"], "left")


ChatClient = LiveChatClient | RecordedChatClient
