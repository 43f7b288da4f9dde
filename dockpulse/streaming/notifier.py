"""Write one formatted notification per alert and enabled channel to an outbox."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.plans.alerts import decode_alerts
from dockpulse.plans.notifications import (
    ALL_CHANNELS,
    CONSOLE_ONLY,
    Channels,
    notifications,
)
from dockpulse.schemas import DOUBLE, INT, LONG, STRING, TOPIC_SCHEMA, make_struct
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import cached
from dockpulse.sources.topics import Topic
from dockpulse.streaming.runtime import StreamJob

OUTBOX_TABLE = "outbox"
UNDECODABLE_TABLE = "undecodable_alerts"
OUTBOX_SCHEMA = make_struct(
    message_id=LONG,
    channel=STRING,
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    capacity=LONG,
    occupancy_rate=DOUBLE,
    payload=STRING,
)


def start_notifier(
    job: StreamJob,
    alerts: Topic,
    channels: Channels = CONSOLE_ONLY,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Populate ``outbox`` from the alert topic; write malformed messages to ``undecodable_alerts``.

    Each batch is written under its own load name, so restarts never lose or duplicate notifications.

    Args:
        then: Callback invoked with the notifications and batch ID after each batch is written.
    """
    is_decodable = col("readable")
    decoded = (
        decode_alerts(job.follow(alerts, any_order=True))
        .withColumn("readable", col("body").isNotNull())
        .withColumn("value", when(~is_decodable, col("value")))
        .drop("body", "event_time")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_name = job.load_name(batch_id)
        with cached(batch):
            outgoing = notifications(batch.filter(is_decodable), channels).select(
                *OUTBOX_SCHEMA.names
            )
            malformed = batch.filter(~is_decodable).select(*TOPIC_SCHEMA.names)
            write_outbox = partial(
                parquet.append_once, outgoing, job.path(OUTBOX_TABLE), load_name
            )
            quarantine = partial(
                parquet.append_once, malformed, job.path(UNDECODABLE_TABLE), load_name
            )
            run_concurrently(job.spark, [write_outbox, quarantine])
            if then:
                then(outgoing, batch_id)

    return job.for_each_batch(decoded, process_batch)


@query
def notify_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notifier on the alert topic with all channels enabled and return the outbox."""
    job = StreamJob.one_off(spark, "notifier")
    start_notifier(job, tables.alert_topic(data_dir), ALL_CHANNELS).awaitTermination()
    return job.read(OUTBOX_TABLE, OUTBOX_SCHEMA)
