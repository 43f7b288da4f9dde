"""Deliver and retry outbox notifications, recording a receipt for each attempt."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.operators.rows import union_by_name
from dockpulse.plans.notifications import ALL_CHANNELS, Channels
from dockpulse.schemas import INT, LONG, STRING, make_struct
from dockpulse.sources import files, parquet, tables
from dockpulse.sources.chats import (
    MAX_ATTEMPTS,
    RATE_LIMITED,
    ChatClient,
    RecordedChatClient,
)
from dockpulse.sources.scratch import materialize
from dockpulse.sources.topics import Topic
from dockpulse.streaming.notifier import OUTBOX_SCHEMA, OUTBOX_TABLE, start_notifier
from dockpulse.streaming.runtime import StreamJob

RECEIPTS_TABLE = "receipts"
RECEIPTS_SCHEMA = make_struct(
    message_id=LONG,
    channel=STRING,
    attempt=INT,
    pause_seconds=LONG,
    http_status=INT,
    retry_after=INT,
    outcome=STRING,
)
UNDELIVERABLE_TABLE = "undeliverable"

ConsoleWriter = Callable[[str], None] | None

_NOTIFICATION_KEYS = ["message_id", "channel"]


def start_delivery(
    job: StreamJob, outbox: str, chats: ChatClient, console: ConsoleWriter = print
) -> StreamingQuery:
    """Print or post each outbox notification once and append the result to ``receipts``.

    Failed posts are recorded without failing the query. Receipts are written exactly once, but an
    interrupted batch prints and posts its notifications again on restart.

    Args:
        console: Callback for each console payload. Payloads are fetched to the driver one
            partition at a time. If ``None``, console notifications are skipped.
    """
    files.make_folder(job.spark, outbox)
    reader = job.spark.readStream.schema(OUTBOX_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", parquet.get_batch_bytes(job.spark))
    notifications = reader.parquet(outbox, recursiveFileLookup=True)
    return job.for_each_batch(
        notifications, partial(_deliver_batch, job, chats, console)
    )


def start_bot(
    job: StreamJob,
    alerts: Topic,
    channels: Channels,
    chats: ChatClient,
    console: ConsoleWriter = print,
) -> StreamingQuery:
    """Populate an outbox from the alert topic and deliver its notifications in a single job."""
    return start_notifier(
        job, alerts, channels, then=partial(_deliver_batch, job, chats, console)
    )


def retry_failed(
    spark: SparkSession,
    receipts_path: str,
    outbox: str,
    dead_letter_path: str,
    chats: ChatClient,
) -> DataFrame:
    """Retry transient delivery failures, up to five attempts in total.

    Missing responses, rate limits and server errors are retryable. The delay is the service's
    ``retry_after`` value, falling back to exponential backoff from two seconds. Each attempt
    appends a receipt, and pending retries are derived from receipts alone, so an interrupted run
    resumes and rerunning a completed one posts nothing.

    Args:
        dead_letter_path: Table for notifications that were rejected or exhausted their retries,
            including their payloads.

    Returns:
        Each notification whose first attempt failed, with a final outcome of ``sent``,
        ``rejected`` or ``gave_up``.
    """
    payloads = parquet.read_folder(spark, outbox, OUTBOX_SCHEMA).select(
        *_NOTIFICATION_KEYS, "payload"
    )
    retry_after = col("retry_after")
    attempts = col("attempts")
    backoff = (
        when(retry_after >= 0, retry_after).otherwise(F.pow(2, attempts)).cast("long")
    )
    stored_receipts = parquet.read_folder(spark, receipts_path, RECEIPTS_SCHEMA)
    attempt_history = materialize(
        stored_receipts.filter("outcome = 'failed' OR attempt > 1"), "failed-posts"
    )
    while True:
        retryable = _summarize_attempts(attempt_history).filter(
            _is_retryable() & (attempts < MAX_ATTEMPTS)
        )
        retries = retryable.withColumns(
            {"attempt": attempts + 1, "pause_seconds": backoff}
        )
        new_receipts = _post_notifications(
            retries.join(payloads, _NOTIFICATION_KEYS), chats
        )
        load_name = f"retry-{uuid.uuid4().hex[:12]}"
        if not parquet.append_once(new_receipts, receipts_path, load_name):
            break
        attempt_history = attempt_history.unionByName(
            parquet.read_folder(
                spark, f"{receipts_path}/load={load_name}", RECEIPTS_SCHEMA
            )
        )

    outcome = (
        when(_is_retryable(), "gave_up")
        .when(_is_success(), "sent")
        .otherwise("rejected")
    )
    final_outcomes = _summarize_attempts(attempt_history).select(
        *_NOTIFICATION_KEYS,
        attempts,
        "http_status",
        outcome.alias("outcome"),
        "wait_seconds",
    )
    dead_letters = final_outcomes.filter(col("outcome") != "sent").join(
        payloads, _NOTIFICATION_KEYS
    )
    existing = parquet.read_folder(spark, dead_letter_path, dead_letters.schema)
    parquet.append_once(
        dead_letters.join(existing, _NOTIFICATION_KEYS, "left_anti"),
        dead_letter_path,
        load_name,
    )
    return final_outcomes


def _deliver_batch(
    job: StreamJob,
    chats: ChatClient,
    console: ConsoleWriter,
    batch: DataFrame,
    number: int,
) -> None:
    is_console = col("channel") == "console"
    first_attempts = batch.withColumns(
        {"attempt": lit(1), "pause_seconds": lit(0).cast("long")}
    )
    receipts = _post_notifications(first_attempts.filter(~is_console), chats)
    if console:
        for (payload,) in (
            first_attempts.filter(is_console).select("payload").toLocalIterator()
        ):
            console(payload)
        printed = first_attempts.filter(is_console).withColumn(
            "outcome", lit("printed")
        )
        receipts = union_by_name([receipts, printed]).select(*RECEIPTS_SCHEMA.names)
    parquet.append_once(receipts, job.path(RECEIPTS_TABLE), job.load_name(number))


def _post_notifications(notifications: DataFrame, chats: ChatClient) -> DataFrame:
    responses = chats.post(
        notifications.select(*_NOTIFICATION_KEYS, "payload", "attempt", "pause_seconds")
    )
    outcome = when(_is_success(), "sent").otherwise("failed")
    return responses.withColumn("outcome", outcome).select(*RECEIPTS_SCHEMA.names)


def _summarize_attempts(receipts: DataFrame) -> DataFrame:
    """Return the attempt count, latest response and total backoff time for each notification."""
    return receipts.groupBy(*_NOTIFICATION_KEYS).agg(
        F.max("attempt").alias("attempts"),
        *[
            max_by(name, "attempt").alias(name)
            for name in ("http_status", "retry_after")
        ],
        F.sum("pause_seconds").alias("wait_seconds"),
    )


def _is_success() -> Column:
    return col("http_status") < 400


def _is_retryable() -> Column:
    status = col("http_status")
    return status.isNull() | (status == RATE_LIMITED) | (status >= 500)


def _deliver_recorded(
    spark: SparkSession, data_dir: str
) -> tuple[StreamJob, str, ChatClient]:
    """Populate and deliver an outbox using recorded responses; return the job, outbox and client."""
    notifier, job = (
        StreamJob.one_off(spark, label) for label in ("notifier", "delivery")
    )
    start_notifier(
        notifier, tables.alert_topic(data_dir), ALL_CHANNELS
    ).awaitTermination()
    outbox = notifier.path(OUTBOX_TABLE)
    chats = RecordedChatClient(tables.chat_responses(spark, data_dir))
    start_delivery(job, outbox, chats, console=None).awaitTermination()
    return job, outbox, chats


@query
def deliver_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery receipts for all alerts, using recorded chat responses."""
    job, _, _ = _deliver_recorded(spark, data_dir)
    return job.read(RECEIPTS_TABLE, RECEIPTS_SCHEMA).drop("attempt", "pause_seconds")


@query
def retry_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each initially failed delivery, using recorded chat responses."""
    job, outbox, chats = _deliver_recorded(spark, data_dir)
    receipts_path = job.path(RECEIPTS_TABLE)
    dead_letter_path = job.path(UNDELIVERABLE_TABLE)
    return retry_failed(spark, receipts_path, outbox, dead_letter_path, chats)
