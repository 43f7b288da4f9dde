"""Publish logged station feed and weather service responses to their topics.

Both jobs stream from a Parquet poll log. Checkpoints track which files have been published, so
a rerun processes only new files.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming import StreamingQuery

from dockpulse import schemas
from dockpulse.catalog import query
from dockpulse.plans.polls import (
    parse_station_polls,
    parse_weather_polls,
    extract_station_readings,
)
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import cached
from dockpulse.sources.topics import FolderTopic, Topic
from dockpulse.streaming.runtime import StreamJob

SKIPPED_TABLE = "skipped_polls"


def start_station_ingest(job: StreamJob, poll_log: str, topic: Topic) -> StreamingQuery:
    """Publish one message per place; write invalid polls to ``skipped_polls`` with a reason."""
    polls = parse_station_polls(
        _read_poll_stream(job.spark, poll_log, schemas.STATION_POLLS_SCHEMA)
    )

    def encode(valid_polls: DataFrame) -> DataFrame:
        lineage_columns = ["poll_id", "place_index"]
        return _messages(
            extract_station_readings(valid_polls),
            schemas.STATION_MESSAGE_SCHEMA,
            lineage_columns,
        )

    return _publish(job, polls, schemas.STATION_POLLS_SCHEMA, encode, topic)


def start_weather_ingest(job: StreamJob, poll_log: str, topic: Topic) -> StreamingQuery:
    """Publish one message per poll; write invalid polls to ``skipped_polls`` with a reason."""
    polls = parse_weather_polls(
        _read_poll_stream(job.spark, poll_log, schemas.WEATHER_POLLS_SCHEMA)
    )

    def encode(valid_polls: DataFrame) -> DataFrame:
        return _messages(valid_polls, schemas.WEATHER_MESSAGE_SCHEMA, ["poll_id"])

    return _publish(job, polls, schemas.WEATHER_POLLS_SCHEMA, encode, topic)


def _read_poll_stream(
    spark: SparkSession, poll_log: str, schema: StructType
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=parquet.get_batch_bytes(spark)
    )
    polls = reader.parquet(poll_log, recursiveFileLookup=True)
    return parquet.repartition_if_small(polls, poll_log, "poll_id")


def _messages(
    readings: DataFrame, schema: StructType, lineage_columns: Sequence[str]
) -> DataFrame:
    """Serialize readings as unkeyed JSON messages with ``received_at`` set to the poll timestamp.

    Folder topics also store the lineage columns and message fields, so readers can skip parsing.
    """
    value = to_json(struct(*schema.names), {"ignoreNullFields": "false"}).alias("value")
    return readings.select(
        value, col("fetched_at").alias("received_at"), *lineage_columns, *schema.names
    )


def _publish(
    job: StreamJob,
    polls: DataFrame,
    poll_schema: StructType,
    encode: Callable[[DataFrame], DataFrame],
    topic: Topic,
) -> StreamingQuery:
    is_invalid = col("reason").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_name = job.load_name(batch_id)
        with cached(batch):
            invalid_polls = batch.filter(is_invalid).select(
                *poll_schema.names, "reason"
            )
            publish = partial(
                topic.publish, encode(batch.filter(~is_invalid)), load_name
            )
            quarantine = partial(
                parquet.append_once, invalid_polls, job.path(SKIPPED_TABLE), load_name
            )
            run_concurrently(job.spark, [publish, quarantine])

    topic.create(job.spark)
    return job.for_each_batch(
        polls.withColumn("body", when(is_invalid, col("body"))), process_batch
    )


def _read_published_messages(
    spark: SparkSession,
    topic: FolderTopic,
    schema: StructType,
    **lineage_columns: DataType
) -> DataFrame:
    extra_columns = lineage_columns | {field.name: field.dataType for field in schema}
    return topic.scan(spark, **extra_columns).select(*extra_columns)


@query
def ingest_station_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged station feed responses and return the messages published to the topic."""
    job = StreamJob.one_off(spark, "station-ingest")
    topic = FolderTopic(job.path("station_messages"))
    start_station_ingest(
        job, tables.path(data_dir, "station_polls"), topic
    ).awaitTermination()
    lineage_columns = {"poll_id": schemas.LONG, "place_index": schemas.INT}
    return _read_published_messages(
        spark, topic, schemas.STATION_MESSAGE_SCHEMA, **lineage_columns
    )


@query
def ingest_weather_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged weather responses and return the messages published to the topic."""
    job = StreamJob.one_off(spark, "weather-ingest")
    topic = FolderTopic(job.path("weather_messages"))
    start_weather_ingest(
        job, tables.path(data_dir, "weather_polls"), topic
    ).awaitTermination()
    return _read_published_messages(
        spark, topic, schemas.WEATHER_MESSAGE_SCHEMA, poll_id=schemas.LONG
    )
