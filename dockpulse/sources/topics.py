"""Message topics backed by a Parquet directory or by Kafka.

Both backends expose the columns ``message_id``, ``received_at``, ``key`` and ``value``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft
from pyspark.sql.types import DataType, StructType

from dockpulse import schemas
from dockpulse.sources import files, parquet
from dockpulse.sources.sequence import IdSequence

KAFKA_RECORDS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file, or by a directory of files added in arrival order.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Intended for evenly sized files.
    """

    path: str
    files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the topic if it does not exist, so consumers can start before the first message."""
        files.make_folder(spark, self.path)

    def scan(self, spark: SparkSession, **extra_columns: DataType) -> DataFrame:
        """Read all retained messages, including the given extra columns written by the publisher."""
        schema = StructType(
            [*schemas.TOPIC_SCHEMA, *schemas.make_struct(**extra_columns)]
        )
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def read(self, spark: SparkSession, **extra_columns: DataType) -> DataFrame:
        """Like :meth:`scan`, but repartition small inputs to parallelize decoding."""
        return parquet.repartition_if_small(
            self.scan(spark, **extra_columns), self.path, "message_id"
        )

    def loads(self, spark: SparkSession) -> list[str]:
        """List the load directories written by :meth:`publish`, sorted by name."""
        names = [
            name
            for name in files.list_subfolders(spark, self.path)
            if name.startswith("load=")
        ]
        return [f"{self.path}/{name}" for name in names]

    def stream(self, spark: SparkSession, in_portions: bool) -> DataFrame:
        """Read the topic as a stream, limiting the micro-batch size if ``in_portions`` is set."""
        reader = spark.readStream.schema(schemas.TOPIC_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.path
            )
        rate_limit = (
            {"maxBytesPerTrigger": parquet.get_batch_bytes(spark)}
            if in_portions
            else {}
        )
        messages = reader.options(**rate_limit).parquet(self.path)
        return parquet.repartition_if_small(messages, self.path, "message_id")

    def publish(self, messages: DataFrame, load_name: str) -> None:
        """Append messages with a ``value`` and an optional ``key``, idempotently per ``load_name``.

        ``received_at`` defaults to the current timestamp. Extra columns are preserved.
        """
        defaults = {"received_at": current_timestamp(), "key": lit(None)}
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        binary_columns = {name: col(name).cast("binary") for name in ("key", "value")}
        records = messages.withColumns(missing_columns).withColumns(binary_columns)
        ids = IdSequence(messages.sparkSession, f"{self.path}/_next_id", "message_id")
        parquet.append_once(records, self.path, load_name, ids=ids)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires a session with the Spark Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are managed by the broker."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return from_kafka(
            spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def stream(self, spark: SparkSession, in_portions: bool) -> DataFrame:
        """Read the topic as a stream. By default, a new job starts from the earliest offsets.

        ``in_portions`` limits the offsets per trigger. The limit is split across partitions in
        proportion to their backlog.
        """
        max_offsets = KAFKA_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        rate_limit = {"maxOffsetsPerTrigger": max_offsets} if in_portions else {}
        reader = spark.readStream.format("kafka").options(
            **(rate_limit | self.consumer_options())
        )
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame, load_name: str) -> None:
        """Send messages with a ``value`` and an optional ``key``. Retried loads produce duplicates."""
        records = messages.select(
            *[c for c in ("key", "value") if c in messages.columns]
        )
        records.write.format("kafka").options(**self.producer_options()).save()

    def consumer_options(self) -> dict[str, str]:
        """Return the Kafka connector options for reading."""
        required_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {"startingOffsets": "earliest", **self.options, **required_options}

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka connector options for writing."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within each partition."""
    return records.select(
        (shiftleft("offset", 16) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        "key",
        "value",
    )


def topic_at(location: str) -> Topic:
    """Return the topic for a ``kafka://host:port/name?option=value`` URL or a filesystem path."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    url = urlsplit(location)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError("a Kafka location has the form kafka://host:port/topic")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))
