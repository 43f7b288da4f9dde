"""Input tables in a data directory, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse import schemas
from dockpulse.sources.archive import ArchiveTable
from dockpulse.sources.parquet import repartition_if_small
from dockpulse.sources.topics import FolderTopic


def path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def station_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged station feed responses from the data directory."""
    return read_station_polls_at(spark, path(data_dir, "station_polls"))


def read_station_polls_at(spark: SparkSession, location: str) -> DataFrame:
    """Read the logged station feed responses from the given location."""
    polls_df = spark.read.schema(schemas.STATION_POLLS_SCHEMA).parquet(location)
    return repartition_if_small(polls_df, location, "poll_id")


def station_topic(data_dir: str) -> FolderTopic:
    """Return the topic for station readings."""
    return FolderTopic(path(data_dir, "station_messages"))


def weather_topic(data_dir: str) -> FolderTopic:
    """Return the topic for weather readings."""
    return FolderTopic(path(data_dir, "weather_messages"))


def alert_topic(data_dir: str) -> FolderTopic:
    """Return the topic for low-stock alerts."""
    return FolderTopic(path(data_dir, "alert_messages"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table, which has one row per joined pair of station and weather readings."""
    return read_history_at(spark, path(data_dir, "station_status"))


def read_history_at(spark: SparkSession, location: str) -> DataFrame:
    """Read the history from either a flat Parquet export or an archive table."""
    table = ArchiveTable(spark, location, schemas.HISTORY_SCHEMA, "processed_at")
    df = (
        table.read()
        if table.exists()
        else spark.read.schema(schemas.HISTORY_SCHEMA).parquet(location)
    )
    return df.select(*schemas.HISTORY_SCHEMA.names)


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored low-stock alerts."""
    return spark.read.schema(schemas.ALERT_LOG_SCHEMA).parquet(
        path(data_dir, "alert_log")
    )


def chat_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat services' responses to posted alerts."""
    return spark.read.schema(schemas.CHAT_RESPONSES_SCHEMA).parquet(
        path(data_dir, "chat_responses")
    )
