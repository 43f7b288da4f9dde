"""JDBC copies of the history and alert tables, for dashboards that only support SQL."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dockpulse.rules import MAX_NAME_LENGTH

INDEXED_COLUMNS = frozenset({"id", "event_time", "station_id"})


@dataclass(frozen=True)
class Database:
    """A JDBC database. Its driver must be on the session's classpath.

    Attributes:
        properties: Connection properties such as ``user`` and ``password``. There are no defaults.
        connections: Maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Create the table if it does not exist and add any missing indexes.

        The unique index on ``id`` avoids a full table scan when a batch checks for existing rows.
        """
        self._insert(spark.createDataFrame([], schema).limit(0), table)
        with self._connection(spark) as connection:
            for column in sorted(INDEXED_COLUMNS - self.indexed_columns(spark, table)):
                index_type = "UNIQUE INDEX" if column == "id" else "INDEX"
                connection.createStatement().executeUpdate(
                    f'CREATE {index_type} {table}_by_{column} ON {table} ("{column}")'
                )

    def indexed_columns(self, spark: SparkSession, table: str) -> set[str]:
        """Return the leading column of each index on the table."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            index_info = metadata.getIndexInfo(None, None, stored_name, False, True)
            columns = set()
            while index_info.next():
                if index_info.getInt("ORDINAL_POSITION") == 1:
                    columns.add(index_info.getString("COLUMN_NAME"))
            return columns

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the whole table in parallel, partitioned by ``id`` range."""
        bounds_query = (
            f'SELECT MIN("id") AS least_id, MAX("id") AS greatest_id FROM {table}'
        )
        min_id, max_id = self._select(spark, query=bounds_query).first()
        return self._by_ranges(spark, table, min_id or 0, max_id or 0)

    def mirror(self, df: DataFrame, table: str) -> None:
        """Insert archived rows whose ``id`` is not yet in the table, so retries are idempotent."""
        min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return
        existing_df = self._by_ranges(df.sparkSession, table, min_id, max_id)
        existing_df = existing_df.filter(col("id").between(min_id, max_id)).select("id")
        self._insert(df.join(existing_df, "id", "anti"), table)

    def _connection(self, spark: SparkSession) -> closing:
        """Open a raw JDBC connection using the driver that Spark registered on first access."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _by_ranges(
        self, spark: SparkSession, table: str, min_id: int, max_id: int
    ) -> DataFrame:
        return self._select(
            spark,
            dbtable=table,
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.connections,
        )

    def _select(self, spark: SparkSession, **options: str | int) -> DataFrame:
        reader = spark.read.format("jdbc").options(url=self.url, fetchsize=10_000)
        return reader.options(**self.properties).options(**options).load()

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections,
            batchsize=10_000,
            createTableColumnTypes=f"name VARCHAR({MAX_NAME_LENGTH})",
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))
