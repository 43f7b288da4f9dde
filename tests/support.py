"""Helpers for building small test tables and comparing results."""

import datetime
import json
import math
import uuid
from collections import defaultdict
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockpulse import schemas
from dockpulse.sources import files

# Midnight UTC at the start of Monday, 20 October 2025.
T0 = 1_760_918_400
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

INPUT_SCHEMAS = {
    "station_polls": schemas.STATION_POLLS_SCHEMA,
    "weather_polls": schemas.WEATHER_POLLS_SCHEMA,
    "station_messages": schemas.TOPIC_SCHEMA,
    "weather_messages": schemas.TOPIC_SCHEMA,
    "alert_messages": schemas.TOPIC_SCHEMA,
    "station_status": schemas.HISTORY_SCHEMA,
    "alert_log": schemas.ALERT_LOG_SCHEMA,
    "chat_responses": schemas.CHAT_RESPONSES_SCHEMA,
}


def at(seconds):
    """Return the UTC timestamp ``seconds`` after ``T0``."""
    return EPOCH + datetime.timedelta(seconds=T0) + datetime.timedelta(seconds=seconds)


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def add_file(source_dir, rows, schema=schemas.TOPIC_SCHEMA):
    """Write rows to a new Parquet file in a streaming source directory."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), Path(source_dir) / f"{uuid.uuid4().hex}.parquet"
    )


def message(message_id, received_second, **fields):
    value = json.dumps(fields).encode()
    return {
        "message_id": message_id,
        "received_at": at(received_second),
        "value": value,
    }


def station_message(message_id, second, station_id=1, bikes=5, delay=1, name="Quay"):
    """Build a status message for a station with 20 racks."""
    counts = {"bikes_available": bikes, "bike_racks": 20, "free_racks": 20 - bikes}
    fields = {
        "station_id": station_id,
        "name": name,
        **counts,
        "timestamp": T0 + second,
    }
    return message(message_id, second + delay, **fields)


def weather_message(message_id, second, temp=12.0, rain=0.0, delay=1):
    return message(
        message_id, second + delay, temp=temp, rain=rain, timestamp=T0 + second
    )


def history_row(row_id, second, station_id=1, bikes=5, **overrides):
    """Build a history row for a station with 20 racks."""
    return {
        "id": row_id,
        "station_id": station_id,
        "name": "Quay",
        "bikes_available": bikes,
        "bike_racks": 20,
        "free_racks": 20 - bikes,
        "occupancy_rate": bikes * 5.0,
        "temp": 12.0,
        "rain": 0.0,
        "event_time": at(second),
        "processed_at": at(second + 5),
        **overrides,
    }


def poll(poll_id, second, places, feed_id=1, http_status=200):
    body = json.dumps({"countries": [{"cities": [{"places": places}]}]})
    ids = {"poll_id": poll_id, "feed_id": feed_id}
    return {**ids, "fetched_at": at(second), "http_status": http_status, "body": body}


def collect_records(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def duckdb_records(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, tolerating floating-point summation error."""

    def group_by_non_float_fields(rows):
        groups = defaultdict(list)
        for row in rows:
            group_key = tuple(
                (k, float if isinstance(v, float) else v) for k, v in row.items()
            )
            groups[group_key].append([v for v in row.values() if isinstance(v, float)])
        return groups

    actual_groups = group_by_non_float_fields(actual)
    expected_groups = group_by_non_float_fields(expected)
    for key in actual_groups.keys() | expected_groups.keys():
        assert len(actual_groups[key]) == len(expected_groups[key]), key
        for a, b in zip(sorted(actual_groups[key]), sorted(expected_groups[key])):
            is_close = [
                math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)
            ]
            assert all(is_close), (key, a, b)


def inject_failure(operation, path_substring):
    """Return a patch that simulates a crash by failing ``files.<operation>`` on matching paths."""
    original = getattr(files, operation)

    def fail_on_matching_path(spark, path, *args):
        if path_substring in path:
            raise OSError("disk full")
        return original(spark, path, *args)

    return mock.patch.object(files, operation, fail_on_matching_path)


def physical_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
