"""Build the station map layer and run spatial queries on neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions import sphere, stock
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket
from dockpulse.functions.variant import as_number
from dockpulse.operators.components import with_component
from dockpulse.operators.proximity import nearest, find_pairs_within
from dockpulse.operators.rows import filter_not_null, latest
from dockpulse.operators.walks import find_shortest_paths
from dockpulse.plans.polls import (
    READING_FIELDS,
    extract_places_with_id,
    parse_place_state,
)
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import materialize, new_scratch_path

SHORT_WALK_M = 500
NEIGHBOURHOOD_M = 1_000
ALTERNATIVES = 3

_POSITION_FIELDS = ("lat", "lng")


def write_map_layer(polls: DataFrame, output_dir: str) -> DataFrame:
    """Write each station's latest position and stock, across all feeds, to ``station_map``.

    Only the id is cast for every place; other fields are cast once per station, after deduplication.
    """
    latest_places = latest(
        extract_places_with_id(polls, *READING_FIELDS, *_POSITION_FIELDS),
        keys=["station_id"],
        order=["fetched_at", "poll_id", "place_index"],
        columns=["place", "fetched_at"],
    ).withColumns(
        {axis: as_number(col("place")[axis]) for axis in _POSITION_FIELDS}
        | parse_place_state()
    )
    has_valid_coordinates = col("lat").between(-90, 90) & col("lng").between(-180, 180)
    layer = latest_places.withColumns(stock.occupancy_columns()).select(
        "station_id",
        "name",
        *[
            when(has_valid_coordinates, col(axis)).alias(axis)
            for axis in _POSITION_FIELDS
        ],
        "bikes_available",
        "capacity",
        "occupancy_rate",
        stock.low_flag().alias("low_stock"),
        col("fetched_at").alias("seen_at"),
    )
    return parquet.write_table(layer, output_dir, "station_map")


def get_located_stations(layer: DataFrame) -> DataFrame:
    """Filter a map layer to stations with coordinates and add a ``point`` column."""
    return filter_not_null(layer, "lat", "lng").withColumn(
        "point", sphere.point("lat", "lng")
    )


def stocked_alternatives(layer: DataFrame) -> DataFrame:
    """Find each low-stock station's nearest stocked neighbours; ``choice`` is 0 if it has none."""
    stations = get_located_stations(layer)
    low_stations = stations.filter("low_stock").select(
        col("station_id").alias("seeker_id"), "point"
    )
    stocked_stations = stations.filter(~col("low_stock")).select(
        col("station_id").alias("target_id"), "point", "bikes_available"
    )
    alternatives = nearest(
        low_stations, stocked_stations, NEIGHBOURHOOD_M, ALTERNATIVES
    )
    return low_stations.join(alternatives, "seeker_id", "left").select(
        col("seeker_id").alias("station_id"),
        coalesce("rank", lit(0)).alias("choice"),
        col("target_id").alias("alternative_id"),
        col("cost").alias("distance_m"),
        col("bikes_available").alias("alternative_bikes"),
    )


def compute_shortage_overlap(layer: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of alert hours for neighbouring stations that both alerted.

    The size of each collected array is bounded by the hours in the log, regardless of alert volume.
    """
    alert_hours = (
        filter_not_null(alert_log, "station_id")
        .select(
            "station_id",
            bucket("event_time", SECONDS_PER_HOUR).cast("int").alias("hour"),
        )
        .distinct()
        .groupBy("station_id")
        .agg(collect_list("hour").alias("hours"))
    )
    stations = (
        get_located_stations(layer)
        .select("station_id", "point")
        .join(alert_hours, "station_id")
    )
    union_size = col("hours_a") + col("hours_b") - col("shared_hours")
    return (
        find_pairs_within(materialize(stations, "alert-hours"), NEIGHBOURHOOD_M)
        .select(
            col("a.station_id").alias("station_a"),
            col("b.station_id").alias("station_b"),
            "distance_m",
            size("a.hours").cast("long").alias("hours_a"),
            size("b.hours").cast("long").alias("hours_b"),
            size(array_intersect("a.hours", "b.hours"))
            .cast("long")
            .alias("shared_hours"),
        )
        .withColumn("overlap", col("shared_hours") / union_size)
    )


def shortage_areas(layer: DataFrame) -> DataFrame:
    """Cluster low-stock stations into connected components, linking those within ``SHORT_WALK_M``."""
    low_stations = (
        get_located_stations(layer)
        .filter("low_stock")
        .select("station_id", "point", "capacity")
    )
    members = with_component(low_stations, SHORT_WALK_M)
    clusters = members.groupBy("component").agg(
        F.min("station_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("capacity").alias("cluster_capacity"),
    )
    # Materialize first: Spark cannot split a skewed join partition directly after an aggregation.
    clusters = materialize(clusters, "areas")
    return (
        members.select("component", "station_id")
        .join(clusters, "component")
        .drop("component")
    )


def walks_to_bikes(layer: DataFrame) -> DataFrame:
    """Find each low-stock station's shortest path to a stocked one by hops, then distance and id."""
    stations = get_located_stations(layer)
    is_low_stock = col("low_stock")
    return find_shortest_paths(
        stations.filter(is_low_stock), stations.filter(~is_low_stock), SHORT_WALK_M
    )


@query
def station_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard map layer with each station's position and latest stock."""
    return write_map_layer(
        tables.station_polls(spark, data_dir), new_scratch_path(spark, "map")
    )


@query
def nearest_stocked_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stocked alternatives to each low-stock station."""
    return stocked_alternatives(station_map_layer(spark, data_dir))


@query
def neighbours_low_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby stations that run low in the same hours and so cannot back each other up."""
    return compute_shortage_overlap(
        station_map_layer(spark, data_dir), tables.alert_log(spark, data_dir)
    )


@query
def shortage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring low-stock stations into clusters that one van trip or alert can cover."""
    return shortage_areas(station_map_layer(spark, data_dir))


@query
def hops_to_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the walking-distance hops from each low-stock station to a stocked one."""
    return walks_to_bikes(station_map_layer(spark, data_dir))
