"""Column expressions for the capacity, occupancy and stock level of a station reading."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, when

from dockpulse.rules import DEFAULT_RULES, MAX_NAME_LENGTH, Rules

COUNT_COLUMNS = ("bikes_available", "bike_racks", "free_racks")


def total_docks() -> Column:
    """Return bikes plus free racks, as a long to avoid overflow on corrupt counts."""
    return col("bikes_available").cast("long") + col("free_racks")


def capacity_source() -> Column:
    """Return the rule used to derive the capacity: ``sum``, ``racks`` or ``default``."""
    return (
        when(total_docks() > 0, "sum")
        .when(col("bike_racks") > 0, "racks")
        .otherwise("default")
    )


def capacity(rules: Rules = DEFAULT_RULES) -> Column:
    """Return total docks if positive, else ``bike_racks`` if positive, else the default."""
    return (
        when(total_docks() > 0, total_docks())
        .when(col("bike_racks") > 0, col("bike_racks"))
        .otherwise(rules.default_capacity)
    )


def occupancy_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return ``capacity`` and ``occupancy_rate`` (bikes as an unclamped percentage of capacity)."""
    docks = capacity(rules)
    return {"capacity": docks, "occupancy_rate": col("bikes_available") / docks * 100.0}


def is_low(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether ``occupancy_rate`` is strictly below the alert threshold; nulls propagate."""
    return col("occupancy_rate") < rules.low_stock_percent


def low_flag(rules: Rules = DEFAULT_RULES) -> Column:
    """Return :func:`is_low`, defaulting to false when the rate is null."""
    return coalesce(is_low(rules), lit(False))


def is_full() -> Column:
    """Return whether a station has racks and none of them is free."""
    return (col("bike_racks") > 0) & (col("free_racks") <= 0)


def has_valid_name_length() -> Column:
    """Return whether ``name`` is null or fits the length limit of the history and alert tables."""
    within_byte_limit = coalesce(octet_length("name"), lit(0)) <= MAX_NAME_LENGTH
    return within_byte_limit | (length("name") <= MAX_NAME_LENGTH)
