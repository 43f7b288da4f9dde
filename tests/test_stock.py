import pytest

from dockpulse.functions import stock
from dockpulse.rules import Rules
from tests.support import values

# Inputs: bikes, racks, free racks. Expected: capacity, capacity source, occupancy rate, low flag.
CASES = [
    (0, 0, 0, 10, "default", 0.0, True),
    (0, 20, 0, 20, "racks", 0.0, True),
    (1, 10, 9, 10, "sum", 10.0, False),
    (1, 20, None, 20, "racks", 5.0, True),
    (None, 10, 5, 10, "racks", None, False),
    (30, 10, None, 10, "racks", 300.0, False),
    (5, None, None, 10, "default", 50.0, False),
    (-1, -4, 5, 4, "sum", -25.0, True),
    (2**31 - 1, 1, 2**31 - 1, 2**32 - 2, "sum", 50.0, False),
]


def rated(spark, rules):
    schema = "n int, bikes_available int, bike_racks int, free_racks int"
    counts_df = spark.createDataFrame(
        [(i, *case[:3]) for i, case in enumerate(CASES)], schema
    )
    output_cols = [
        "capacity",
        stock.capacity_source(),
        "occupancy_rate",
        stock.low_flag(rules),
    ]
    occupancy_df = counts_df.withColumns(stock.occupancy_columns(rules))
    return [row[1:] for row in values(occupancy_df, "n", *output_cols)]


def test_capacity_falls_back_and_occupancy_rate_is_not_clamped(spark):
    assert rated(spark, Rules()) == [case[3:] for case in CASES]


def test_threshold_and_default_capacity_are_configurable(spark):
    rules = Rules(low_stock_percent=25.0, default_capacity=25)
    assert rated(spark, rules)[6] == (25, "default", 20.0, True)


@pytest.mark.parametrize(
    "setting",
    [{"bucket_seconds": 7}, {"default_capacity": 0}, {"lateness_seconds": -1}],
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
