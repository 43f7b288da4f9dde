"""Weather categories derived from the ``temp`` and ``rain`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

RAIN_LABELS = ("wet", "dry")
TEMP_LABELS = ("cold", "mild", "warm")


def is_wet() -> Column:
    """Return whether any rain fell, or null if ``rain`` is null."""
    return col("rain") > 0


def rain_label(labels: tuple[str, str] = RAIN_LABELS) -> Column:
    """Label ``rain`` as wet if positive, otherwise dry (including nulls)."""
    wet, dry = labels
    return when(is_wet(), wet).otherwise(dry)


def temp_label(labels: tuple[str, str, str] = TEMP_LABELS) -> Column:
    """Label ``temp`` in Celsius as cold (< 10), mild (<= 20) or otherwise warm (including nulls)."""
    cold, mild, warm = labels
    return when(col("temp") < 10, cold).when(col("temp") <= 20, mild).otherwise(warm)


def label_columns() -> dict[str, Column]:
    """Return the ``rain_label`` and ``temp_label`` columns."""
    return {"rain_label": rain_label(), "temp_label": temp_label()}
