"""Helpers for processing Arrow batches inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type


def apply_text_udf(
    func: Callable, return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(text, *extra_cols)`` to each row using an Arrow UDF.

    The function receives the full text as UTF-8 bytes. Rows are converted to Python objects one at
    a time, so memory usage scales with the longest text rather than the batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, spark_type)(text.cast("binary"), *extra_cols)


def pack_by_group(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.ListArray]]:
    """Return the distinct group keys and, for each column, one list of values per group.

    Shuffling packed lists avoids Spark's per-row overhead, which exceeds the size of the values.
    """
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return unique_keys, [
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns
    ]
