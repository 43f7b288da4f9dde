"""Type conversions for JSON values parsed as variants, with stricter rules than Spark's casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    schema_of_variant,
    substring,
    when,
)
from pyspark.sql.types import DataType

# Maps the prefix of each ``schema_of_variant`` type name to its JSON type.
_JSON_TYPES = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_map = create_map(*[lit(item) for pair in _JSON_TYPES.items() for item in pair])
    return type_map[substring(schema_of_variant(value), 1, 4)]


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double; return null for any other value."""
    return when(_is_number(value), finite_or_null(value.try_cast("double")))


def as_integer(value: Column, dtype: DataType) -> Column:
    """Cast a JSON integer to ``dtype``; return null on overflow or non-integers, even ``2.0``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(dtype))


def as_whole_number(value: Column, dtype: str) -> Column:
    """Cast a number or digit string to the integer type ``dtype``, truncating toward zero.

    Other values become null. Nearly all values render as plain digits and skip the type check.
    """
    digits = regexp_extract(value.try_cast("string"), r"\A[0-9]+\z", 0)
    return coalesce(
        digits.try_cast(dtype), when(_is_number(value), value.try_cast(dtype))
    )


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, or null otherwise (e.g. after overflowing a double)."""
    return when(F.abs(number) < float("inf"), number)


def _is_number(value: Column) -> Column:
    prefixes = [
        prefix for prefix, type_name in _JSON_TYPES.items() if type_name == "number"
    ]
    return substring(schema_of_variant(value), 1, 4).isin(prefixes)
