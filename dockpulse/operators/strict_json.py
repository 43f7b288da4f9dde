"""Strict JSON parsing with built-in expressions.

``from_json`` alone is too permissive for a topic with untrusted producers: it accepts single
quotes and trailing garbage, and cannot distinguish truncated input from a type mismatch in one
field. Here the input parses to exactly one valid JSON object or to null, and a type mismatch nulls
only the affected field. Clearly valid input is parsed once; only ambiguous input is parsed again.

JSON allows duplicate keys, which Spark's variant type rejects unless the session allows them. The
parsing functions enable that setting.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from dockpulse.functions.variant import as_integer, as_number
from dockpulse.operators.rows import with_column_evaluated_once
from dockpulse.schemas import DOUBLE, STRING, VARIANT, make_struct
from dockpulse.session import ALLOW_DUPLICATE_KEYS_SETTING

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxNumLen": str(2**31 - 1),
}


def with_json_body(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the UTF-8 bytes of ``value`` into a flat ``body`` struct, null if not a JSON object.

    Integer fields accept only in-range JSON integers and double fields accept any JSON number.
    String fields keep non-string values as JSON text. For duplicate keys, the last value is used.
    """
    messages.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    value = col("value")
    text = try_validate_utf8(value.cast("string"))
    # An object cannot have trailing content if its only closing brace is the last byte.
    no_early_brace = (
        ~substring(value, 1, octet_length(value) - 1).cast("string").contains("}")
    )

    def build_body(typed: Column) -> Column:
        fast_path = when(
            typed["fault"].isNull() & no_early_brace, typed.dropFields("fault")
        )
        return fast_path.otherwise(_parse_per_field(text, typed, schema))

    parse_schema = StructType([*schema, *make_struct(fault=STRING)])
    return with_column_evaluated_once(
        messages,
        "body",
        _evaluate_once(from_json(text, parse_schema, _JSON_OPTIONS), build_body),
    )


def with_nested_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Add ``text`` parsed as a nested JSON object, or null if invalid. Ill-typed parts are null."""
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    wrapped = _wrap_with_sentinels(text)
    envelope_schema = _envelope_schema(schema)
    attempts = (
        from_json(wrapped, envelope_schema, _JSON_OPTIONS),
        from_json(wrapped, VARIANT, _JSON_OPTIONS).try_cast(envelope_schema),
    )
    parsed = [
        _evaluate_once(attempt, partial(_unwrap_single_object, text))
        for attempt in attempts
    ]
    return with_column_evaluated_once(df, output_col, coalesce(*parsed))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once however often it is referenced.

    This also keeps rarely taken branches out of the generated code, which would otherwise exceed
    the JVM's size limit for compilation.
    """
    return transform(array(expr), func)[0]


def _sentinel_hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinels(text: Column) -> Column:
    """Wrap ``text`` in a JSON array between two sentinels, forcing the parser to consume it all.

    The sentinels contain the input's hash. Input that closes the array early, to hide trailing
    garbage or open another array, would have to contain its own hash to go undetected.
    """
    sentinel = concat(lit('{"seal":"'), _sentinel_hash(text), lit('"}'))
    return concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )


def _envelope_schema(schema: StructType) -> StructType:
    return make_struct(
        items=ArrayType(StructType([*schema, *make_struct(seal=STRING)])), fault=STRING
    )


def _unwrap_single_object(text: Column, envelope: Column) -> Column:
    """Return the object in the envelope, or null unless ``text`` was exactly one JSON object."""
    items = envelope["items"]
    first, last = (get(items, index)["seal"] for index in (0, 2))
    sentinels_valid = (
        (size(items) == 3) & (first == last) & (last == _sentinel_hash(text))
    )
    return when(
        envelope["fault"].isNull() & sentinels_valid, items[1].dropFields("seal")
    )


def _parse_per_field(text: Column, typed: Column, schema: StructType) -> Column:
    """Reparse ambiguous input, validating each field's JSON type independently."""
    variant_schema = make_struct(
        **{f.name: STRING if f.dataType == STRING else VARIANT for f in schema}
    )

    def convert_fields(untyped: Column) -> Column:
        columns = [_read_field(f, untyped[f.name], typed).alias(f.name) for f in schema]
        return when(untyped.isNotNull(), struct(*columns))

    envelope = from_json(
        _wrap_with_sentinels(text), _envelope_schema(variant_schema), _JSON_OPTIONS
    )
    return _evaluate_once(
        _evaluate_once(envelope, partial(_unwrap_single_object, text)), convert_fields
    )


def _read_field(field: StructField, value: Column, typed: Column) -> Column:
    if field.dataType == STRING:
        return value
    if field.dataType == DOUBLE:
        # Prefer the typed parse: a variant drops the sign of -0.0, which notifications display.
        number = as_number(value)
        return when(number == typed[field.name], typed[field.name]).otherwise(number)
    return as_integer(value, field.dataType)
