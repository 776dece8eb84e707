"""Parse scoring requests: JSON bodies of the form ``{"dataframe_records": [record, ...]}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from farehouse.operators.frames import repartition_small_scan
from farehouse.schemas import FEATURES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_records(payload: Column, fields: Sequence[str] = FEATURES) -> Column:
    """Parse the payload into an array of structs with integer fields, or null if it is invalid.

    Field names must match exactly. A value must be digits with an optional minus sign, quoted or
    unquoted, and fit in 32 bits; otherwise only that field is null. A non-object element yields a
    record of nulls.
    """
    return transform(
        _parse_raw_records(payload, fields),
        lambda record: struct(*_cast_int_fields(record, fields)),
    )


def explode_request_records(
    requests: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per requested trip: ``request_id``, 0-based ``position`` and integer fields.

    Values are parsed as in ``parse_records``. Requests logged more than once are deduplicated
    after parsing, when each row is only a few integers and tasks can drop duplicates before the
    shuffle.
    """
    records = posexplode(_parse_raw_records(col("payload"), fields)).alias(
        "position", "texts"
    )
    return (
        repartition_small_scan(requests.select("request_id", "payload"))
        .select("request_id", records)
        .select("request_id", "position", *_cast_int_fields(col("texts"), fields))
        .distinct()
    )


def _parse_raw_records(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the records with all fields as strings, or return null if the payload is invalid.

    Spark fails to parse the entire array if any element is not an object. Only in that case does
    this fall back to parsing each element separately, which takes twice as long.
    """
    record_schema = "struct<{}>".format(", ".join(f"{name}: string" for name in fields))
    fallback_records = transform(
        _parse_records_array(_replace_escaped_quotes(payload), "string"),
        lambda record_json: from_json(record_json, record_schema, _STRICT_JSON_OPTIONS),
    )
    return coalesce(_parse_records_array(payload, record_schema), fallback_records)


def _parse_records_array(payload: Column, element_type: str) -> Column:
    """Return the ``dataframe_records`` array, or null unless the entire payload is valid JSON."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the payload
    # in an array and require the parser to reach a second element: a sentinel the client cannot know.
    sentinel = xxhash64(payload).cast("string")
    wrapped_payload = concat(
        lit("["), payload, lit(',{"_end_mark":"'), sentinel, lit('"}]')
    )
    schema = (
        f"array<struct<dataframe_records: array<{element_type}>, _end_mark: string>>"
    )

    def extract_records_if_valid(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1)["_end_mark"] == sentinel)
        return when(is_valid, get(items, 0)["dataframe_records"])

    # Bind the array to a lambda variable so it is parsed once despite being referenced three times.
    parsed = array(from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS))
    return get(transform(parsed, extract_records_if_valid), 0)


def _replace_escaped_quotes(payload: Column) -> Column:
    """Replace escaped quotes so that a string containing JSON is not parsed as an object."""
    for escape in (r"\\", r"\"", r"\u0022"):
        payload = replace(payload, lit(escape), lit(r"\/"))
    return payload


def _cast_int_fields(record: Column, fields: Sequence[str]) -> list[Column]:
    return [
        when(record[name].rlike(r"\A-?[0-9]+\z"), record[name].try_cast("int")).alias(
            name
        )
        for name in fields
    ]
