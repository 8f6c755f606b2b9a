"""Strict JSON and CSV parsing. Malformed input yields null, never a partial record."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from daybook.functions.times import parse_iso_time
from daybook.schemas import DOUBLE, LONG, STRING, TIMESTAMP

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "daybook:end-of-text"

# One CSV field: either quoted, with inner quotes doubled, or unquoted and not starting with a quote.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_FLOAT_PATTERN = (
    r"\A(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))|(?i:nan))\z"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_json_with_sentinel(
    text: Column, data_type: DataType, sentinel: object
) -> Column:
    """Parse ``[<text>,<sentinel>]`` as a JSON array.

    ``from_json`` ignores trailing content and treats an object and a single-object array alike.
    A result with exactly two elements that ends in the sentinel rules out both cases.
    """
    wrapped = concat(lit("["), text, lit(f",{json.dumps(sentinel)}]"))
    return from_json(wrapped, ArrayType(data_type), _STRICT_JSON_OPTIONS)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one well-formed JSON object. The first field of ``schema`` must be a string."""
    first_field = schema.names[0]
    return _evaluate_once(
        _parse_json_with_sentinel(text, schema, {first_field: _END_SENTINEL}),
        lambda parsed: when(
            (size(parsed) == 2) & (get(parsed, 1)[first_field] == _END_SENTINEL),
            get(parsed, 0),
        ),
    )


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse exactly one well-formed JSON array containing only objects, applying ``schema`` to each."""
    first_field = schema.names[0]

    def unwrap_if_valid(parsed: Column) -> Column:
        objects = get(parsed, 0)
        is_complete = (size(parsed) == 2) & (
            get(get(parsed, 1), 0)[first_field] == _END_SENTINEL
        )
        return when(is_complete & forall(objects, isnotnull), objects)

    return _evaluate_once(
        _parse_json_with_sentinel(
            text, ArrayType(schema), [{first_field: _END_SENTINEL}]
        ),
        unwrap_if_valid,
    )


def parse_csv_record(line: Column, names: list[str]) -> Column:
    """Parse a CSV line with exactly one field per name into a struct of strings. Empty fields become null."""
    quoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),")),
        _unquote_csv_field,
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        quoted_fields,
    )

    def to_struct(values: Column) -> Column:
        columns = (
            when(values[i] != "", values[i]).alias(name) for i, name in enumerate(names)
        )
        return when(size(values) == len(names), struct(*columns))

    return _evaluate_once(fields, to_struct)


def _unquote_csv_field(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


_PARSERS_BY_TYPE: dict[DataType, Callable[[Column], Column]] = {
    STRING: lambda text: text,
    LONG: lambda text: when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG)),
    DOUBLE: lambda text: when(text.rlike(_FLOAT_PATTERN), text.try_cast(DOUBLE)),
    TIMESTAMP: parse_iso_time,
}


def parse_as_type(text: Column, data_type: DataType) -> Column:
    return _PARSERS_BY_TYPE[data_type](text)


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast the string fields of ``record`` to ``schema``. Invalid fields become null without affecting others.

    String fields accept any value: a JSON number, object or array is kept as its JSON text.
    """
    return [
        parse_as_type(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
