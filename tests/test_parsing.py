"""Test the strict parsers against Python's standard library. All malformed input is synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import date

from daybook.functions.parsing import (
    parse_csv_record,
    parse_json_object,
    parse_json_array,
)
from daybook.functions.times import (
    MICROSECOND,
    parse_iso_time,
    run_day_of,
    utc_datetime,
    utc_day,
)
from daybook.schemas import STRING, TIMESTAMP, build_schema
from daybook.sources.api import api_records
from tests.helpers import evaluate, frame, collect_sorted_rows

RECORD_SCHEMA = build_schema(a=STRING)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_mutations(seeds, fragments, count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(3) :]
            )
        yield text


JSON_TEXTS = list(
    generate_mutations(
        ['{"a":"x","b":[1,{"a":2}]}', '[{"a":"x"},{"b":null}]', "[]", "{}"],
        [
            "",
            " ",
            *"[]{},:\"'1",
            "null",
            "NaN",
            "{}",
            "[]",
            ",{}",
            ",[]",
            "],[",
            "//",
            "\t",
        ],
        4000,
    )
)


def test_parse_json_object_accepts_exactly_one_well_formed_object(spark):
    actual = evaluate(
        spark,
        lambda text: parse_json_object(text, RECORD_SCHEMA).isNotNull(),
        STRING,
        JSON_TEXTS,
    )
    assert dict(zip(JSON_TEXTS, actual)) == {
        text: isinstance(parse_strict_json(text), dict) for text in JSON_TEXTS
    }


def test_parse_json_array_accepts_exactly_one_array_of_objects(spark):
    def count_objects(value):
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    actual = evaluate(
        spark, lambda text: parse_json_array(text, RECORD_SCHEMA), STRING, JSON_TEXTS
    )
    assert dict(zip(JSON_TEXTS, map(count_objects, actual))) == {
        text: count_objects(parse_strict_json(text)) for text in JSON_TEXTS
    }


def test_parse_csv_record_matches_strict_csv_reader(spark):
    def parse_with_stdlib(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        return (
            dict(zip("abc", (field or None for field in fields)))
            if len(fields) == 3
            else None
        )

    lines = list(
        generate_mutations(
            ["x,y,z", '"x,1","y ""2""",', ',"",z\\'],
            ["", '"', '""', ",", " ", "\\", "é"],
            3000,
        )
    )
    lines.append('"' + 'long "" text, ' * 20_000 + '",b,c')
    csv.field_size_limit(len(lines[-1]))
    actual = evaluate(
        spark, lambda line: parse_csv_record(line, list("abc")), STRING, lines
    )
    assert dict(zip(lines, actual)) == {line: parse_with_stdlib(line) for line in lines}


def test_timestamps_default_to_utc_without_explicit_offset(spark):
    expected = {
        "2024-03-10 02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05,25Z": utc_datetime(2024, 1, 2, 3, 4, 5, 250000),
        "2024-01-02T03:04:05.9999999+01:00": utc_datetime(2024, 1, 2, 2, 4, 5, 999999),
        "2024-01-02 23:00:00-0130": utc_datetime(2024, 1, 3, 0, 30),
        **dict.fromkeys(
            [
                "2024-02-30 00:00:00",
                "2024-01-02 24:00:00",
                "2024",
                "now",
                " 2024-01-02 03:04:05",
            ]
        ),
    }
    assert evaluate(spark, parse_iso_time, STRING, expected) == list(expected.values())


def test_midnight_starts_utc_day_and_ends_run_window(spark):
    timestamps = [
        utc_datetime(1969, 12, 31) + offset * MICROSECOND for offset in (-1, 0, 1)
    ]
    assert evaluate(spark, utc_day, TIMESTAMP, timestamps) == [
        date(1969, 12, 30),
        date(1969, 12, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, run_day_of, TIMESTAMP, timestamps) == [
        date(1969, 12, 31),
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    body = '[{"id":1.5,"name":"a","value":"1d"},{"id":99999999999999999999,"name":"","value":1e3},{"Id":3,"id":-4}]'
    records_df = api_records(
        frame(spark, "api_responses", [{"http_status": 200, "body": body}])
    )
    assert collect_sorted_rows(records_df, "record_no", "id", "name", "value") == [
        (1, None, "a", None),
        (2, None, "", 1000.0),
        (3, -4, None, None),
    ]


def test_only_string_fields_accept_any_json_type(spark):
    body = '[{"id": [1], "name": {"a": 1}, "phone": 5550100, "value": {}}]'
    records_df = api_records(
        frame(spark, "api_responses", [{"http_status": 200, "body": body}])
    )
    assert collect_sorted_rows(records_df, "id", "name", "phone", "value") == [
        (None, '{"a":1}', "5550100", None)
    ]
