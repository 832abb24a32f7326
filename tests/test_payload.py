import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from stockyard.functions.payload import field, is_valid_record, parse_records
from stockyard.session import create_local_df
from tests.support import index_by


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(spark, configure, request):
    """Return a function that parses each JSON value as field `a` and maps it to an accessor's result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(values, accessor):
        df = create_local_df(
            spark,
            [(value, f'{{"a": {value}}}') for value in values],
            "value string, payload string",
        )
        return index_by(
            parse_records(df, "payload", ["a"]).select(
                "value", accessor(field("a")).alias("read")
            ),
            "value",
            "read",
        )

    return evaluate


def test_valid_record_requires_a_single_complete_json_object(spark):
    # Synthetic test data: random corruptions of a valid payload.
    valid_payload = (
        '{"a": 1.50, "b": "x\\": 2.0, y", "c": [true, null, {"d": -0}], "e": 1e3}'
    )
    rng = random.Random(1)
    payloads = {
        valid_payload,
        "",
        "null",
        "42",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": 01.50}',
        '{"a": 1, "a": 2}',
        " {} ",
        '{"a": 1.50e}',
    }
    for _ in range(1500):
        pos = rng.randrange(len(valid_payload))
        payloads.add(
            valid_payload[:pos]
            + rng.choice(["", '"', ",", "}", "]", "0", " ", "\n", "\\"])
            + valid_payload[pos + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed_df = parse_records(
        create_local_df(
            spark, [(text,) for text in [*payloads, None]], "payload string"
        ),
        "payload",
        ["a", "c"],
    )
    actual = index_by(
        parsed_df.select("payload", is_valid_record().alias("ok")), "payload", "ok"
    )
    assert actual == {None: False} | {text: is_json_object(text) for text in payloads}


def test_text_preserves_number_formatting(read):
    expected = {
        "1.50": "1.50",
        "7": "7",
        "-0": "-0",
        "1E3": "1E3",
        "2.25": "2.25",
        "true": "true",
        "null": None,
    }
    expected |= {
        '" x "': " x ",
        '""': "",
        '"K\\u00fchl"': "Kühl",
        '"odds: 1.50, then"': "odds: 1.50, then",
    }
    assert read(expected, lambda a: a.text) == expected


def test_text_preserves_number_formatting_in_complex_payloads(read):
    long_id = "1234567890" * 4
    nested = '{"b":[1.50,-0,{"c":1e3}],"d":"x: 2.50, y"}'
    expected = {
        '1.50, "notes": "price: 2.50, ok"': "1.50",
        '1e3, "b": 1, "b": 2': "1e3",
        long_id: long_id,
    }
    expected |= {
        nested: nested,
        f'2.50, "b": {json.dumps(["x"] * 20_000)}, "c": 1.0': "2.50",
    }
    assert read(expected, lambda a: a.text) == expected


def test_nan_and_infinity_literals_are_invalid_json(read):
    assert set(
        read(["NaN", "Infinity", "-Infinity"], lambda _: is_valid_record()).values()
    ) == {False}


def test_numeric_accepts_finite_numbers_and_numeric_strings(read):
    expected = {"5": 5, "-2.50": -2.5, '" 12 "': 12, '"+.5"': 0.5, '"1e2"': 100}
    expected |= dict.fromkeys(
        [
            "1e999",
            "NaN",
            '"NaN"',
            '"1d"',
            '"0x10"',
            '"1,5"',
            '"5 pcs"',
            '""',
            "true",
            "null",
            "[5]",
        ]
    )
    assert read(expected, lambda a: a.numeric) == expected


def test_number_and_equality_respect_the_json_type(read):
    assert read(["5", "5.0", '"5"'], lambda a: a.number) == {
        "5": 5,
        "5.0": 5,
        '"5"': None,
    }
    assert read(["true", '"true"', "1"], lambda a: a.equals(True)) == {
        "true": True,
        '"true"': False,
        "1": False,
    }
    assert read(["5", '"5"', "null"], lambda a: a.equals("5")) == {
        "5": False,
        '"5"': True,
        "null": False,
    }


def test_truncation_uses_exact_decimal_digits(read):
    cents_cases = {
        "0.29": "0.29",
        "-13.649": "-13.64",
        '"1.005"': "1.00",
        "9999999999999999.999": "9999999999999999.99",
    }
    cents_cases |= {"0.99999999999999999": "0.99", "12999999999999999999e-19": "1.29"}
    expected_cents = {"1e16": None} | {
        raw: Decimal(truncated) for raw, truncated in cents_cases.items()
    }
    assert read(expected_cents, lambda a: a.cents("decimal(18,2)")) == expected_cents
    expected_ints = {
        "2.9": 2,
        '"-2.9"': -2,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "1e30": None,
        "1e-99999999": None,
    }
    expected_ints |= {"4.9999999999999999999": 4, "-5e-1": 0, "1.5E2": 150}
    assert read(expected_ints, lambda a: a.whole("int")) == expected_ints


def test_timestamp_parsing_defaults_to_utc(read):
    ten_am = datetime(2024, 1, 15, 10, tzinfo=UTC)
    timestamp_strings = [
        "2024-01-15T10:00:00Z",
        "2024-01-15 10:00:00",
        "2024-01-15T10:00",
        "20240115T100000Z",
        "2024-01-15T15:30+05:30",
        "2024-01-15T09:00:00-0100",
    ]
    expected = dict.fromkeys(
        [*map(json.dumps, timestamp_strings), "1705312800", "1705312800.0"], ten_am
    )
    expected |= {
        '"2024-01-15"': ten_am.replace(hour=0),
        "1705312800.65": ten_am.replace(microsecond=650_000),
    }
    expected |= {"1705312800.9999996": ten_am.replace(microsecond=999_999)}
    expected |= dict.fromkeys(
        [
            "1705312800000",
            '"1705312800"',
            '"2024-02-30T10:00:00Z"',
            '"15/01/2024 10:00"',
            '"now"',
            "true",
        ]
    )
    assert read(expected, lambda a: a.time) == expected

    expected_lenient = {
        '"1705312800"': ten_am,
        '"2024-01-15T09:59:59.9999995Z"': ten_am,
        "1705312800.0000004": ten_am,
        '"soon"': None,
    }
    assert read(expected_lenient, lambda a: a.lenient_time) == expected_lenient


def test_keys_are_top_level_and_case_sensitive(spark):
    df = create_local_df(
        spark,
        [('{"a": null, "A": 2, "x.y": 3, "device": {"b": 1}}',)],
        "payload string",
    )
    lowercase, uppercase, dotted, nested = map(field, keys := ["a", "A", "x.y", "b"])
    result_df = parse_records(df, "payload", keys).select(
        lowercase.exists,
        lowercase.is_present,
        uppercase.text,
        dotted.text,
        nested.exists,
    )
    assert tuple(result_df.first()) == (True, False, "2", "3", False)
