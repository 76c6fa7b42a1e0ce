"""Tests for scalar expressions and line parsing. The malformed lines are synthetic."""

import json
import math
from itertools import product
from random import Random

import pytest

from nearstay import schemas
from nearstay.functions import delimited, geo, lists, numbers
from nearstay.session import create_local_df
from nearstay.sources.raw import parse_delimited, scan_businesses
from tests.helpers import make_lines_df


def evaluate(spark, build_expr, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", build_expr("text")).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "1E-2": 0.01,
        "1e308": 1e308,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "\t1",
        "1\n",
        ".",
        "e5",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, numbers.parse_number, expected) == expected


def test_integer_parsing_rejects_decimals_and_overflow(spark):
    expected = {
        " +7 ": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "1e3": None,
    }
    assert evaluate(spark, numbers.parse_integer, expected) == expected
    expected_int32 = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert (
        evaluate(
            spark, lambda text: numbers.parse_as(text, schemas.INT), expected_int32
        )
        == expected_int32
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", [schemas.DOUBLE, schemas.LONG])
def test_plain_numeric_fast_path_matches_full_parser(spark, configure, ansi, data_type):
    configure("spark.sql.ansi.enabled", ansi)
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("-.07d ", repeat=length)
    ]
    texts += ["9" * 19, "9" * 400]
    fast_result = evaluate(
        spark,
        lambda text: numbers.parse_as(text, data_type, numbers.is_plain_numeric(text)),
        texts,
    )
    assert fast_result == evaluate(
        spark, lambda text: numbers.parse_as(text, data_type), texts
    )


def test_parse_price(spark):
    expected = {
        "$85.00": 85,
        "85.00": 85,
        "$1,200.00": 1200,
        " $ 74.99 ": 74.99,
        "-$5": -5,
    }
    expected |= dict.fromkeys(["N/A", "", "€90", "ask", "$", None])
    assert evaluate(spark, numbers.parse_price, expected) == expected


def test_double_literals_are_exact(spark):
    values = [12.5, -0.1, 1e-320, 1.7976931348623157e308, 1 / 3, math.inf, -math.inf]
    assert (
        list(spark.range(1).selectExpr(*map(numbers.double, values)).first()) == values
    )


def test_categories_are_deduplicated_and_sorted(spark):
    expected = {
        "Pizza, Bars, Pizza": ["Bars", "Pizza"],
        "Bars,Pizza": ["Bars,Pizza"],
        "b, , B": ["B", "b"],
        "": [],
    }
    assert evaluate(spark, lists.category_set, expected) == expected


def test_amenity_parsing(spark):
    expected = {
        '{Wifi,"Hot, cold",Wifi,,"5"" TV", Lift}': [
            "Wifi",
            "Hot, cold",
            '5" TV',
            " Lift",
        ],
        "{}": [],
        '{Wifi,"Hot}': None,
        "Wifi}": None,
        "{": None,
    }
    assert evaluate(spark, lists.amenity_set, expected) == expected


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((43.7, -79.4, 43.7179, -79.4), 1.990389),
        ((0, 179.995, 0, -179.995), 1.111949),
        ((89.995, 0, 89.995, 180), 1.111949),
        ((0, 0, 0, 180), 20015.086796),
        ((12, 34, 12, 34), 0),
        (("null", 34, 12, 34), None),
    ],
)
def test_haversine_distance(spark, points, km):
    distance = geo.haversine_km(*(f"double({value})" for value in points))
    assert spark.range(1).selectExpr(distance).first()[0] == pytest.approx(km, abs=1e-6)


def reference_split_line(line):
    """Split a CSV line into fields one character at a time. Return None if a quote is unclosed."""
    fields, in_quotes = [""], False
    for character in line.removesuffix("\r"):
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if in_quotes:
        return None
    return [
        (f[1:-1].replace('""', '"') if f[:1] == f[-1:] == '"' else f) or None
        for f in fields
    ]


def test_parse_delimited_matches_reference_on_random_lines(spark):
    rng = Random(0)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ",",
        '","',
        "a",
        "é😀",
        " ",
        "\t",
        "\\",
        "\r",
        "\n",
        "#",
        "\0",
        "\ufeff",
    ]
    fragments.append("\uffff")
    lines = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(20_000)
    ]
    schema = schemas.schema(a=schemas.TEXT, b=schemas.TEXT, c=schemas.TEXT)
    for row in parse_delimited(make_lines_df(spark, *lines), schema).collect():
        fields = reference_split_line(row.line)
        assert row.field_count == (fields and len(fields)), repr(row.line)
        assert [row.a, row.b, row.c] == [*(fields or []), None, None, None][:3], repr(
            row.line
        )


def test_very_long_lines_are_not_truncated(spark):
    text = 'a,"b ' * 200_000
    quoted = '"' + text.replace('"', '""') + '"'
    lines_df = make_lines_df(
        spark, f"x,{quoted}", f'x"y"z,{quoted}', f"x,{quoted[:-1]}"
    )
    parsed_df = parse_delimited(
        lines_df, schemas.schema(a=schemas.TEXT, b=schemas.TEXT)
    )
    assert [row.b for row in parsed_df.orderBy("line_id").collect()] == [
        text,
        text,
        None,
    ]


def test_very_wide_lines_report_field_count_without_affecting_other_rows(spark):
    lines_df = make_lines_df(
        spark,
        "a,b",
        "x" + ",y" * 25_000,
        "," * 20_478,
        "," * 20_479,
        "," * 20_480,
        "c,d",
    )
    parsed_df = parse_delimited(
        lines_df, schemas.schema(a=schemas.TEXT, b=schemas.TEXT)
    ).select("field_count", "a", "b")
    null_rows = [(count, None, None) for count in (20_479, 20_480, 20_481)]
    assert list(map(tuple, parsed_df.collect())) == [
        (2, "a", "b"),
        (25_001, "x", "y"),
        *null_rows,
        (2, "c", "d"),
    ]


def test_distance_is_null_for_non_finite_coordinates(spark):
    distances = (
        geo.haversine_km(f"double('{value}')", "0D", "0D", "0D")
        for value in ("nan", "inf")
    )
    assert tuple(spark.range(1).selectExpr(*distances).first()) == (None, None)


def test_delimited_records_round_trip(spark):
    rows = [(" a,b ", None, 'say "hi"\\'), (None, "#\ttab", "line\nbreak")]
    columns = ["a", "b", "c"]
    formatted_df = create_local_df(
        spark, rows, "a string, b string, c string"
    ).selectExpr(f"{delimited.format_delimited(columns)} AS line")
    parsed_df = formatted_df.selectExpr(
        f"{delimited.parse_csv('line', columns)} AS record"
    )
    assert [tuple(row.record)[:3] for row in parsed_df.collect()] == rows


def test_json_record_must_be_a_single_complete_object(spark):
    valid_lines = [
        "{}",
        ' {"name":"a"} \r',
        '{"hours":{"a":1,"a":2}}',
        '{"stars":"four","is_open":[1]}',
    ]
    invalid_lines = [
        "",
        "null",
        "5",
        "export failed",
        '{"name":"a"',
        '{"name":"a"} x',
        "{},{}",
        "{}]",
        "[{}]",
        "{'a':1}",
    ]
    scanned_df = scan_businesses(make_lines_df(spark, *valid_lines, *invalid_lines))
    assert {row.line for row in scanned_df.filter("is_object").collect()} == set(
        valid_lines
    )
    assert scanned_df.filter("NOT is_object").count() == len(invalid_lines)


def test_json_type_mismatches_become_null(spark):
    record = {
        "business_id": "7",
        "name": 12,
        "city": {"name": "Toronto"},
        "state": "Québec",
        "categories": ["Bars"],
        "latitude": "43.7",
        "longitude": "NaN",
        "review_count": 3.0,
        "stars": 4,
        "is_open": 2**70,
    }
    row = (
        scan_businesses(make_lines_df(spark, json.dumps(record)))
        .select(*record)
        .first()
    )
    assert row.asDict() == dict.fromkeys(record) | {"state": "Québec", "stars": 4.0}
