"""Tests for column expressions, using hand-picked and generated strings."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, inline, lit

from stayframe.functions import cells, numbers, text
from stayframe.functions.json_values import keep_number_spelling, members, parse_strict
from tests import awkward_tables, by_hand
from tests.helpers import assert_rows_equal


def evaluate(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


def assert_maps(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


@pytest.mark.parametrize(
    "kind", ["string", "int", "bigint", "double", "percent", "boolean", "date"]
)
def test_parsers_match_exact_arithmetic(spark, kind):
    integers = [
        "",
        "0",
        "007",
        "1,200",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ]
    fractions = ["", ".", ".0", ".50", "." + "0" * 45 + "1", ".9" + "9" * 45]
    exponents = ["", "e0", "E+1", "e-2", "e18", "e400", "e-400", "%", " "]
    values = [
        *map("".join, product(["", "-", "$ +"], integers, fractions, exponents)),
        *awkward_tables.CELLS,
    ]
    values += [None, "0000-01-01", "0001-01-01", "2020-02-29", "2019-13-01"]
    assert_maps(
        spark,
        cells.PARSERS[kind],
        {value: by_hand.typed(value, kind) for value in values},
    )


def test_extreme_exponents_parse_to_null(spark):
    assert_maps(spark, cells.as_whole, {"1e-999999999": None, "1e99999999999": None})


def test_infers_type_per_cell(spark):
    values_by_kind = {
        "missing": [None, ""],
        "int": [" 7 ", "+5", "$85", "02134", "3000000000"],
        "double": ["$1,250.00", "1,200", "1e3", ".5", "9223372036854775808"],
        "string": [" ", "95%", "$$5", "$", "1d", "inf", "NaN", "1e999", "2019-09-14"],
    }
    expected = {
        value: kind for kind, values in values_by_kind.items() for value in values
    }
    assert_maps(spark, lambda cell: cells.infer_cell(cell).kind, expected)


def test_parses_brace_delimited_and_json_lists(spark):
    expected = {
        '{Wifi,"Pots, pans","40" screen"}': ["Wifi", "Pots, pans", '40" screen'],
        '["Wifi", null]': ["Wifi", None],
        "{}": [],
        "Wifi": None,
        "[cut": None,
    }
    assert_maps(spark, cells.as_list, expected)


def test_quotes_only_numbers_that_parsing_would_reformat(spark):
    expected = {
        '{"a": 3.0, "b":2.5, "c": 1e3, "d": 10}': '{"a": "3.0", "b":2.5, "c": "1e3", "d": 10}',
        '{"a: 1.0": "say \\": 2.0", "b": [1.0]}': '{"a: 1.0": "say \\": 2.0", "b": [1.0]}',
    }
    assert_maps(spark, keep_number_spelling, expected)


def test_duplicate_keys_keep_last_value_in_large_json_object(spark):
    filler_members = "".join(f'"{key}": 0, ' for key in range(200_000))
    document = lit('{"a": 1, ' + filler_members + '"a": 2, "7": 3}')
    pairs = spark.range(1).select(
        inline(members(parse_strict(document, "map<string,int>")))
    )
    assert_rows_equal(pairs.groupBy("value").count(), [(0, 199_999), (2, 1), (3, 1)])


def test_extracts_file_extension_and_url_path(spark):
    assert_maps(
        spark,
        text.file_extension,
        {"a/b.csv": ".csv", "b.csv.BAK": ".BAK", "b.7z": "", "a.b/c": ""},
    )
    expected_paths = {
        "https://a.example.com:8443/são paulo/100%.gz?x=/1#y": "/são paulo/100%.gz",
        "http://example.com.example.org/a.com/b": "/a.com/b",
        "http://example.com?next=/a": None,
        "a/b": None,
    }
    assert_maps(spark, text.url_path, expected_paths)


def test_contains_any_matches_literals_ignoring_only_ascii_case(spark):
    expected = {
        "x\nBROKEN": True,
        "bro\N{KELVIN SIGN}en": False,
        "a.b": True,
        "axb": False,
        None: None,
    }
    assert_maps(
        spark, lambda _: text.contains_any("value", ["broken", "a.b"]), expected
    )
    assert_maps(spark, lambda _: text.contains_any("value", []), {"anything": False})


def test_elapsed_time_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    dst_transition = [
        (datetime(2019, 3, 10, 1, 30), datetime(2019, 3, 10, 2, 30, 0, 1))
    ]
    interval_df = session.createDataFrame(
        dst_transition, "start timestamp_ntz, end timestamp_ntz"
    )
    assert (
        interval_df.select(numbers.elapsed_micros("start", "end")).first()[0]
        == 3_600_000_001
    )
