"""Unit tests for column expressions. The malformed payloads are synthetic test data."""

import math
from datetime import date

from pyspark.sql import functions as F

from closebell.functions.dates import parse_dmy_date, parse_iso_date
from closebell.functions.numbers import parse_number, price_ratio
from closebell.functions.payloads import key_types, parse_json_fields
from closebell.functions.text import split_csv_line, token_to_null, unquote, words


def assert_maps(spark, column_fn, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


def test_parses_day_month_year_dates(spark):
    valid = dict.fromkeys(["3/1/2022", "03/01/2022", " 3/01/2022 "], date(2022, 1, 3))
    invalid = [
        "31/02/2022",
        "29/2/2023",
        "2022-01-03",
        "3/1/22",
        "3/1/2022\n",
        "003/1/2022",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_dmy_date,
        {**valid, **dict.fromkeys(invalid), "29/2/2024": date(2024, 2, 29)},
    )


def test_parse_iso_date_ignores_time_component(spark):
    valid = dict.fromkeys(
        ["2022-01-03", "2022-01-03 23:00:00-03:00", "2022-01-03T01:00"],
        date(2022, 1, 3),
    )
    assert_maps(
        spark,
        parse_iso_date,
        {**valid, **dict.fromkeys(["2022-1-3", "2022-02-30", "2022", "NaT", None])},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "5.": 5.0, "3.4E-4": 0.00034}
    invalid = dict.fromkeys(
        ["1,5", "1d", "0x1p3", "NaN", "Infinity", "1e999", ".", "--", "", None]
    )
    assert_maps(spark, parse_number, {**valid, **invalid})


def test_price_ratio_handles_division_by_zero(spark):
    cases = {
        (6.0, 3.0): 2.0,
        (5.0, 0.0): math.inf,
        (-5.0, 0.0): -math.inf,
        (0.0, 0.0): None,
        (None, 1.0): None,
    }
    cases[math.inf, math.inf] = None
    pairs_df = spark.createDataFrame(list(cases), "a double, b double")
    ratios_df = pairs_df.withColumn("q", price_ratio(F.col("a"), F.col("b")))
    assert {(a, b): q for a, b, q in ratios_df.collect()} == cases


def test_only_exact_null_tokens_become_null(spark):
    cases = {
        **dict.fromkeys(["", "NA", "N/A", "null", "NaN"]),
        **{text: text for text in ["na", " NA", "NULL", " "]},
    }
    assert_maps(spark, lambda _: token_to_null("text"), cases)


def test_split_csv_line_ignores_quoted_delimiters(spark):
    long_field = 'x,""' * 50_000
    cases = {
        "a, b ,,": ["a", "b", "", ""],
        ' "1,5" ," b ",""': ["1,5", "b", ""],
        '"open,2': ['"open', "2"],
        f'"{long_field}",1': [long_field, "1"],
    }
    assert_maps(spark, lambda line: F.transform(split_csv_line(line), unquote), cases)


def test_tokenization_ignores_case_and_punctuation(spark):
    assert_maps(
        spark,
        words,
        {"Café, CAFÉ; 5G!": ["CAFÉ", "CAFÉ", "5G"], "Straße": ["STRASSE"], "...": []},
    )


def test_payload_must_be_a_single_json_object(spark):
    invalid = [
        '{"a":"x"} junk',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"}]}',
        '{"a":"x"},{"a":"0"}]}',
        '[{"a":"x"}]',
        '{"a":"x"',
    ]
    invalid += [
        "{'a':'x'}",
        '{"a":"x",}',
        '{"a":"x","b":NaN}',
        '{"a":"\\,"b":"y"}',
        "null",
        '"x"',
        "",
        None,
    ]
    assert_maps(
        spark, lambda payload: parse_json_fields(payload, ["a"]), dict.fromkeys(invalid)
    )
    assert_maps(spark, key_types, dict.fromkeys(invalid))


def test_parses_top_level_json_fields(spark):
    cases = {
        ' {"a":"\\u00e9"}\n': ("é",),
        '{"a":"x","a":"y"}': ("y",),
        '{"a":"x","a":null}': (None,),
        '{"A":"x","b":{"a":"nested"}}': (None,),
        '{"a": {"b": [1, true]}}': ('{"b":[1,true]}',),
        "{}": (None,),
    }
    assert_maps(spark, lambda payload: parse_json_fields(payload, ["a"]), cases)


def test_key_types(spark):
    long_text = '\\"x' * 50_000
    cases = {
        '{"a":"12","b":12}': [("a", "string"), ("b", "number")],
        '{"c":"Infinity","d":1e999}': [("c", "string"), ("d", "number")],
        '{"a":[],"b":{"c":1,"c":2},"":false}': [
            ("a", "array"),
            ("b", "object"),
            ("", "boolean"),
        ],
        '{"a":1,"b":"","\\u0061":null}': [("b", "string"), ("a", "null")],
        f'{{"a":"{long_text}"}}': [("a", "string")],
        "{}": [],
    }
    assert_maps(spark, key_types, cases)
