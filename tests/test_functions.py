"""Test column expressions on hand-picked values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewright.functions import dates, markup, numbers, prices
from pricewright.functions.json_text import parse_strict_json
from tests.support.compare import records
from tests.support.tables import utc_datetime


def assert_maps(spark, function, cases):
    """Assert that the column function maps each key of `cases` to its value."""
    input_df = spark.range(1).select(
        F.explode(F.array(*map(F.lit, cases))).alias("given")
    )
    output_rows = records(input_df.select(function(F.col("given")).alias("result")))
    assert dict(zip(cases, (row["result"] for row in output_rows))) == cases


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            numbers.parse_number,
            {
                "-1.5": -1.5,
                "+.5": 0.5,
                "7.": 7,
                "0": 0,
                "0" * 400 + "1": 1,
                "9" * 400: None,
            }
            | {"1" + "0" * 308: 1e308, "2" + "0" * 308: None}
            | dict.fromkeys(
                ["", ".", "-", "1e3", " 1", "1\n", "1.2.3", "NaN", "1d", "٣", None]
            ),
        ),
        (numbers.parse_money, {"$1,234.50": 1234.5, "-$2": -2, "N/A": None, "$": None}),
        (numbers.parse_percent, {"-2.5%": -2.5, "+3%": 3, "—": None, "1,000%": None}),
        (
            numbers.parse_digits,
            {"72 (Greed)": 72, "-1.5": 15, "none": None, "9" * 19: None},
        ),
        (
            numbers.parse_bracket_percent,
            {"17/30 (57%)": 57, "(1.5%) (2%)": 2, "57%": None},
        ),
        (
            numbers.parse_first_number,
            {"$45,100.25 (3.1%)": 45100.25, "-3": 3, "ca. 3": None},
        ),
    ],
)
def test_parses_numeric_strings(spark, parse, cases):
    assert_maps(spark, parse, cases)


def test_parses_only_supported_date_formats(spark):
    date_only_inputs = [
        "March 5, 2024",
        "Mar 05, 2024",
        "2024-03-05",
        "3/5/2024",
        "03/05/2024",
    ]
    invalid_inputs = [
        "Sept 5, 2024",
        "March 5 2024",
        "2024-3-5",
        "2023-02-29",
        "13/5/2024",
        "3/5/24",
        "0000-01-01",
        "2024-03-05 24:00:00",
        "2024-03-05T09:30:00",
        " 2024-03-05",
    ]
    cases = {
        **dict.fromkeys(date_only_inputs, utc_datetime("2024-03-05")),
        "2024-03-05 09:30:00": utc_datetime("2024-03-05 09:30"),
        "2024-03-05T01:30:00+03:00": utc_datetime("2024-03-04 22:30"),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, dates.parse_date_text, cases)


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (dates.parse_iso_date, {"2024-02-29": date(2024, 2, 29), "2024-02-29T": None}),
        (dates.parse_iso_date, {"2024": None, "2024-2-9": None, "2023-02-29": None}),
        (dates.parse_us_date, {"1/2/2024": date(2024, 1, 2), "2024-01-02": None}),
        (
            dates.parse_month_text,
            {"May 2024": date(2024, 5, 1), "June 2024": date(2024, 6, 1)},
        ),
        (
            dates.parse_year_text,
            {"2040": date(2040, 1, 1), "40": None, "2040-01": None},
        ),
    ],
)
def test_parses_day_month_and_year_strings(spark, parse, cases):
    assert_maps(spark, parse, cases)


def test_timestamp_conversions_use_utc(spark):
    year_end = utc_datetime("2024-12-31 23:59:59.999")
    pre_epoch = utc_datetime("1969-12-31 23:59:59.5")
    assert_maps(
        spark,
        dates.utc_date,
        {year_end: date(2024, 12, 31), pre_epoch: date(1969, 12, 31)},
    )
    assert_maps(spark, dates.utc_month, {year_end: date(2024, 12, 1)})
    assert_maps(spark, dates.utc_hour, {year_end: utc_datetime("2024-12-31 23:00")})
    assert_maps(
        spark, dates.utc_midnight, {date(2040, 1, 1): utc_datetime("2040-01-01")}
    )
    assert_maps(spark, dates.epoch_to_utc, {-500.0: pre_epoch})
    format_cases = {
        year_end: "2024-12-31 23:59:59+00:00",
        pre_epoch: "1969-12-31 23:59:59+00:00",
    }
    assert_maps(spark, dates.format_utc, format_cases)


def test_next_local_date_respects_daylight_saving_time(spark):
    cases = {
        utc_datetime("2024-01-10 04:30"): date(2024, 1, 10),
        utc_datetime("2024-07-10 04:30"): date(2024, 7, 11),
    }
    assert_maps(
        spark, lambda now: dates.next_local_date(now, "America/New_York"), cases
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    in_range = {
        -39.0: -30,
        -4.0: -4,
        -1.0: -1,
        0.0: 1,
        1.0: 1,
        4.0: 4,
        4.000001: 6,
        40.0: 40,
    }
    rounding_cases = {(1.04 - 1) * 100: 4, 4.0000004: 4, -39.9999996: None}
    out_of_range = dict.fromkeys([-40.0, 40.000001, 1e30, -1e30, None])
    assert_maps(spark, prices.change_bucket, in_range | rounding_cases | out_of_range)
    assert_maps(
        spark, lambda c: prices.change_bucket(c, (-100, 0, 500)), {-99.0: 0, 41.0: 500}
    )


def test_band_bounds_are_exact_and_inclusive(spark):
    string_cases = {
        "1.133": True,
        "1.067": True,
        "1.133000000000000001": False,
        "1.0669": False,
    }
    cases = {Decimal(text): in_band for text, in_band in string_cases.items()}
    assert_maps(
        spark,
        lambda price: prices.is_within_band(price, F.lit(Decimal("1.1")), 3),
        cases,
    )


def test_element_text_strips_tags_and_decodes_entities(spark):
    cases = {
        "<td> <b title='>'>a</b>&nbsp;\n</td>": "a",
        "&lt;b&gt; &amp;amp; R&D &unknown; 1 < 2": "<b> &amp; R&D &unknown; 1 < 2",
        "&#36;&#x24;&dollar;&#036 &apos;&eacute;&#128640;": "$$$$ 'é🚀",
        "1&#150;2&nbsp5 &notit; &#00000000000000000065;&#129;": "1–2\xa05 ¬it; A\x81",
        **dict.fromkeys(
            ["&#0;", "&#xD800;", "&#1114112;", "&#99999999999999999999;"], "\ufffd"
        ),
        None: None,
    }
    assert_maps(spark, markup.element_text, cases)


def test_elements_are_matched_by_exact_class_name(spark):
    cases = {
        '<div class="a-b">no</div><DIV id=1 CLASS = "x a">y<div>e</div>s</DIV>no': "yes",
        "<div data-class='a' title=' class=a '>no</div><div class=a>yes</div>": "yes",
        '<divider class="a">no</divider><div class="A">no</div>': None,
    }
    assert_maps(
        spark,
        lambda html: markup.element_text(markup.find_first_element(html, "div", "a")),
        cases,
    )


def test_get_attribute_supports_all_quoting_styles(spark):
    cases = {
        '<a x-k="1" k="2 3">': "2 3",
        "<a K = '2'>": "2",
        "<a k=2>": "2",
        "<a><b k=2>": "",
    }
    assert_maps(spark, lambda element: markup.get_attribute(element, "k"), cases)


def test_strict_json_parsing_rejects_malformed_input(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a": NaN}',
        "",
    ]
    cases = {
        ' {"b": {}, "a": 1}\n': 1,
        '{"b": [1,], "a": 1}': None,
        **dict.fromkeys(malformed),
    }
    schema = "struct<a: double, b: array<int>>"
    assert_maps(spark, lambda text: parse_strict_json(text, schema)["a"], cases)
