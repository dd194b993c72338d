"""Tests for exact decimal arithmetic and strict parsing."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit, format_year_month
from tallyhouse.functions.money import rounded_ratio
from tallyhouse.functions.parsing import (
    parse_json_array,
    parse_json_object,
    parse_value,
)
from tallyhouse.functions.text import matches_code
from tests.support.data import settings, to_tuples

CENTS = st.integers(-(10**26), 10**26) | st.integers(-400, 400)


def divide_and_round_exactly(numerator: int, denominator: int) -> Decimal | None:
    if not denominator:
        return None
    ratio = Fraction(numerator, denominator)
    hundredths = int(abs(ratio) * 100 + Fraction(1, 2))
    return Decimal(f"{-hundredths if ratio < 0 else hundredths}E-2")


@search(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=30))
@example([(1, 200), (-1, 200), (49_999_999_999, 10**13), (5, 0)])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    rows = [(Decimal(f"{n}E-2"), Decimal(f"{d}E-2")) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    assert to_tuples(df.select(rounded_ratio(df.n, df.d))) == [
        (divide_and_round_exactly(*p),) for p in pairs
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("int", {"-7": -7, "+007": 7}, ["2147483648", "1.0", " 1", "1\n", "", "١"]),
        (
            "decimal(4,2)",
            {"-0.005": Decimal("-0.01"), ".5": Decimal("0.5")},
            ["99.995", "1e1", "1,5", "."],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T00"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
                "2025-03-09 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_value_parses_strict_formats_and_returns_null_otherwise(
    spark, data_type, readable, unreadable
):
    df = spark.createDataFrame(
        [(text,) for text in [*readable, *unreadable]], "text string"
    )
    actual = dict(to_tuples(df.select("text", parse_value(df.text, data_type))))
    assert actual == readable | dict.fromkeys(unreadable)


def test_json_parsers_require_single_complete_value_of_expected_type(spark):
    # The malformed inputs are synthetic.
    texts = [
        ' {"a": "1", "b": null, "c": 2} ',
        '["1", null]',
        '{"a": "1"',
        '{"a": "1"}]',
        "{},{}",
        "null",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [
        tuple(row)
        for row in df.select(
            parse_json_object("text"), parse_json_array("text")
        ).collect()
    ] == [
        ({"a": "1", "b": None, "c": "2"}, None),
        (None, ["1", None]),
        *[(None, None)] * 5,
    ]


def test_json_parsers_reject_input_that_closes_the_wrapper_array(spark):
    texts = [
        '{"full_name":"x"},null]',
        '{"a":"x"},{"end":"0"}]',
        '{"a":"x"}]',
        '["x"],null]',
        '["x"],["0"]]',
        '["x"]]',
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert set(
        map(
            tuple,
            df.select(parse_json_object("text"), parse_json_array("text")).collect(),
        )
    ) == {(None, None)}


def test_parse_json_array_preserves_numeric_literals(spark):
    long_text = '7, \\"8\\"]' * 20_000
    texts = [f'[12345678.90, -1e3 , "{long_text}"]', "[01]", "[1.]"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected_values = ["12345678.90", "-1e3", long_text.replace("\\", "")]
    assert to_tuples(df.select(parse_json_array("text"))) == [
        (expected_values,),
        (None,),
        (None,),
    ]


def test_matches_code_ignores_only_case_and_trailing_spaces(spark):
    df = spark.createDataFrame(
        [("PAID  ",), (" paid",), ("paid\t",), (None,)], "status string"
    )
    assert to_tuples(df.select(matches_code("status", "paid"))) == [
        (True,),
        (False,),
        (False,),
        (None,),
    ]


def test_timestamps_are_independent_of_session_time_zone(spark):
    timestamp = datetime(2025, 3, 31, 23, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        df = spark.range(1).select(timestamp_ntz_lit(timestamp).alias("time"))
        assert to_tuples(df.select("time", format_year_month(F.col("time")))) == [
            (timestamp, "2025-03")
        ]
