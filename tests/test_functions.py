"""Test edge cases of column expressions and row filters."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from wickgrid.functions.clock import format_moment, interval_start, parse_moment
from wickgrid.functions.numbers import floor_div, is_finite, is_significant
from wickgrid.functions.text import escape_file_name, unescape_file_name
from wickgrid.operators.trades import (
    filter_dates,
    filter_session,
    filter_symbols,
    normalize_trades,
)
from wickgrid.sources.scratch import create_local_df

hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, data_type, values, expression):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression(F.col("x"))).collect()]


@hypothesis_settings
@given(st.lists(st.datetimes(), min_size=20))
def test_timestamp_format_and_parse_round_trip(spark, timestamps):
    timestamps = [
        ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        for ts in [*timestamps, datetime(2019, 3, 10, 2, 30)]
    ]
    formatted = evaluate_expression(spark, "timestamp_ntz", timestamps, format_moment)
    assert formatted == [f"{ts.year:04d}{ts:%m%d%H%M%S%f}"[:17] for ts in timestamps]
    assert evaluate_expression(spark, "string", formatted, parse_moment) == timestamps


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        "20190229100000000",
        "20191224240000000",
        "20191224105960000",
        "20191224100000000\n",
        "x" * 17,
        "",
        None,
    ]
    assert evaluate_expression(spark, "string", values, parse_moment) == [None] * len(
        values
    )


def test_intervals_are_aligned_to_midnight(spark):
    days = [(1969, 12, 31), (2019, 3, 10), (2019, 11, 3)]
    starts = evaluate_expression(
        spark,
        "timestamp_ntz",
        [datetime(*day, 10, 3) for day in days],
        lambda ts: interval_start(ts, 420_000),
    )
    assert starts == [datetime(*day, 10, 2) for day in days]


def test_floor_division_is_exact_at_bigint_bounds(spark):
    values = [-(2**63), -25, -24, -1, 0, 23, 24, 2**63 - 1]
    assert evaluate_expression(spark, "bigint", values, lambda x: floor_div(x, 24)) == [
        value // 24 for value in values
    ]


def test_nan_is_neither_finite_nor_significant(spark):
    values = [float("nan"), float("-inf"), 1e-9, -2e-9, None]
    assert evaluate_expression(spark, "double", values, is_finite) == [
        False,
        False,
        True,
        True,
        None,
    ]
    assert evaluate_expression(spark, "double", values, is_significant) == [
        False,
        True,
        False,
        True,
        None,
    ]


@hypothesis_settings
@given(st.lists(st.text(max_size=15), min_size=20))
def test_file_name_escaping_is_safe_and_reversible(spark, names):
    names = [*names, "", "~", "..", "_SUCCESS", "a b+c", "x.GZ"]
    escaped = evaluate_expression(spark, "string", names, escape_file_name)
    assert all(
        name.isascii() and name[0] not in "._" and not set(name) & set("/\\:*?[{ +@,")
        for name in escaped
    )
    assert evaluate_expression(spark, "string", escaped, unescape_file_name) == names


def test_long_file_names_are_truncated_without_collision(spark):
    first, second = evaluate_expression(
        spark, "string", ["я" * 200 + "1", "я" * 200 + "2"], escape_file_name
    )
    assert first != second and len(first) == len(second) == 240


def test_file_names_within_length_limit_are_not_truncated(spark):
    names = ["я" * 40, "я" * 120, "_/ +%" + "\U0001f600" * 50, "x" * 240]
    escaped = evaluate_expression(spark, "string", names, escape_file_name)
    assert escaped[1:] == [names[1], "%5F%2F%20%2B%25" + "\U0001f600" * 50, names[3]]
    assert evaluate_expression(spark, "string", escaped, unescape_file_name) == names


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AB", ["AB"]),
        ('"AB|XA."', ["AB", "XAB"]),
        ('A.?"', ["AB"]),
        ("(?i)ab", ["AB", "ab"]),
        (r"\QA.B", ["A.B"]),
        (r"\QA.\EB", ["A.B"]),
        ("(?x) A B  # two letters", ["AB"]),
        ("A#B", ["A#B"]),
    ],
)
def test_symbol_filter_requires_full_regex_match(spark, pattern, expected):
    symbols_df = create_local_df(
        spark,
        [(s,) for s in ["AB", "XAB", "AB\n", "AB ", "ab", "A.B", "A#B", None]],
        "symbol string",
    )
    assert_rows_equal(
        filter_symbols(symbols_df, pattern), [(symbol,) for symbol in expected]
    )


def test_date_and_session_filters_compare_lexicographically_without_wraparound(spark):
    timestamps = [
        datetime(2019, 2, 28, 23, 59),
        datetime(2019, 3, 1),
        datetime(9999, 12, 31, 1),
    ]
    trades_df = create_local_df(
        spark, [(ts,) for ts in [*timestamps, None]], "ts timestamp_ntz"
    )
    assert_rows_equal(
        filter_dates(trades_df, "20190230", "99999999"),
        [(timestamps[1],), (timestamps[2],)],
    )
    assert_rows_equal(
        filter_dates(trades_df, "00000000", "20190301"), [(timestamps[0],)]
    )
    assert_rows_equal(
        filter_session(trades_df, "0099", "2400"), [(timestamps[0],), (timestamps[2],)]
    )
    assert_rows_equal(filter_session(trades_df, "2200", "0200"), [])


def test_normalize_trades_casts_columns_and_rejects_malformed_values(spark):
    def normalize_row(*row):
        return normalize_trades(
            create_local_df(spark, [row], "s int, m string, p string, d string"),
            "s",
            "m",
            "p",
            "d",
        )

    assert_rows_equal(
        normalize_row(7, "20110111100000080", "30.46", None),
        [("7", datetime(2011, 1, 11, 10, 0, 0, 80_000), None, 30.46)],
    )
    with pytest.raises(PySparkException, match="cannot convert m"):
        normalize_row(7, "20111311100000080", "30.46", "1").collect()
