"""Tests for clock strings (elapsed time in a recording) and absolute timestamps."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tablescribe.functions.clock import (
    parse_clock_setting,
    clock_to_seconds,
    seconds_to_clock,
)
from tablescribe.functions.instants import (
    MINUTE,
    bucket_start,
    format_ingest_ts,
    parse_ingest_ts,
    utc_date,
    week_start,
)
from tests.support import evaluate

few_examples = settings(max_examples=8, deadline=None, database=None)


def test_clock_to_seconds_accepts_one_to_three_components_without_range_checks(spark):
    cases = {
        "00:02:40": 160,
        "2:40": 160,
        "40": 40,
        "0:75": 75,
        "999999999:0:0": 999_999_999 * 3600,
    }
    cases |= dict.fromkeys(
        ["1:2:3:4", "1234567890", "1::2", "-5", " 5", "5\n", "٣", "x", "", None]
    )
    assert (
        dict(zip(cases, evaluate(spark, clock_to_seconds(col("x")), list(cases))))
        == cases
    )


def test_seconds_are_truncated_and_hours_never_wrap(spark):
    actual = evaluate(
        spark, seconds_to_clock(col("x")), [0.0, 160.9, 360_000.0, None], "double"
    )
    assert actual == ["00:00:00", "00:02:40", "100:00:00", None]


@few_examples
@given(st.lists(st.integers(0, 10**9), min_size=50))
def test_seconds_round_trip_through_clock_format(spark, seconds):
    assert (
        evaluate(spark, clock_to_seconds(seconds_to_clock(col("x"))), seconds, "bigint")
        == seconds
    )


def test_invalid_clock_setting_raises_instead_of_returning_null():
    with pytest.raises(ValueError, match="not a clock"):
        parse_clock_setting("10 min")


@few_examples
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=50,
    )
)
def test_ingest_ts_has_six_fractional_digits_and_round_trips(spark, timestamps):
    formatted = evaluate(
        spark, format_ingest_ts(col("x")), [*timestamps, None], "timestamp"
    )
    assert formatted == [*(f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z" for ts in timestamps), None]
    assert evaluate(spark, parse_ingest_ts(col("x")), formatted) == [*timestamps, None]


def test_parse_ingest_ts_requires_valid_iso_timestamp_with_timezone(spark):
    noon = datetime(2026, 3, 8, 12, tzinfo=UTC)
    cases = {
        "2026-03-08T12:00:00Z": noon,
        "2026-03-08T14:30:00.5+02:30": noon + timedelta(seconds=0.5),
        "2026-03-08T11:30:00-00:30": noon,
        "2026-03-09T11:00:00+23:00": noon,
    }
    invalid_inputs = [
        "00:00:47",
        "2026-03-08T12:00:00",
        "2026-03-08 12:00:00Z",
        "2026-02-30T12:00:00Z",
    ]
    cases |= dict.fromkeys(
        [
            *invalid_inputs,
            "2026-03-08T24:00:00Z",
            "2026-03-08T12:00:00.1234567Z",
            "now",
            "",
        ]
    )
    assert (
        dict(zip(cases, evaluate(spark, parse_ingest_ts(col("x")), list(cases))))
        == cases
    )


def test_buckets_are_start_inclusive_and_end_exclusive(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    actual = evaluate(
        spark,
        bucket_start(col("x"), 7 * MINUTE),
        [epoch - microsecond, epoch, epoch + microsecond],
        "timestamp",
    )
    assert actual == [epoch - 7 * MINUTE, epoch, epoch]


def test_days_and_weeks_start_at_midnight_utc(spark):
    monday = datetime(2026, 3, 9, tzinfo=UTC)
    date_and_week = array(utc_date(col("x")), week_start(col("x")))
    actual = evaluate(
        spark, date_and_week, [monday - timedelta(microseconds=1), monday], "timestamp"
    )
    assert actual == [
        [date(2026, 3, 8), date(2026, 3, 2)],
        [date(2026, 3, 9), date(2026, 3, 9)],
    ]
