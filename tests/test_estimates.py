"""Tests that approximate aggregations match exact results within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, floor, lit, timestamp_seconds, when

from tablescribe.operators.estimates import (
    approx_active_sessions,
    approx_call_latency,
    approx_frequent_utterances,
)
from tablescribe.plans import model_calls, raw_log, reports, sql
from tests.samples import make_timestamp, generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql


def _check_active(report, events):
    assert sorted(row.event_date for row in report) == sorted(
        {event["ts"].date() for event in events}
    )
    for row in report:
        for suffix, days in (("", 1), ("_7d", 7)):
            window_events = [
                event
                for event in events
                if timedelta(0) <= row.event_date - event["ts"].date() < timedelta(days)
            ]
            assert days > 1 or row.events == len(window_events)
            for metric, field in (
                ("sessions", "session_id"),
                ("campaigns", "campaign"),
            ):
                exact_count = len({event[field] for event in window_events} - {None})
                assert abs(row[metric + suffix] - exact_count) <= 0.05 * exact_count


def _check_latency(report, calls):
    assert sum(row.calls for row in report) == len(calls)
    for row in report:
        group_calls = (
            call
            for call in calls
            if (call["finished_at"].date(), call["model_name"]) == row[:2]
        )
        latencies = sorted(call["latency_ms"] for call in group_calls)
        assert (row.calls, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = math.floor((quantile - 0.002) * len(latencies))
            max_rank = math.ceil((quantile + 0.002) * len(latencies))
            assert estimate in latencies[max(min_rank, 1) - 1 : max_rank]


def _check_phrases(report, texts):
    exact_counts = Counter(text.strip().lower() for text in texts if text.strip())
    total = exact_counts.total()
    approx_counts = {phrase: count for phrase, count, _ in report}
    assert {row[-1] for row in report} == {total}
    assert approx_counts.keys() >= {
        phrase for phrase, count in exact_counts.items() if count >= 0.002 * total
    }
    assert all(
        abs(count - exact_counts[phrase]) <= 0.001 * total <= exact_counts[phrase]
        for phrase, count in approx_counts.items()
    )


def test_estimates_stay_within_error_bounds_on_edge_cases(spark, odd_archive):
    tables = generate_edge_case_tables()
    _check_active(
        reports.approx_active_sessions(spark, odd_archive).collect(),
        tables["stored_events"],
    )
    _check_latency(
        model_calls.approx_call_latency(spark, odd_archive).collect(),
        tables["model_responses"],
    )
    texts = run_sql(odd_archive, sql.render_statement("seen_context"))[
        "text"
    ].to_pylist()
    _check_phrases(
        collect_sorted_rows(raw_log.approx_frequent_utterances(spark, odd_archive)),
        texts,
    )


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark):
    row_id = col("id")
    timestamp = timestamp_seconds(
        lit(make_timestamp(0).timestamp()) + row_id % 3 * 4 * 86_400
    )
    df = spark.range(150_000).select(
        timestamp.alias("ts"),
        timestamp.alias("finished_at"),
        (row_id % 70_001).cast("string").alias("session_id"),
        when(row_id % 3 > 0, row_id % 5).cast("string").alias("campaign"),
        lit("scriba").alias("model_name"),
        F.hash(row_id).alias("latency_ms"),
        # Half of the phrases are unique, and the rest range from rare to common.
        when(row_id % 2 == 0, -row_id)
        .otherwise(floor(cbrt(row_id) * 9))
        .cast("string")
        .alias("text"),
    )
    rows = df.toArrow().to_pylist()
    _check_active(approx_active_sessions(df).collect(), rows)
    _check_latency(approx_call_latency(df).collect(), rows)
    _check_phrases(
        collect_sorted_rows(approx_frequent_utterances(df)),
        [row["text"] for row in rows],
    )
