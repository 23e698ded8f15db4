"""Tests for streaming consumers of the enriched log, covering restarts, late events and replayed batches."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta
from queue import Queue
from random import Random

import pytest

from tablescribe.functions.instants import SECOND
from tablescribe.plans import live, sql
from tablescribe.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tablescribe.sources.logs import FileLog
from tablescribe.sources.stores import EventStores
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming import store_loader, tables
from tablescribe.streaming.alerts import HighRiskAlerts
from tablescribe.streaming.dashboard import RecentDashboard
from tablescribe.streaming.overdue import OverdueMessages
from tablescribe.streaming.panels import BoundedHistogram, LivePanels
from tablescribe.streaming.running import CATCH_UP_TRIGGER, Pace, await_queries
from tablescribe.streaming.sessions import SessionFeed, Sittings
from tablescribe.streaming.store_loader import start_store_loader
from tests.samples import (
    make_timestamp,
    make_delivery,
    make_raw_delivery,
    append_to_log,
)
from tests.support import delete_last_commit, collect_sorted_rows, run_sql, table


@pytest.fixture
def log(tmp_path):
    return FileLog(f"{tmp_path}/log")


@pytest.fixture
def follow(spark, log):
    def append_and_process(view, deliveries):
        append_to_log(spark, log, deliveries)
        query = view.start(log, CATCH_UP_TRIGGER)
        await_queries([query])
        return query

    return append_and_process


def test_panels_count_events_exactly_once_across_retries_restarts_and_compactions(
    spark, follow, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_BETWEEN_FOLDS", 1)
    view = LivePanels(spark, f"{tmp_path}/view")
    assert collect_sorted_rows(view.read(), "panel", "events") == [("total", 0)]
    follow(view, [make_delivery(0, {"party_risk": "low"}), make_delivery(1, {})])
    delete_last_commit(tmp_path / "view/progress/changes")
    follow(
        view,
        [
            make_delivery(1, {}),
            make_delivery(2, {"party_risk": "low"}),
            make_delivery(3, {}, seconds=-90_000),
        ],
    )
    counts = (
        view.read()
        .filter("panel IN ('total', 'risk')")
        .select("panel", "party_risk", "events")
    )
    assert collect_sorted_rows(counts) == [
        ("risk", None, 2),
        ("risk", "low", 2),
        ("total", None, 4),
    ]


def test_compaction_rewrites_base_files_only_when_deltas_are_larger(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_BETWEEN_FOLDS", 2)
    id_table = tables.MergeOnReadTable(
        spark, str(tmp_path), "id bigint", fold=lambda df: df.dropDuplicates(["id"])
    )

    def append_and_list_files(batch_id, ids):
        id_table.append(
            spark.range(ids.start, ids.stop, numPartitions=1),
            BatchId("query", batch_id),
        )
        return set(id_table.changes().inputFiles())

    base_files = append_and_list_files(0, range(10_000))
    for batch_id in (1, 2, 3):
        files = append_and_list_files(batch_id, range(-2, 0))
        assert base_files < files and len(files) == 2
    assert base_files.isdisjoint(append_and_list_files(4, range(5_000, 30_000)))
    assert collect_sorted_rows(id_table.changes(), "id") == [
        (n,) for n in range(-2, 30_000)
    ]


def test_small_batch_scans_fraction_of_lookback_buffer(spark, tmp_path):
    buffer = tables.LookbackBuffer(
        spark, str(tmp_path), "id bigint, msg_offset bigint", ["id"], length=5
    )
    buffer.extend(
        spark.range(100_000).selectExpr("id", "id AS msg_offset"), BatchId("query", 0)
    )
    matches = buffer.of(spark.range(0, 100_000, 10_000))
    assert sorted(row.id for row in matches.collect()) == list(
        range(0, 100_000, 10_000)
    )
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() <= 10_000
    assert buffer.of(spark.range(99_000, 101_000)).count() == 1000


def test_late_event_merges_two_session_windows(spark, follow, tmp_path):
    view = Sittings(spark, f"{tmp_path}/view")
    follow(view, [make_delivery(0, {}, seconds=0), make_delivery(1, {}, seconds=3600)])
    assert view.read().count() == 2
    follow(view, [make_delivery(2, {}, seconds=1800)])
    assert collect_sorted_rows(view.read()) == [
        (None, make_timestamp(0), make_timestamp(3600), 3, 0)
    ]


def test_late_event_does_not_evict_newer_event_from_feed(spark, follow, tmp_path):
    view = SessionFeed(spark, f"{tmp_path}/view")
    follow(view, [make_delivery(n, {}, seconds=n * 10) for n in range(1, 6)])
    follow(
        view,
        [
            make_delivery(5, {}, seconds=50),
            make_delivery(6, {}, seconds=5),
            make_delivery(7, {}, seconds=35),
        ],
    )
    assert [
        offset
        for _, offset in collect_sorted_rows(view.read(), "feed_pos", "msg_offset")
    ] == [5, 4, 7, 3, 2]


def test_bounded_histogram_evicts_closed_buckets_and_drops_events_behind_watermark(
    spark, follow, tmp_path
):
    view = BoundedHistogram(spark, f"{tmp_path}/view")
    follow(view, [make_delivery(n, {}, seconds=n * 300) for n in range(20)])
    follow(view, [make_delivery(20, {}, seconds=19 * 300 - 599)])
    query = follow(view, [make_delivery(21, {}, seconds=1)])
    assert [count for _, _, count in collect_sorted_rows(view.read())] == [1] * 17 + [
        2,
        1,
        1,
    ]
    assert all(
        operator["numRowsTotal"] <= 4
        for operator in query.lastProgress["stateOperators"]
    )


@pytest.mark.parametrize("kind", ["sample_archive", "odd_archive"])
def test_bounded_histogram_counts_all_on_time_events(spark, request, kind):
    archive = request.getfixturevalue(kind)
    on_time_counts = Counter()
    total_counts = Counter()
    max_ts = None
    for event in (
        run_sql(archive, sql.render_statement("read_enriched_stream"))
        .sort_by("msg_offset")
        .to_pylist()
    ):
        ts = event["ts"]
        group_key = (
            ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0),
            event["party_risk"],
        )
        max_ts = max(max_ts or ts, ts)
        total_counts[group_key] += 1
        on_time_counts[group_key] += max_ts - ts < timedelta(minutes=10)
    histogram_rows = collect_sorted_rows(live.live_histogram_late_limit(spark, archive))
    actual_counts = Counter(
        {
            (bucket.replace(tzinfo=None), risk): count
            for bucket, risk, count in histogram_rows
        }
    )
    assert len(+actual_counts) == len(histogram_rows)
    assert on_time_counts <= actual_counts <= total_counts


def test_high_risk_streak_survives_restart_and_alerts_once(spark, follow, tmp_path):
    view = HighRiskAlerts(spark, f"{tmp_path}/view")
    events = [
        make_delivery(n, {"party_risk": risk})
        for n, risk in enumerate(["high", "high", "unknown", "high", "high"])
    ]
    for deliveries, expected_alerts in (
        (events[:2], []),
        (events[1:4], [(0, 3)]),
        (events[3:], [(0, 3)]),
    ):
        follow(view, deliveries)
        assert (
            collect_sorted_rows(view.read(), "first_offset", "msg_offset")
            == expected_alerts
        )
        delete_last_commit(tmp_path / "view/progress/alerts")


def test_message_is_overdue_until_response_matches_regardless_of_arrival_order(
    spark, log, tmp_path
):
    view = OverdueMessages(spark, f"{tmp_path}/view")
    schema = TABLE_SCHEMAS["model_responses"]

    def process_and_get_overdue(messages, response_delays):
        append_to_log(spark, log, messages)
        base_response = {"topic_partition": 0, "http_status": 200}
        calls = [
            base_response | {"msg_offset": n, "finished_at": make_timestamp(n + delay)}
            for n, delay in response_delays
        ]
        table(spark, schema, calls).write.mode("append").parquet(f"{tmp_path}/calls")
        await_queries(
            [
                view.start(
                    log,
                    spark.readStream.schema(schema).parquet(f"{tmp_path}/calls"),
                    CATCH_UP_TRIGGER,
                )
            ]
        )
        return [offset for (offset,) in collect_sorted_rows(view.read(), "msg_offset")]

    assert process_and_get_overdue(
        [make_raw_delivery(10, "a"), make_raw_delivery(11, "b")],
        [(12, 0), (11, -1), (11, 31)],
    ) == [10, 11]
    assert process_and_get_overdue(
        [make_raw_delivery(12, "c"), make_raw_delivery(13, "d")],
        [(10, -5), (10, 30), (10, 35)],
    ) == [11, 13]


@pytest.mark.parametrize(
    ("each_utterance_once", "stored"), [(False, [0, 1, 2, 3]), (True, [0, 3])]
)
def test_loader_resumes_without_data_loss_or_duplicates(
    spark, log, tmp_path, capfd, each_utterance_once, stored
):
    stores = EventStores(spark, f"{tmp_path}/stores")
    checkpoint_dir = f"{tmp_path}/progress"
    events = [
        make_delivery(n, {"raw_text": text})
        for n, text in enumerate(["tiro", "tiro", "tiro", "salto"])
    ]
    options = {
        "each_utterance_once": each_utterance_once,
        "echo": True,
        "pace": CATCH_UP_TRIGGER,
    }
    append_to_log(spark, log, events[:2])
    await_queries(start_store_loader(spark, log, stores, checkpoint_dir, **options))
    delete_last_commit(tmp_path / "progress/events")
    append_to_log(spark, log, events[1:])
    await_queries(start_store_loader(spark, log, stores, checkpoint_dir, **options))
    assert [
        offset
        for _, offset in collect_sorted_rows(stores.read(), "doc_id", "msg_offset")
    ] == stored
    assert "salto" in capfd.readouterr().out


def test_rate_limited_readers_consume_all_rows_of_unordered_batch(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log", segment_rows=50)
    stores = EventStores(spark, f"{tmp_path}/stores")
    events = [
        make_delivery(n, {"party_risk": "high" if n % 7 else "low"})
        for n in Random(0).sample(range(200), 200)
    ]
    log.append(
        table(spark, ENVELOPE_SCHEMA, events).repartition(4), BatchId("enrichment", 0)
    )
    alerts = HighRiskAlerts(spark, f"{tmp_path}/view")
    trigger = Pace(None, 50)
    await_queries(
        [
            *start_store_loader(
                spark, log, stores, f"{tmp_path}/progress", pace=trigger
            ),
            alerts.start(log, trigger),
        ]
    )
    assert collect_sorted_rows(stores.read(), "msg_offset") == [
        (n,) for n in range(200)
    ]
    assert collect_sorted_rows(alerts.read(), "first_offset", "msg_offset") == [
        (n, n + 2) for n in range(1, 200, 7)
    ]


def test_loader_echoes_all_events_and_compacts_store(
    spark, tmp_path, capfd, monkeypatch
):
    monkeypatch.setattr(store_loader, "BATCHES_BETWEEN_COMPACTIONS", 3)
    log = FileLog(f"{tmp_path}/log", segment_rows=250)
    stores = EventStores(spark, f"{tmp_path}/stores")
    append_to_log(spark, log, [make_delivery(n, {"roll": n}) for n in range(1750)])
    await_queries(
        start_store_loader(
            spark, log, stores, f"{tmp_path}/progress", echo=True, pace=Pace(None, 250)
        )
    )
    assert [
        json.loads(line)["roll"] for line in capfd.readouterr().out.splitlines()
    ] == list(range(1750))
    assert collect_sorted_rows(stores.read(), "roll") == [(n,) for n in range(1750)]
    assert len(stores.snapshot().folders) == 2


def test_running_dashboard_picks_up_appends_and_expires_old_events(spark, tmp_path):
    stores = EventStores(spark, str(tmp_path))
    clock_times = [make_timestamp(900)]
    totals = Queue()

    def wait_for_total(expected):
        assert any(totals.get(timeout=120) == [(expected,)] for _ in range(50))

    dashboard = RecentDashboard(stores, clock=lambda: clock_times[-1])
    query = dashboard.start(
        spark,
        lambda panels: totals.put(
            collect_sorted_rows(panels.filter("panel = 'total'"), "events")
        ),
        SECOND,
    )
    try:
        wait_for_total(0)
        events = [
            {"doc_id": n, "store_name": "enriched", "ts": make_timestamp(n)}
            for n in (-1, 0, 900, 1000)
        ]
        stores.append(table(spark, TABLE_SCHEMAS["stored_events"], events))
        wait_for_total(2)
        clock_times.append(make_timestamp(901))
        wait_for_total(1)
    finally:
        query.stop()
