"""Kafka tests that do not require a broker. The broker address is a placeholder."""

from __future__ import annotations

from collections import defaultdict

from tablescribe.sources.kafka import KafkaLog, from_kafka, to_kafka
from tests.samples import make_timestamp
from tests.support import collect_sorted_rows, table


def test_kafka_options_include_starting_position_and_rate_limit():
    log = KafkaLog("broker.invalid:9092", "raw", {"kafka.security.protocol": "SSL"})
    assert log.reader_options("latest", 10) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "raw",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
        "kafka.security.protocol": "SSL",
    }
    assert log.reader_options(make_timestamp(0))["startingTimestamp"] == "1773518400000"
    assert log.writer_options()["topic"] == "raw"


def test_converts_between_kafka_records_and_envelopes(spark):
    schema = """
        key binary, value binary, partition int, offset bigint, timestamp timestamp,
        headers array<struct<key: string, value: binary>>
    """
    records = [
        (b"k", b"v", 3, 7, make_timestamp(0), [("a", b"1"), ("a", b"2")]),
        (None, None, 0, 0, make_timestamp(1), None),
    ]
    envelopes = from_kafka(table(spark, schema, records))
    assert collect_sorted_rows(envelopes) == [
        (0, 0, None, None, make_timestamp(1), None),
        (3, 7, b"k", b"v", make_timestamp(0), [("a", "2")]),
    ]
    assert collect_sorted_rows(to_kafka(envelopes)) == [
        (None, None, None),
        (b"k", b"v", [{"key": "a", "value": b"2"}]),
    ]


def test_long_session_is_published_in_order_across_multiple_batches(
    spark, tiny_slices, monkeypatch
):
    sent_batches = []
    monkeypatch.setattr(
        KafkaLog,
        "_send",
        lambda _, sorted_df: sent_batches.append(
            sorted_df.select("msg_key", "n").collect()
        ),
    )
    keys = [b"long"] * 4 + [b"short", None]
    rows = [(keys[n % 6] if n < 60 else b"long", n) for n in reversed(range(150))]
    KafkaLog("broker.invalid:9092", "raw").publish(
        table(spark, "msg_key binary, n int", rows), order=["n"]
    )
    received = defaultdict(list)
    for key, n in (message for batch in sent_batches for message in batch):
        received[key].append(n)
    assert sum(map(len, sent_batches)) == len(rows) > 2 * max(map(len, sent_batches))
    assert all(received[key] == sorted(received[key]) for key in (b"long", b"short"))
