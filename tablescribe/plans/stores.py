"""Plans that write, query and maintain event stores."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tablescribe.functions.annotation import is_fallback
from tablescribe.jobs import backfill, maintenance, publishing, reporting
from tablescribe.models.rules import LowRollModel
from tablescribe.operators.events import (
    get_sample_offset,
    to_documents,
    decode_enriched_events,
    encode_events,
)
from tablescribe.operators.messages import quarantine_rejected
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path
from tablescribe.sources.logs import FileLog
from tablescribe.sources.stores import EventStores, matches_store_pattern
from tablescribe.vocabulary import DEFAULT_STORE, EVENT_FIELDS, UTTERANCE_ID


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each stored event as the JSON message used to publish it."""
    messages = encode_events(inputs.events(spark, data_dir))
    return messages.select("doc_id", col("msg_value").cast("string").alias("message"))


def publish_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored events to a new enriched log, and read them back."""
    log = FileLog(new_scratch_path(spark, "enriched"))
    publishing.publish_events(inputs.events(spark, data_dir), log)
    doc_id = col("headers")["doc_id"].cast("bigint")
    return decode_enriched_events(log.read(spark)).select(
        doc_id.alias("doc_id"), *EVENT_FIELDS
    )


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched message's offset and event, dropping the other transport fields."""
    messages = inputs.read_enriched_log(spark, data_dir)
    return (
        decode_enriched_events(messages).select("msg_offset", *EVENT_FIELDS).distinct()
    )


def parse_ingest_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched message's timestamp and whether it was parsed from ``ingest_ts``."""
    events = decode_enriched_events(
        inputs.read_enriched_log(spark, data_dir), ["ingest_ts"]
    )
    return events.select("msg_offset", "ingest_ts", "ts", "ts_parsed").distinct()


def append_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived events to their stores, and count events per store and date."""
    grouped = (
        inputs.restore_stores(spark, data_dir)
        .read()
        .groupBy("store_name", "event_date")
    )
    return grouped.agg(count("*").alias("events"))


def event_view(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("enriched*", "archive*"),
) -> DataFrame:
    """Create a view over the stores that match each pattern, and summarise it by store."""
    stores = inputs.restore_stores(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (_read_store_contents(stores, pattern) for pattern in patterns),
    )


def reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the main store by re-enriching the raw log, then count the events in all stores."""
    stores = inputs.restore_stores(spark, data_dir)
    model = inputs.load_recorded_model(spark, data_dir)
    backfill.reprocess_log(
        inputs.read_raw_log(spark, data_dir), stores, model, clock=col("sent_at")
    )
    return (
        stores.read()
        .groupBy("store_name", "session_id", "party_risk")
        .agg(count("*").alias("events"))
    )


def merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched log into the stores, and return each row's merge outcome."""
    stores = inputs.restore_stores(spark, data_dir)
    messages = inputs.read_enriched_log(spark, data_dir)
    quarantine_rejected(messages, new_scratch_path(spark, "rejected"))
    maintenance.merge_into_store(stores, decode_enriched_events(messages))
    return stores.read().select(
        when(col("last_change").isNull(), col("doc_id")).alias("doc_id"),
        "msg_offset",
        coalesce("last_change", lit("kept")).alias("outcome"),
        *UTTERANCE_ID,
        "ts",
        "party_risk",
        "dm_hint",
    )


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stores without duplicates from retries and replays, and return the remaining events."""
    stores = inputs.create_empty_stores(spark)
    events = inputs.events(spark, data_dir).withColumn("copies", lit(1))
    stores.append(maintenance.deduplicate_events(events))
    return stores.read().select(
        "doc_id",
        "store_name",
        "session_id",
        "campaign",
        "event_time",
        "ts",
        "party_risk",
        "copies",
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the enriched log to the main store, compact fragmented partitions, and return all events."""
    stores = inputs.restore_stores(spark, data_dir)
    messages = inputs.read_enriched_log(spark, data_dir)
    new_events = decode_enriched_events(messages).dropDuplicates(["msg_offset"])
    stores.append(to_documents(new_events, DEFAULT_STORE, get_sample_offset(messages)))
    stores.compact()
    return stores.read().select("store_name", "event_date", "ts", *EVENT_FIELDS)


def repair_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-annotate stored fallback events with a stub model, and return each event's repair outcome."""
    stores = inputs.restore_stores(spark, data_dir)
    maintenance.repair_fallbacks(stores, LowRollModel())
    outcome = coalesce(
        when(is_fallback(col("dm_hint")), "still_failed"),
        "last_change",
        lit("untouched"),
    )
    return stores.read().select(
        "doc_id", outcome.alias("outcome"), "ts", "roll", "party_risk", "dm_hint"
    )


def reconcile_store(
    spark: SparkSession, data_dir: str, pattern: str = f"{DEFAULT_STORE}*"
) -> DataFrame:
    """Reconcile the stores against the enriched log for each game, and report where a reload must start."""
    stored_events = inputs.events(spark, data_dir).filter(
        matches_store_pattern(pattern)
    )
    return reporting.reconcile(inputs.read_enriched_log(spark, data_dir), stored_events)


def _read_store_contents(stores: EventStores, pattern: str) -> DataFrame:
    view = stores.open_view(
        "events_" + re.sub(r"\W", "_", pattern.replace("*", "_any")), pattern
    )
    agg_exprs = [
        count("*").alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
    if stores.snapshot(pattern).folders:
        summary = view.groupBy("store_name").agg(*agg_exprs)
    else:
        summary = view.agg(F.max("store_name").alias("store_name"), *agg_exprs)
    return summary.select(lit(pattern).alias("pattern"), "*")
