"""Maintenance jobs that update event stores in place.

Each job reads one snapshot, rewrites only the affected day partitions, and commits atomically. A run
that fails midway leaves the stores unchanged, and every job is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tablescribe.functions.annotation import is_fallback
from tablescribe.models.base import Model
from tablescribe.operators.enrichment import infer
from tablescribe.operators.events import (
    get_sample_offset,
    to_documents,
    utterance_digest,
)
from tablescribe.operators.parsing import parse_annotation
from tablescribe.session import staged
from tablescribe.sources.stores import EventStores
from tablescribe.vocabulary import (
    ANNOTATION_DEFAULTS,
    DEFAULT_STORE,
    EVENT_FIELDS,
    MESSAGE_ID,
    UTTERANCE_ID,
)

# A repair keeps the stored values of these fields unless the new annotation has a non-default value.
_DESCRIPTIVE_FIELDS = ("character", "action", "roll_type")


def merge_into_store(
    stores: EventStores,
    incoming: DataFrame,
    pattern: str = "*",
    store_name: str = DEFAULT_STORE,
) -> None:
    """Upsert decoded log events by utterance, so that retries and replays do not create duplicates.

    The latest incoming event per utterance is written to ``store_name``, which should match ``pattern``,
    if the matching stores have no rows for that utterance or only older ones. The older rows are deleted.
    """
    snapshot = stores.snapshot(pattern)
    target = snapshot.read().withColumn("utterance", utterance_digest())
    event = struct(*MESSAGE_ID, "ts", "ts_parsed", *EVENT_FIELDS)
    latest_incoming = incoming.groupBy(utterance_digest().alias("utterance")).agg(
        max_by(event, struct("ts", *MESSAGE_ID)).alias("event")
    )
    latest_stored = target.groupBy("utterance").agg(F.max("ts").alias("stored_ts"))
    change = when(col("stored_ts").isNull(), "inserted").when(
        col("event.ts") > col("stored_ts"), "updated"
    )
    # Use a sort-merge join: both sides are already partitioned by utterance, and both grow with the data.
    joined = latest_incoming.join(latest_stored.hint("merge"), "utterance", "left")
    changes = joined.select("utterance", "event.*", change.alias("last_change"))
    changes = staged(changes.filter(col("last_change").isNotNull()), "changes")

    stale_keys = changes.filter(col("last_change") == "updated").select("utterance")
    affected = snapshot.days_of(target.join(stale_keys, "utterance", "left_semi"))
    unchanged = (
        affected.read()
        .withColumn("utterance", utterance_digest())
        .join(stale_keys, "utterance", "left_anti")
    )
    upserts = to_documents(changes, store_name, get_sample_offset(changes))
    affected.rewrite(unchanged.unionByName(upserts, allowMissingColumns=True))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one event per store and utterance: the earliest non-fallback event, or else the earliest fallback.

    ``copies`` is the number of rows that the retained row represents, accumulated across runs.
    """
    dedup_keys = ["store_name", *UTTERANCE_ID]
    value_columns = [
        name for name in events.columns if name not in (*dedup_keys, "copies")
    ]
    sort_key = struct(is_fallback(col("dm_hint")), "ts", "doc_id")
    # This is a sort-based aggregate, and a leading hash is much faster to compare than the store name.
    deduplicated = events.groupBy(xxhash64(*dedup_keys), *dedup_keys).agg(
        min_by(struct(*value_columns), sort_key).alias("survivor"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )
    return deduplicated.select(*dedup_keys, "survivor.*", "copies")


def dedupe_store(stores: EventStores, pattern: str = "*") -> None:
    """Rewrite the matching stores to remove duplicates caused by batch retries and replays."""
    snapshot = stores.snapshot(pattern)
    snapshot.rewrite(deduplicate_events(snapshot.read()))


def repair_fallbacks(stores: EventStores, model: Model, pattern: str = "*") -> None:
    """Rerun model inference on fallback events only.

    An event is updated if annotation succeeds, deleted if it is classified as table talk (off-topic),
    and left for the next repair if annotation fails again.
    """
    is_failed = is_fallback(col("dm_hint"))
    snapshot = stores.snapshot(pattern)
    affected = snapshot.days_of(snapshot.read().filter(is_failed))
    events = affected.read()
    affected.rewrite(
        events.filter(~is_failed).unionByName(
            _reannotate_fallbacks(events.filter(is_failed), model)
        )
    )


def _reannotate_fallbacks(fallbacks: DataFrame, model: Model) -> DataFrame:
    inferred = infer(fallbacks.withColumn("text", col("raw_text")), model)
    annotated = parse_annotation(inferred, "answer.reply")
    annotation = col("annotation")
    updates = {"last_change": lit("repaired")}
    for name, default in ANNOTATION_DEFAULTS.items():
        keep_existing = annotation[name].eqNullSafe(default) & lit(
            name in _DESCRIPTIVE_FIELDS
        )
        updates[name] = when(keep_existing, col(name)).otherwise(annotation[name])
    return (
        annotated.filter(annotation.isNull() | annotation["keep"])
        .withColumns(
            {
                name: when(annotation.isNull(), col(name)).otherwise(new)
                for name, new in updates.items()
            }
        )
        .select(*fallbacks.columns)
    )
