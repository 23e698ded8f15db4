"""Cluster mistranscribed spellings of character names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    sequence,
)

from tablescribe.functions.text import hash_texts
from tablescribe.operators.components import connected_components
from tablescribe.operators.recaps import character_key
from tablescribe.operators.relational import with_totals
from tablescribe.session import staged


def character_aliases(events: DataFrame) -> DataFrame:
    """Cluster each campaign's spellings transitively at edit distance 1, taking the most frequent as canonical."""
    mentions = events.select("campaign", character_key().alias("spelling"))
    counts = (
        mentions.groupBy("campaign", "spelling")
        .agg(count("spelling").alias("events"))
        .filter(col("events") > 0)
    )
    # Assign ids by rank so that the canonical name is the component root, and most variants start with an edge to it.
    ranked = counts.orderBy(desc("events"), "spelling", "campaign")
    spellings = staged(
        ranked.withColumn("node", monotonically_increasing_id()), "spellings"
    )
    roots = connected_components(_build_single_edit_edges(spellings))
    clustered = spellings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return with_totals(
        clustered,
        ["root"],
        main_name=min_by("spelling", "node"),
        group_spellings=count("*"),
        group_events=F.sum("events"),
    ).drop("node", "root")


def _build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance 1, without pairwise comparison.

    Single-character deletions serve as join keys. Spellings with the same key at the same position differ by
    a substitution, so each is linked to their minimum node. A key that matches a full spelling indicates
    an insertion. Keys are hashed so that they stay small in the shuffle regardless of name length.
    """
    spelling = col("spelling")
    position = col("place")
    deletes = spellings.withColumn(
        "place", explode(sequence(lit(1), length(spelling)))
    ).select(
        "node",
        "place",
        hash_texts("campaign", overlay(spelling, lit(""), position, 1)).alias("stump"),
    )
    deletes = staged(deletes, "stumps")
    originals = spellings.select(
        "node", hash_texts("campaign", spelling).alias("stump")
    )
    buckets = deletes.groupBy("stump", "place").agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    substitutions = deletes.join(buckets.filter(col("members") > 1), ["stump", "place"])
    insertions = deletes.join(originals.withColumnRenamed("node", "other"), "stump")
    return substitutions.select("node", "other").union(
        insertions.select("node", "other")
    )
