"""Cluster the model's DM hints into recurring themes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablescribe.functions.annotation import is_fallback
from tablescribe.functions.text import strip, words
from tablescribe.operators.relational import null_safe_join, top_n_per_group
from tablescribe.session import staged

# Number of buckets for feature hashing.
_NUM_FEATURES = 2**14

# K-means converges once no centroid moves further than this. Feature vectors have unit length.
_TOLERANCE = 0.02
_MAX_INT = 2**31 - 1

# Hints lead with their main point, so the n-th keyword gets this weight divided by n, with a minimum of 1.
_FIRST_WORD_WEIGHT = 6

# Clusters whose centroids have at least this cosine similarity are merged into one theme.
_THEME_MERGE_THRESHOLD = 0.6

# Maximum number of keywords in a theme label, and their minimum weight as a fraction of the top keyword's.
_NAMING_WORDS, _NAMING_SHARE = 8, 0.25

# Theme number for hints with no keywords.
NO_THEME = 0


def cluster_hint_themes(
    events: DataFrame, max_themes: int = 32, language: str = "italian"
) -> DataFrame:
    """Return each theme's share of a campaign's hints, along with its most frequent hint.

    Hints are clustered by k-means on their keywords, which exclude stop words, numbers and the acting
    character's name. Similar clusters are then merged, so the number of themes depends on the data.
    Clustering runs over all campaigns together, so ``theme_no`` is comparable across campaigns.
    Theme labels are built from each campaign's own hints, however few there are.
    """
    hint = col("dm_hint")
    counts = events.groupBy("campaign", "dm_hint").agg(
        count("*").alias("hints"), F.max("character").alias("character")
    )
    valid = counts.filter((strip(hint) != "") & ~is_fallback(hint))
    hints = staged(
        valid.select(
            "campaign", "dm_hint", "hints", _extract_keywords(language).alias("words")
        ),
        "hints",
    )

    clustered = staged(_assign_themes(hints, max_themes), "themes")
    stats = clustered.groupBy("campaign", "theme_no").agg(
        F.sum("hints").alias("hints"),
        count("*").alias("distinct_hints"),
        min_by("dm_hint", struct(-col("hints"), "dm_hint")).alias("commonest_hint"),
    )
    labeled = null_safe_join(
        stats, _build_theme_labels(clustered), ["campaign", "theme_no"], "left"
    ).fillna({"theme": ""})
    # Each window partition has only one row per theme.
    share = col("hints") / F.sum("hints").over(Window.partitionBy("campaign"))
    return labeled.select(
        "campaign",
        "theme_no",
        "theme",
        "hints",
        share.alias("share"),
        "distinct_hints",
        "commonest_hint",
    )


def _extract_keywords(language: str) -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    candidates = array_except(
        words(regexp_replace("dm_hint", "[0-9]+", " ")), words(col("character"))
    )
    return F.filter(candidates, lambda word: ~word.isin(stop_words))


def _assign_themes(hints: DataFrame, max_themes: int) -> DataFrame:
    """Add a 1-based ``theme_no``. Hints with no keywords get ``NO_THEME``."""
    has_keywords = size("words") > 0
    # Hints that differ only in names and numbers become one weighted point.
    points = (
        hints.filter(has_keywords).groupBy("words").agg(F.sum("hints").alias("hints"))
    )
    if hints.filter(has_keywords).isEmpty():
        return hints.withColumn("theme_no", lit(NO_THEME))
    # The default solver fails when there are fewer points than clusters.
    k_means = KMeans(
        k=max_themes,
        weightCol="hints",
        maxIter=_MAX_INT,
        tol=_TOLERANCE,
        seed=0,
        solver="row",
    )
    model = k_means.fit(_add_features(points))
    cluster_theme = get(lit(_merge_clusters(model.clusterCenters())), col("prediction"))
    theme_no = when(has_keywords, cluster_theme).otherwise(NO_THEME)
    return model.transform(_add_features(hints)).select(
        *hints.columns, theme_no.alias("theme_no")
    )


def _position_weight(pos: Column) -> Column:
    return greatest((_FIRST_WORD_WEIGHT / (pos + 1)).cast("int"), lit(1))


def _add_features(hints: DataFrame) -> DataFrame:
    weighted_words = flatten(
        transform("words", lambda word, pos: array_repeat(word, _position_weight(pos)))
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="weighted", outputCol="counts"
    )
    term_frequencies = hashing_tf.transform(
        hints.withColumn("weighted", weighted_words)
    )
    return Normalizer(inputCol="counts", outputCol="features").transform(
        term_frequencies
    )


def _merge_clusters(centroids: list[np.ndarray]) -> list[int]:
    """Greedily merge clusters by cosine similarity and return each cluster's 1-based theme number."""
    theme_numbers, theme_vectors = [], []
    for centroid in centroids:
        similarities = [
            centroid @ vec / (np.linalg.norm(centroid) * np.linalg.norm(vec))
            for vec in theme_vectors
        ]
        if max(similarities, default=0) < _THEME_MERGE_THRESHOLD:
            theme_vectors.append(np.zeros_like(centroid))
            similarities.append(1)
        nearest = int(np.argmax(similarities))
        theme_vectors[nearest] += centroid
        theme_numbers.append(nearest + 1)
    return theme_numbers


def _build_theme_labels(clustered: DataFrame) -> DataFrame:
    """Build a ``theme`` label from the highest-weighted keywords for each campaign and ``theme_no``."""
    keys = ["campaign", "theme_no"]
    terms = clustered.select(*keys, "hints", posexplode("words").alias("place", "word"))
    weights = terms.groupBy(*keys, "word").agg(
        F.sum(col("hints") * _position_weight(col("place"))).alias("weight")
    )
    ranked = top_n_per_group(
        weights, keys, [desc("weight"), "word"], _NAMING_WORDS, "rank"
    )
    grouped = ranked.groupBy(*keys).agg(
        sort_array(collect_list(struct("rank", "weight", "word"))).alias("top")
    )
    label_terms = F.filter(
        "top", lambda term: term["weight"] >= _NAMING_SHARE * col("top")[0]["weight"]
    )
    return grouped.select(*keys, array_join(label_terms["word"], " ").alias("theme"))
