"""An interpretable quality classifier built from a small set of weighted rules over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, xxhash64

from tablescribe.llm.columns import unique_column_name
from tablescribe.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tablescribe.llm.text_statistics import STATISTICS, text_statistics

MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble to predict the ``quality`` column (0 or 1) of ``labels``, joined on ``doc_id``.

    Training uses at most ``sample_rows`` labelled documents, sampled by id hash, and only their statistics are
    collected to the driver. Null labels and null ids are ignored. Documents are deduplicated by id, keeping the lowest
    label and the shortest text. If there are no labels, every score is 0.5.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int")).alias("label")
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    with_stats = texts.select(
        "doc_id",
        "label",
        text_statistics(docs.sparkSession, "text").alias("statistics"),
    )
    examples = with_stats.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = examples.select("label", "statistics.*").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS}, table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if the score is at least ``min_score``, else 0).

    The full text is scored, and null text is treated as empty. The rules run as generated code, without a shuffle.
    """
    stats_col = unique_column_name(docs, "_statistics")
    with_stats = docs.withColumn(stats_col, text_statistics(docs.sparkSession, "text"))
    scored = with_stats.withColumn("score", ensemble.probability(col(stats_col))).drop(
        stats_col
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, ensemble: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged."""
    stats_col = unique_column_name(docs, "_statistics")
    with_stats = docs.withColumn(
        stats_col, explode(array(text_statistics(docs.sparkSession, "text")))
    )
    return with_stats.filter(ensemble.probability(col(stats_col)) >= min_score).drop(
        stats_col
    )
