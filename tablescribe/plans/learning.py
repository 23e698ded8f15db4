"""Train models on archived data before a cutoff, and predict on later data and unlabeled rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescribe.learning import predictors, themes
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path, staged

TRAINING_CUTOFF = datetime(2026, 3, 22, tzinfo=UTC)


def learn_relevance(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a lightweight classifier to detect off-game talk before a paid call, and score held-out messages."""
    labeled = staged(
        inputs.read_messages_with_verdicts(spark, data_dir, "text"), "judged"
    )
    model_path = new_scratch_path(spark, "relevance")
    is_before_cutoff = col("sent_at") < until
    predictors.train_relevance(labeled.filter(is_before_cutoff), model_path)
    predictions = predictors.predict_relevance(
        labeled.filter(~is_before_cutoff), model_path
    )
    return predictions.select(
        "topic_partition",
        "msg_offset",
        col("keep").alias("label"),
        "score",
        "predicted",
    )


def learn_party_risk(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a local party risk classifier and predict on held-out and unlabeled events."""
    events = inputs.events(spark, data_dir)
    model_path = new_scratch_path(spark, "party-risk")
    predictors.train_party_risk(events.filter(col("ts") < until), model_path)
    model_input = events.select(
        "doc_id", "session_id", "ts", "raw_text", predictors.risk_label().alias("label")
    )
    predictions = predictors.predict_party_risk(model_input, model_path)
    unseen = predictions.filter((col("ts") >= until) | col("label").isNull())
    return unseen.select("doc_id", "label", "predicted_risk", "confidence")


def learn_roll_type(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a roll type classifier and predict on held-out and unlabeled events."""
    events = inputs.events(spark, data_dir)
    model_path = new_scratch_path(spark, "roll-type")
    predictors.train_roll_type(events.filter(col("ts") < until), model_path)
    labeled = events.withColumn("label", predictors.roll_type_label())
    unseen = labeled.filter((col("ts") >= until) | col("label").isNull())
    return predictors.predict_roll_type(unseen, model_path).select(
        "doc_id", "label", "predicted_type"
    )


def hint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each campaign's hints into themes to identify repetitive model output."""
    return themes.cluster_hint_themes(inputs.events(spark, data_dir))
