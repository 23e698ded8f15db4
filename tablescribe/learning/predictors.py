"""Local classifiers that predict three of the language model's outputs: relevance, roll type and party risk.

Training saves a model to a folder and prediction loads it from there, so they can run as separate jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    when,
    zip_with,
)

from tablescribe.learning.classifier import TextClassifier, to_probabilities
from tablescribe.operators.ordered import Slices
from tablescribe.session import staged
from tablescribe.vocabulary import CONTEXT_SIZE, RISK_LEVELS, ROLL_TYPES, UNKNOWN_RISK

# Risk persists over time, so earlier scores in a session carry forward, decaying by this factor per timestamp.
_CONTEXT_DECAY = 0.5


def risk_label() -> Column:
    """Return the event's risk level, or null if the model did not rate it."""
    return when(col("party_risk").isin(*RISK_LEVELS), col("party_risk"))


def roll_type_label() -> Column:
    """Return the roll type if the model assigned one, else null. An unknown risk indicates a default or fallback."""
    is_labeled = col("roll_type").isin(*ROLL_TYPES) & ~col("party_risk").eqNullSafe(
        UNKNOWN_RISK
    )
    return when(is_labeled, col("roll_type"))


def train_relevance(labeled_messages: DataFrame, location: str) -> None:
    """Train a gameplay vs. table talk classifier on message ``text``, using the model's ``keep`` flag as the label."""
    _train(
        labeled_messages,
        col("text"),
        col("keep").cast("string"),
        ("true", "false"),
        location,
    )


def predict_relevance(messages: DataFrame, location: str) -> DataFrame:
    """Add ``score``, the probability that ``text`` is gameplay, and ``predicted``, true when ``score >= 0.5``."""
    scored = TextClassifier.load(messages.sparkSession, location).with_evidence(
        messages
    )
    scored = scored.withColumn("score", to_probabilities(col("evidence"))[0]).drop(
        "evidence"
    )
    return scored.withColumn("predicted", col("score") >= 0.5)


def train_roll_type(events: DataFrame, location: str) -> None:
    """Train a roll type classifier on the text of events that the model annotated."""
    _train(events, col("raw_text"), roll_type_label(), ROLL_TYPES, location)


def predict_roll_type(events: DataFrame, location: str) -> DataFrame:
    """Add ``predicted_type``, based only on ``raw_text``."""
    classifier = TextClassifier.load(events.sparkSession, location)
    scored = classifier.with_evidence(events.withColumn("text", col("raw_text")))
    return scored.select(
        *events.columns, classifier.likeliest(col("evidence")).alias("predicted_type")
    )


def train_party_risk(events: DataFrame, location: str) -> None:
    """Train a party risk classifier on the text of events that the model rated."""
    _train(events, col("raw_text"), risk_label(), RISK_LEVELS, location)


def predict_party_risk(events: DataFrame, location: str) -> DataFrame:
    """Add ``predicted_risk`` and ``confidence`` to each event and drop ``raw_text``.

    Many utterances carry no risk signal, so scores from the session's preceding few timestamps are also
    included. Events with the same ``ts`` form one time step and are never used as context for each other.
    """
    classifier = TextClassifier.load(events.sparkSession, location)
    scored = staged(
        classifier.with_evidence(events.withColumnRenamed("raw_text", "text")).drop(
            "text"
        ),
        "evidence",
    )
    mean_scores = array(
        *(avg(col("evidence")[i]) for i in range(len(classifier.labels)))
    )
    session_events = scored.filter(col("session_id").isNotNull())
    time_steps = session_events.groupBy("session_id", "ts").agg(
        mean_scores.alias("mean")
    )
    history = Slices.of(session_events, ["session_id"], ["ts"]).recent(
        time_steps, CONTEXT_SIZE, earlier=col("mean")
    )

    def decay_and_add(previous: Column, current: Column) -> Column:
        return zip_with(
            previous, current, lambda acc, x: coalesce(acc * _CONTEXT_DECAY + x, x)
        )

    empty_scores = array().cast("array<double>")
    context_scores = coalesce(
        aggregate("earlier", empty_scores, decay_and_add), empty_scores
    )
    smoothed = scored.join(
        history.drop("mean").hint("merge"), ["session_id", "ts"], "left"
    )
    smoothed = smoothed.withColumn(
        "evidence", decay_and_add(context_scores, col("evidence"))
    )
    return smoothed.withColumns(
        {
            "predicted_risk": classifier.likeliest(col("evidence")),
            "confidence": array_max(to_probabilities(col("evidence"))),
        }
    ).drop("evidence", "earlier")


def _train(
    df: DataFrame, text: Column, label: Column, labels: Sequence[str], location: str
) -> None:
    examples = df.select(text.alias("text"), label.alias("label"))
    TextClassifier.train(examples, labels).save(df.sparkSession, location)
