"""A text classifier that trains in a single pass over a dataset of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    lit,
    regexp_replace,
    transform,
    zip_with,
)

from tablescribe.files import Files
from tablescribe.functions.expressions import let
from tablescribe.functions.text import words

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**15
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes over binary bag-of-words features. Text is lowercased and every number is normalized to 0."""

    labels: Sequence[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, examples: DataFrame, labels: Sequence[str]) -> TextClassifier:
        """Train on the ``text`` and ``label`` columns, ignoring rows whose label is not in ``labels``."""
        label_index = array_position(lit(list(labels)), col("label")) - 1
        labeled = examples.select("text", label_index.alias("label")).filter(
            col("label") >= 0
        )
        # Add one empty example per label so that the model includes labels absent from the training data.
        placeholders = examples.sparkSession.range(len(labels), numPartitions=1).select(
            lit(""), "id"
        )
        return cls(
            labels,
            NaiveBayes(smoothing=_SMOOTHING).fit(
                _add_features(labeled.union(placeholders))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> TextClassifier:
        """Load a saved classifier."""
        labels = Files(spark, location).read_json(f"{location}/labels.json")
        return cls(labels, NaiveBayesModel.load(f"{location}/model"))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the classifier to a new folder."""
        self.model.save(f"{location}/model")
        Files(spark, location).create_json(f"{location}/labels.json", list(self.labels))

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Add ``evidence``: the log-likelihood of ``text`` under each label.

        Class priors are excluded so that rare labels are not penalized.
        """
        scored = self.model.transform(_add_features(df))
        log_likelihoods = zip_with(
            vector_to_array(col("rawPrediction")),
            lit(self.model.pi.toArray().tolist()),
            lambda log_joint, log_prior: log_joint - log_prior,
        )
        return scored.select(*df.columns, log_likelihoods.alias("evidence"))

    def likeliest(self, log_likelihoods: Column) -> Column:
        """Return the label with the highest log-likelihood, breaking ties by label order."""
        position = array_position(log_likelihoods, array_max(log_likelihoods))
        return element_at(lit(list(self.labels)), position.cast("int"))


def to_probabilities(scores: Column) -> Column:
    """Convert log-likelihood scores to probabilities using softmax."""
    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda x: exp(x - max_score)),
    )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return transform(values, lambda x: x / total)

    return let(exp_scores, normalize)


def _add_features(df: DataFrame) -> DataFrame:
    tokens = df.withColumn("words", words(regexp_replace("text", "[0-9]+", "0")))
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(tokens)
