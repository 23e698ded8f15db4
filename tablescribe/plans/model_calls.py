"""Plans that parse recorded model calls and report on model health, latency and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescribe.functions import annotation
from tablescribe.operators import estimates, model_calls, parsing, transcripts
from tablescribe.plans import inputs
from tablescribe.sources.tables import read_table


def reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply text from each call's response body."""
    return parsing.with_reply(inputs.responses(spark, data_dir)).select(
        "call_id", "reply"
    )


def extract_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON from each reply, stripping surrounding code fences and prose."""
    return reply_text(spark, data_dir).select(
        "call_id", annotation.extract_json("reply").alias("extracted")
    )


def parse_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's annotation into typed fields, using defaults for missing fields."""
    parsed = parsing.parse_annotation(extract_json(spark, data_dir), "extracted")
    return parsed.select(
        "call_id",
        "extracted",
        col("annotation").isNotNull().alias("parsed"),
        "annotation.*",
    )


def model_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls by day, model and failure cause."""
    return model_calls.model_failure_report(inputs.responses(spark, data_dir))


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most calls to a model failed, to identify events that need repair."""
    return model_calls.model_outages(inputs.responses(spark, data_dir))


def model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute model costs to campaigns and report the amount wasted on repeated calls."""
    prices = read_table(spark, data_dir, "model_prices")
    return model_calls.model_cost(
        inputs.responses(spark, data_dir), inputs.read_raw_log(spark, data_dir), prices
    )


def estimate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrichment cost and duration per transcribed session and model, based on historical calls."""
    utterances = transcripts.parse_utterances(
        inputs.read_transcript_lines(spark, data_dir)
    )
    tagged_utterances = transcripts.tag_session(
        utterances, inputs.read_file_settings(spark, data_dir)
    )
    prices = read_table(spark, data_dir, "model_prices")
    return model_calls.estimate_backfill(
        tagged_utterances, inputs.responses(spark, data_dir), prices
    )


def repeated_call_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model's verdict changes across repeated calls for the same message."""
    return model_calls.repeated_call_agreement(inputs.responses(spark, data_dir))


def enrichment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from a message to its first response, by day and model."""
    deliveries = inputs.read_raw_log(spark, data_dir)
    return model_calls.enrichment_latency(deliveries, inputs.responses(spark, data_dir))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the enrichment backlog per minute for each raw log partition."""
    deliveries = inputs.read_raw_log(spark, data_dir)
    return model_calls.enrichment_backlog(deliveries, inputs.responses(spark, data_dir))


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's typical and tail latency per day."""
    return estimates.approx_call_latency(inputs.responses(spark, data_dir))
