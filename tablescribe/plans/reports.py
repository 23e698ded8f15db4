"""Reports over the full event archive: recaps, party risk, dice rolls and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescribe.operators import aliases, estimates, quality, recaps, risk
from tablescribe.plans import inputs


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's length, characters, rolls, risk and latest hint."""
    return recaps.session_summary(inputs.events(spark, data_dir))


def campaign_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity and risk per campaign and week, with campaign subtotals and a grand total."""
    return recaps.campaign_overview(inputs.events(spark, data_dir))


def character_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and dice roll statistics per character in each campaign."""
    return recaps.character_stats(inputs.events(spark, data_dir))


def character_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map mistranscribed variants of each character's name to a canonical name."""
    return aliases.character_aliases(inputs.events(spark, data_dir))


def roll_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each result per roll type and the probability of rolling at least that value."""
    return recaps.roll_distribution(inputs.events(spark, data_dir))


def best_combat_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clip bounds for the 15-minute window with the most combat in each session."""
    return recaps.best_combat_clip(inputs.events(spark, data_dir))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk level transitions between consecutive events in each campaign."""
    return risk.risk_transitions(inputs.events(spark, data_dir))


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-risk events."""
    return risk.high_risk_episodes(inputs.events(spark, data_dir))


def risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's probability of reaching high risk within the next 1 to 10 events."""
    return risk.risk_outlook(inputs.events(spark, data_dir))


def annotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored annotations against allowed values, word limits and the rolls stated in the transcript."""
    return quality.annotation_audit(inputs.events(spark, data_dir))


def field_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the filter fields: most frequent values, distinct counts and missing value counts."""
    return quality.field_top_values(inputs.events(spark, data_dir))


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sessions and campaigns per day and over the trailing week."""
    return estimates.approx_active_sessions(inputs.events(spark, data_dir))
