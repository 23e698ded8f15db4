"""Data quality checks on stored events. Model-generated fields are stored as is and not validated elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tablescribe.functions.annotation import is_fallback
from tablescribe.functions.text import extract_numbers, whitespace_word_count
from tablescribe.operators.relational import top_n_per_group
from tablescribe.session import staged
from tablescribe.vocabulary import (
    MAX_ACTION_WORDS,
    MAX_HINT_WORDS,
    RISK_LEVELS,
    ROLL_TYPES,
)

FILTER_FIELDS = ("campaign", "session_id", "character", "roll_type", "party_risk")


def annotation_audit(events: DataFrame) -> DataFrame:
    """Validate annotations against the prompt's constraints and return one row per violation."""
    annotated = events.filter(~is_fallback(col("dm_hint"))).withColumns(
        {
            "action_words": whitespace_word_count(col("action")),
            "hint_words": whitespace_word_count(col("dm_hint")),
        }
    )
    is_roll_in_text = array_contains(
        extract_numbers(col("raw_text")), col("roll").cast("string")
    )
    # Rule name -> (condition that must hold, column to report on violation).
    rules = {
        "roll_type": (col("roll_type").isin(*ROLL_TYPES), "roll_type"),
        "party_risk": (col("party_risk").isin(*RISK_LEVELS), "party_risk"),
        "action_length": (col("action_words") <= MAX_ACTION_WORDS, "action_words"),
        "hint_length": (col("hint_words") <= MAX_HINT_WORDS, "hint_words"),
        "unspoken_roll": (col("roll").isNull() | is_roll_in_text, "roll"),
    }
    checks = (
        struct(
            lit(name).alias("violation"),
            col(detail_col).cast("string").alias("detail"),
            condition.alias("holds"),
        )
        for name, (condition, detail_col) in rules.items()
    )
    check_results = annotated.select("doc_id", inline(array(*checks)), "campaign")
    return check_results.filter(~col("holds").eqNullSafe(True)).drop("holds")


def field_top_values(
    events: DataFrame, fields: Sequence[str] = FILTER_FIELDS, count: int = 10
) -> DataFrame:
    """Return each field's most frequent values, along with its distinct and null counts."""
    value = col("field_value")
    unpivoted = events.unpivot([], list(fields), "field_name", "field_value")
    counts = staged(
        unpivoted.groupBy("field_name", "field_value").agg(
            F.count("*").alias("events")
        ),
        "values",
    )
    profiles = counts.groupBy("field_name").agg(
        F.sum("events").alias("total"),
        F.count(value).alias("distinct_values"),
        F.sum(when(value.isNull(), col("events")).otherwise(0)).alias("null_events"),
    )
    top_values = top_n_per_group(
        counts.filter(value.isNotNull()),
        ["field_name"],
        [desc("events"), value],
        count,
        "value_no",
    )
    return top_values.join(profiles, "field_name").select(
        "field_name",
        "value_no",
        "field_value",
        "events",
        (col("events") / col("total")).alias("share"),
        "distinct_values",
        "null_events",
    )
