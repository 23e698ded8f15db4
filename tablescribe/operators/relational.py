"""Relational helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, row_number

from tablescribe.functions.expressions import alias_columns


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating an expensive column.

    Catalyst inlines a regular column's expression into every filter that it pushes down. The
    output of a generator is not inlined.
    """
    return df.withColumn(col_name, explode(array(col_name)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_totals(df: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``keys`` is empty.

    Unlike a window, this aggregates before the shuffle and never collects a whole group in one task.
    """
    if keys:
        return null_safe_join(df, df.groupBy(*keys).agg(*alias_columns(totals)), keys)
    return df.withColumns(
        {name: df.agg(total).scalar() for name, total in totals.items()}
    )


def with_share(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add ``share``: each row's ``count_col`` as a fraction of its group's total."""
    counts_with_total = with_totals(counts, keys, _total=F.sum(count_col))
    return counts_with_total.withColumn("share", col(count_col) / col("_total")).drop(
        "_total"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so each task shuffles only a few rows even for a huge group.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_num).filter(col(rank_col) <= n)
