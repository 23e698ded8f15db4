"""Tests that sliced windows match standard window functions while spreading skewed groups across tasks."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    reverse,
    row_number,
    spark_partition_id,
    when,
)

from tablescribe.operators import ordered
from tablescribe.operators.ordered import SLICE_ROWS_SETTING, Slices
from tablescribe.session import overridden
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(0)
    keys = ["hot"] * 6 + ["warm", "warm", None, ""]
    # Nulls become more frequent towards the end so that some slices contain only null values.
    values = [
        rng.randint(-9, 9) if rng.random() > n / 330 else None for n in range(400)
    ]
    records = [
        (rng.choice(keys), (n // 3 - 60) * 2**55, n, value)
        for n, value in enumerate(values)
    ]
    return table(
        spark,
        "key string, major bigint, minor int, value int",
        rng.sample(records, len(records)),
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 40, 10_000])
def test_sliced_window_matches_standard_window(spark, rows, keys, slice_rows):
    with overridden(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        slices = Slices.of(rows, keys, ["major", "minor"])
    assert bool(slices.cuts) == (slice_rows < 400)

    value = col("value")
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    actual = slices.running(
        rows,
        place=ordered.row_number(),
        total=ordered.running_total(value),
        before=ordered.previous_value(value),
        highest=ordered.preceding_max(value),
    )
    expected_columns = [
        expr.over(window) for expr in (row_number(), F.sum(value), lag(value))
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        rows, "*", *expected_columns, F.max(value).over(preceding_window)
    )

    last_three = reverse(
        F.slice(reverse(collect_list(value).over(preceding_window)), 1, 3)
    )
    assert collect_sorted_rows(
        slices.recent(rows, 3, among=value.isNotNull(), recent=value)
    ) == collect_sorted_rows(rows, "*", last_three)


@pytest.mark.parametrize("after_a_join", [False, True])
def test_skewed_group_is_split_across_tasks(spark, after_a_join):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") < 10_000, -1).otherwise(col("id") % 500)
    )
    cluster_conf = {
        SLICE_ROWS_SETTING: "250",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, cluster_conf):
        slices = Slices.of(df, ["key"], ["id"])
        if after_a_join:
            df = df.join(spark.range(500).toDF("key"), "key", "left")
        numbered = slices.running(df, place=ordered.row_number()).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            size
            for size, _ in collect_sorted_rows(
                numbered.groupBy("task").agg(count("*"), F.max("place")).drop("task")
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 4_000


def test_slices_grow_when_boundary_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 10)
    df = spark.range(20_000)
    with overridden(spark, {SLICE_ROWS_SETTING: "20"}):
        slices = Slices.of(df, [], ["id"])
    assert 5 <= len(slices.cuts) <= 10
    assert slices.cuts[-1][-1] > 15_000
    assert (
        slices.running(df, place=ordered.row_number())
        .filter("place <> id + 1")
        .isEmpty()
    )
