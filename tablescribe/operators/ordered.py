"""Skew-resistant window functions over ordered groups of any size.

A plain window sends a whole group to one task, and the default session alone can hold a third of
all rows. :class:`Slices` salts every large group by ranges of its sort key, and runs the window per
slice. Each slice is prefixed with a few seed rows that carry the state of the preceding slices: the
running total, the last value, the last five utterances. The result is identical to the plain window's.

Offsets and ids have gaps and timestamps can tie, so fixed-width ranges would not bound slice size.
The slice boundaries (``cuts``) are therefore estimated from a small sample. Sampling only affects
task balance: every row is processed, and any boundaries give the same result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from tablescribe.functions.expressions import let, alias_columns
from tablescribe.operators.relational import top_n_per_group
from tablescribe.session import overridden, staged

SLICE_ROWS_SETTING = "spark.tablescribe.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Slices exceed the configured size once there would be more boundaries than this.
MAX_CUTS = 32_768
_SAMPLES_PER_BOUNDARY = 16
_SLICES_PER_STAGE = 5

_MAX_LONG = 2**63 - 1

_SLICE_COL = "_slice"
_SEED_COL = "_seed"
_COUNTS_COL = "_counts"

# A row's global sort key: its group hash, followed by its order values.
Position = tuple[int, ...]


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression that can be resumed from one seed row."""

    value: Column
    # Maps the value and the row's sort key to an aggregate that summarises a slice.
    summarise: Callable[[Column, Column], Column]
    # Maps the summaries and a window over a group's slices to each slice's seed.
    seed: Callable[[Column, WindowSpec], Column]
    # Maps the value and a window over a seeded slice to the result.
    result: Callable[[Column, WindowSpec], Column]


def running_total(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        value,
        summarise=lambda column, _: F.sum(column),
        seed=lambda column, window: F.sum(column).over(_cumulative_frame(window, -1)),
        result=lambda column, window: F.sum(column).over(_cumulative_frame(window, 0)),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within a group, as a bigint."""
    return running_total(lit(1))


def previous_value(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the previous row, null for a group's first row."""

    def lag(column: Column, window: WindowSpec) -> Column:
        return F.lag(column).over(window)

    return WindowMeasure(value, summarise=max_by, seed=lag, result=lag)


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over all preceding rows, null for a group's first row."""

    def max_over_preceding(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(_cumulative_frame(window, -1))

    return WindowMeasure(
        value,
        summarise=lambda column, _: F.max(column),
        seed=max_over_preceding,
        result=max_over_preceding,
    )


def override_slice_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Set the target slice size to ``rows`` within a ``with`` block and for any streams started in it."""
    return overridden(spark, {SLICE_ROWS_SETTING: str(rows)})


@dataclass(frozen=True)
class Slices:
    """Group keys, the sort order within each group, and the boundaries that split large groups.

    The ``order`` columns are non-null integers or timestamps, ascending, and together unique within
    a group. Without ``keys`` all rows form one group. An instance can be reused for any DataFrame
    that has these columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[Position, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] = (),
        largest_group: int | None = None,
    ) -> Slices:
        """Compute boundaries that split the large groups of ``rows`` evenly, in one cheap sampling pass.

        If the keys are expensive to derive, pass stored columns that identify a row as ``row_id``.
        Sampling is then pushed down to the scan, so only sampled rows are parsed or joined. It is
        skipped entirely if ``largest_group`` is known to fit into one slice.
        """
        unsplit = cls(tuple(keys), tuple(order))
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        if largest_group is not None and largest_group <= slice_rows:
            return unsplit
        stride = min(_SAMPLES_PER_BOUNDARY, slice_rows)
        row_hash = xxhash64(*(row_id or (*keys, *order)))
        candidates = rows.filter(pmod(row_hash, slice_rows) < stride).select(
            pmod(F.hash(row_hash), MAX_CUTS).alias("urn"),
            row_hash.alias("lot"),
            unsplit._position(rows).alias("position"),
        )
        # Capping each hash bucket bounds what is collected to the driver and downsamples a huge sample evenly.
        sample = (
            top_n_per_group(candidates, ["urn"], ["lot"], stride, "draw")
            .select("position")
            .toArrow()
        )
        return replace(
            unsplit,
            cuts=_take_every_nth(
                stride, sorted(map(tuple, sample["position"].to_pylist()))
            ),
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialise expensive ``rows`` if any group is split, since computing the seeds reads them again."""
        return staged(rows, "slices") if self.cuts else rows

    def is_cut(self) -> Column:
        """Return whether a row's group has more than one slice."""
        hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return expr(f"{self._group_hash_sql()} IN ({hashes})") if hashes else lit(False)

    def slice_of(self, rows: DataFrame) -> Column:
        """Return each row's slice id, which identifies the slice within its group and increases with the sort order."""
        if not self.keys:
            return self._cuts_before(self._position(rows))
        if not self.cuts:
            return lit(0)
        return when(self.is_cut(), self._cuts_before(self._position(rows))).otherwise(0)

    def legs(self, rows: DataFrame) -> list[DataFrame]:
        """Split ``rows`` into sequential stages (legs) for work that must process each group strictly in order.

        The first stage holds the start of every group, and each later one the next range of the
        groups with rows remaining. Each stage runs as a separate Spark job, so it spans several slices.
        """
        coarse = replace(self, cuts=_take_every_nth(_SLICES_PER_STAGE, self.cuts))
        if not coarse.cuts:
            return [rows]
        stage_index = coarse._cuts_before(self._position(rows)) - coarse._cuts_before(
            array(self._group_hash())
        )
        indexed = rows.withColumn(
            "leg", when(coarse.is_cut(), stage_index).otherwise(0)
        )
        partitioned = staged(
            indexed.repartition(*self.keys, "leg"), "legs", partition_by="leg"
        )
        max_boundaries = max(Counter(boundary[0] for boundary in coarse.cuts).values())
        return [
            partitioned.filter(col("leg") == stage).drop("leg")
            for stage in range(max_boundaries + 1)
        ]

    def running(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each measure. All of them share one shuffle and one sort."""
        rows = self._sliced(
            rows, {name: measure.value for name, measure in measures.items()}
        )
        if self.cuts:
            rows = _with_seeds(rows, self._carried_measures(rows, measures))
        window = self._window()
        results = {
            name: measure.result(col(name), window)
            for name, measure in measures.items()
        }
        return _without_seeds(rows.withColumns(results))

    def recent(
        self, rows: DataFrame, count: int, among: Column | None = None, **values: Column
    ) -> DataFrame:
        """For each of the non-null ``values``, add an array of its values in the previous ``count`` rows, oldest first.

        If ``among`` is given, only preceding rows that match this condition are included.
        """
        if count < 1:
            raise ValueError("At least one earlier value must be asked for.")
        rows = rows.withColumn(_COUNTS_COL, lit(True) if among is None else among)
        rows = self._sliced(
            rows,
            {name: when(col(_COUNTS_COL), value) for name, value in values.items()},
        )
        if self.cuts:
            rows = _with_seeds(rows, self._carried_rows(rows, list(values), count))
        window = self._window()

        def collect_lags(name: str) -> Column:
            lags = (
                expr(f"lag(`{name}`, {offset}) IGNORE NULLS").over(window)
                for offset in range(count, 0, -1)
            )
            return array_compact(array(*lags))

        return _without_seeds(
            rows.withColumns({name: collect_lags(name) for name in values})
        )

    def _carried_measures(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Build one seed row per slice of a split group, holding each measure over all preceding slices."""
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        summaries = {
            name: measure.summarise(col(name), sort_key)
            for name, measure in measures.items()
        }
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        seeds = {
            name: measure.seed(col(name), window) for name, measure in measures.items()
        }
        return (
            rows.filter(self.is_cut())
            .groupBy(_SLICE_COL, *self.keys)
            .agg(*alias_columns(summaries))
            .withColumns(seeds)
        )

    def _carried_rows(
        self, rows: DataFrame, values: Sequence[str], count: int
    ) -> DataFrame:
        """Build seed rows for each slice of a split group by copying the last ``count`` eligible rows before it."""
        eligible = rows.filter(self.is_cut() & col(_COUNTS_COL)).select(
            *self.keys, *self.order, _SLICE_COL, *values
        )
        tails = top_n_per_group(
            eligible,
            [_SLICE_COL, *self.keys],
            [desc(name) for name in self.order],
            count,
            "_back",
        )
        # A row stays in the lookback up to and including the slice that holds its `count`-th successor.
        expiry_slice = lead(_SLICE_COL, count).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        group_end = array(self._group_hash(), *(lit(_MAX_LONG) for _ in self.order))
        return (
            tails.withColumn(
                "_until", coalesce(expiry_slice, self._cuts_before(group_end))
            )
            .filter(col("_until") > col(_SLICE_COL))
            .withColumn(
                _SLICE_COL, explode(sequence(col(_SLICE_COL) + 1, col("_until")))
            )
            .drop("_back", "_until")
        )

    def _sliced(self, rows: DataFrame, values: dict[str, Column]) -> DataFrame:
        return rows.withColumns(
            {_SLICE_COL: self.slice_of(rows), _SEED_COL: lit(False), **values}
        )

    def _window(self) -> WindowSpec:
        # Lead with a hash: Spark compares the first sort column fastest, and hashes differ even if keys share a prefix.
        partition_cols = (*self.keys, _SLICE_COL)
        return Window.partitionBy(xxhash64(*partition_cols), *partition_cols).orderBy(
            desc(_SEED_COL), *self.order
        )

    def _group_hash(self) -> Column:
        return expr(self._group_hash_sql())

    def _group_hash_sql(self) -> str:
        return f"xxhash64({', '.join(['0', *self.keys])})"

    def _position(self, rows: DataFrame) -> Column:
        def to_long(name: str) -> Column:
            is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
            return unix_micros(name) if is_timestamp else col(name).cast("bigint")

        return array(self._group_hash(), *map(to_long, self.order))

    def _cuts_before(self, position: Column) -> Column:
        """Count the boundaries below ``position`` using binary search."""
        boundaries = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        steps = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length() or 1))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(boundaries, index + step - 1) < target, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return let(position, binary_search)


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _with_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    # If both sides were still partitioned by key from an earlier join, the window would reuse that skewed partitioning.
    repartitioned_seeds = seeds.withColumn(_SEED_COL, lit(True)).repartition(_SLICE_COL)
    return rows.unionByName(repartitioned_seeds, allowMissingColumns=True)


def _without_seeds(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(_SEED_COL)).drop(_SLICE_COL, _SEED_COL, _COUNTS_COL)


def _take_every_nth(stride: int, positions: Sequence[Position]) -> tuple[Position, ...]:
    """Take every ``stride``-th sorted position per group. Groups with fewer positions contribute none."""
    groups = (list(group) for _, group in groupby(positions, key=itemgetter(0)))
    return tuple(
        boundary for group in groups for boundary in group[stride - 1 :: stride]
    )
