"""Column and join idioms that the corpus operators share."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    col,
    element_at,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from tablescribe.functions.expressions import let, integer_divide

_SCAN_BLOCK = 256
_PAGE_CHARS = 512
# Rows of a few numbers each: some tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A column name that ``rows`` does not have, in any letter case."""
    taken = {name.lower() for name in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any of its name. The struct is computed once per row."""
    name = unique_column_name(rows, "_record")
    # The output of a generator is not copied into the projections and filters that follow.
    held = rows.withColumn(name, explode(array(record)))
    return held.withColumns(
        {field: col(name)[field] for field in held.schema[name].dataType.names}
    ).drop(name)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Running totals of non-negative integers, from 0: element ``i`` combines the ``i`` values before it.

    Appending to an array copies it, so the totals are taken in blocks to keep long arrays cheap.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, first: Column) -> Column:
        return aggregate(
            items,
            array(first),
            lambda done, item: array_append(done, combine(_last(done), item)),
        )

    def in_blocks(items: Column) -> Column:
        firsts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK))
        return let(
            transform(firsts, lambda first: F.slice(items, first, _SCAN_BLOCK)),
            over_blocks,
        )

    def over_blocks(blocks: Column) -> Column:
        def within(before: Column) -> Column:
            return flatten(
                transform(
                    blocks,
                    lambda block, at: F.slice(scan(block, before[at]), 1, _SCAN_BLOCK),
                )
            )

        totals = transform(
            blocks,
            lambda block: aggregate(
                block, zero, lambda done, item: combine(done, item)
            ),
        )
        return let(scan(totals, zero), within)

    return let(values, in_blocks)


def split_into_pages(text: Column) -> Column:
    """A text in pieces of equal length, as seeking to a code point in a long string means reading all before it."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def between(paged: Column, start: Column, end: Column | None = None) -> Column:
    """The code points from ``start`` to just before ``end``, or else to the last, of a text in :func:`pages`."""
    end = size(paged).cast("long") * _PAGE_CHARS if end is None else end
    first = integer_divide(start, _PAGE_CHARS).cast("int")
    last = integer_divide(end, _PAGE_CHARS).cast("int")
    touched = array_join(F.slice(paged, first + 1, last - first + 1), "")
    return touched.substr(
        (start % _PAGE_CHARS).cast("int") + 1, (end - start).cast("int")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it counts at most ``BROADCAST_ROWS``; else it is shuffled."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _last(items: Column) -> Column:
    return element_at(items, -1)
