"""Helpers for vectorized code in Python workers: size-bounded slices, model broadcasts and tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

T = TypeVar("T")

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
_FAN_IN = 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges totalling at most ``max_size``. An oversized item gets its own range."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``SLICE_BYTES`` each, with nulls replaced by empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, stop in chunk_ranges(sizes, SLICE_BYTES):
        yield texts[start:stop].fill_null("")


def map_texts(
    texts: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one ``return_type`` value per text."""

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(chunk) for chunk in iter_text_slices(batch)], return_type
        ).combine_chunks()

    column = col(texts) if isinstance(texts, str) else texts
    return arrow_udf(map_batch, from_arrow_type(return_type))(column.cast("string"))


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` with its captured data, and return a getter that calls it once per Python worker.

    The instance outlives the task, so it may hold caches. The caller is responsible for the size of the broadcast.
    """
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]

    return get_instance


def tree_aggregate_texts(
    docs: DataFrame,
    aggregate: Callable[[Iterator[pa.Array]], T],
    merge: Callable[[T, T], T],
) -> T:
    """Aggregate each partition's text slices, then merge the partial summaries with a tree reduction.

    Summaries must be bounded in size. Each task, and the driver, reads only a few of them.
    """

    def serialize_summary(summary: T) -> pa.RecordBatch:
        return pa.record_batch(
            {"summary": [zstandard.compress(cloudpickle.dumps(summary), level=1)]}
        )

    def merge_summaries(blobs: Iterable[bytes]) -> T:
        return reduce(
            merge,
            (pickle.loads(zstandard.decompress(blob)) for blob in blobs),
            aggregate(iter(())),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize_summary(
            aggregate(
                chunk for batch in batches for chunk in iter_text_slices(batch["text"])
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_summary(
            merge_summaries(
                blob.as_py() for batch in batches for blob in batch["summary"]
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    summaries = docs.select(col("text").cast("string")).mapInArrow(
        aggregate_partition, "summary binary"
    )
    num_partitions = summaries.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_partition, "summary binary"
        )
    return merge_summaries(row.summary for row in summaries.collect())
