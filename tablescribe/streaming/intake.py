"""Ingest a log into a table to preserve its messages beyond the log's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first
from pyspark.sql.streaming import StreamingQuery

from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.sources.logs import Source, StartPosition
from tablescribe.streaming.running import DEFAULT_TRIGGER, Pace, for_each_batch
from tablescribe.streaming.tables import MergeOnReadTable
from tablescribe.vocabulary import MESSAGE_ID


class LogIngestion:
    """Ingests every log record, including malformed ones. Data and checkpoints are stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._progress = f"{location}/progress"
        self._table = MergeOnReadTable(
            spark, f"{location}/rows", ENVELOPE_SCHEMA, fold=lambda envelopes: envelopes
        )

    def start(
        self,
        source: Source,
        pace: Pace = DEFAULT_TRIGGER,
        start: StartPosition = "earliest",
    ) -> StreamingQuery:
        """Start ingesting with the given trigger. Each batch is committed before the next begins."""
        envelopes = source.stream(self._spark, self._progress, start, pace.batch_rows)
        return pace.start(
            self._spark,
            for_each_batch(envelopes, self._table.append),
            f"{self._progress}/intake",
        )

    def read(self) -> DataFrame:
        """Return deduplicated messages, each with the ``batch_no`` in which it first arrived."""
        envelopes = self._table.changes()
        value_aggs = (
            first(name).alias(name)
            for name in envelopes.columns
            if name not in (*MESSAGE_ID, "batch_no")
        )
        return envelopes.groupBy(*MESSAGE_ID).agg(
            *value_aggs, F.min("batch_no").alias("batch_no")
        )
