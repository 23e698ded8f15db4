"""A single entry point for all streaming stages: raw log, enriched log, event store, dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tablescribe.sources.logs import Log, Source, StartPosition
from tablescribe.sources.stores import EventStores
from tablescribe.streaming.enrichment import Enrichment
from tablescribe.streaming.running import Pace, get_live_trigger, await_queries
from tablescribe.streaming.store_loader import start_store_loader
from tablescribe.vocabulary import DEFAULT_STORE


@dataclass(frozen=True, eq=False)
class Stages:
    """The streaming pipeline. Stages share only the intermediate log, so each can be stopped and restarted independently."""

    spark: SparkSession
    raw: Source
    enrichment: Enrichment
    enriched: Log
    stores: EventStores
    progress: str
    store_name: str = DEFAULT_STORE
    start_at: StartPosition = "latest"

    def start(self, pace: Pace | None = None) -> list[StreamingQuery]:
        """Start all stages concurrently, using the low-latency live trigger by default."""
        pace = pace or get_live_trigger(self.spark, self.raw)
        return [*self.start_enrichment(pace), *self.start_loader(pace)]

    def catch_up(self, batch_rows: int | None = None) -> None:
        """Enrich the raw log's backlog and load it into the store, then stop."""
        pace = Pace(refresh=None, batch_rows=batch_rows)
        await_queries(self.start_enrichment(pace))
        await_queries(self.start_loader(pace))

    def start_enrichment(self, pace: Pace) -> list[StreamingQuery]:
        """Start only the stage from the raw log to the enriched log."""
        checkpoint_dir = f"{self.progress}/enrichment"
        return self.enrichment.start(
            self.spark,
            self.raw,
            self.enriched,
            checkpoint_dir,
            start=self.start_at,
            pace=pace,
        )

    def start_loader(self, pace: Pace) -> list[StreamingQuery]:
        """Start only the stage from the enriched log to the store. It calls no model, so its batch size is unlimited."""
        checkpoint_dir = f"{self.progress}/store"
        return start_store_loader(
            self.spark,
            self.enriched,
            self.stores,
            checkpoint_dir,
            store_name=self.store_name,
            pace=Pace(pace.refresh),
        )

    def daily_risk(self) -> DataFrame:
        """Count the stored events by UTC date and risk level."""
        events = self.stores.read(self.store_name)
        return events.groupBy("event_date", "party_risk").agg(
            count("*").alias("events")
        )
