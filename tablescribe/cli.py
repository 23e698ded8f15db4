"""Run the jobs from a shell or through ``spark-submit``.

A LOG is a directory or ``kafka://HOST:PORT/TOPIC``. A MODEL is ``live`` (configured by the
``TABLESCRIBE_MODEL_*`` environment variables), ``recorded:ARCHIVE``, or one of the rule-based mocks
``low-roll``, ``poor-streak`` and ``fresh-opening``.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablescribe.functions.instants import MINUTE, SECOND
from tablescribe.jobs import maintenance, publishing, reporting
from tablescribe.jobs.backfill import backfill_recordings, reprocess_log
from tablescribe.jobs.indexing import SearchIndex
from tablescribe.models.base import Model, RowModel
from tablescribe.models.live import LiveModel, ModelSetupError
from tablescribe.models.recorded import RecordedModel
from tablescribe.models.rules import LowRollModel, PoorStreakModel, fresh_opening_model
from tablescribe.operators import recordings
from tablescribe.operators.dashboard import dashboard_snapshot
from tablescribe.operators.events import decode_enriched_events
from tablescribe.operators.messages import quarantine_rejected
from tablescribe.operators.search import search_events
from tablescribe.plans.catalogue import get_all_plans
from tablescribe.schemas import TABLE_SCHEMAS
from tablescribe.session import build_session
from tablescribe.sources import transcripts
from tablescribe.sources.kafka import KafkaLog
from tablescribe.sources.logs import FileLog, Log, Repeats, StartPosition
from tablescribe.sources.stores import EventStores
from tablescribe.sources.tables import read_table
from tablescribe.sources.versioned import find_orphaned_paths
from tablescribe.streaming.alerts import HighRiskAlerts
from tablescribe.streaming.dashboard import RecentDashboard
from tablescribe.streaming.enrichment import Enrichment
from tablescribe.streaming.outcomes import Trace
from tablescribe.streaming.overdue import OverdueMessages
from tablescribe.streaming.panels import BoundedHistogram, FallbackRate, LivePanels
from tablescribe.streaming.running import Pace, get_live_trigger, await_queries
from tablescribe.streaming.sessions import SessionFeed, Sittings
from tablescribe.streaming.stages import Stages
from tablescribe.streaming.store_loader import start_store_loader
from tablescribe.vocabulary import DEFAULT_CAMPAIGN, DEFAULT_STORE, FEED_FIELDS

_MOCK_MODELS = {
    "low-roll": LowRollModel,
    "poor-streak": PoorStreakModel,
    "fresh-opening": fresh_opening_model,
}
_VIEWS = {
    "panels": LivePanels,
    "bounded-histogram": BoundedHistogram,
    "fallback-rate": FallbackRate,
    "session-feed": SessionFeed,
    "sittings": Sittings,
    "alerts": HighRiskAlerts,
}
_DISPLAY_VIEWS = {**_VIEWS, "overdue": OverdueMessages}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _equality(text: str) -> tuple[str, str]:
    field, value = text.split("=", 1)
    return field, value


def _start(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else _instant(text)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "plan": {
        "choices": get_all_plans(),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": _VIEWS},
    "shown": {"choices": _DISPLAY_VIEWS},
    "terms": {"nargs": "+"},
    "--archive": {"required": True, "help": "folder of archived tables"},
    "--recordings": {
        "required": True,
        "help": "Parquet table of recognised recordings",
    },
    "--transcripts": {
        "required": True,
        "help": "output of build-transcripts, or any folder of JSON Lines files",
    },
    "--source": {"required": True, "metavar": "LOG"},
    "--sink": {"required": True, "metavar": "LOG"},
    "--calls": {
        "required": True,
        "help": "growing Parquet folder of the model's responses",
    },
    "--record-calls": {
        "metavar": "FOLDER",
        "help": "append the live model's responses to this Parquet table",
    },
    "--stores": {"required": True, "help": "root folder of the event stores"},
    "--progress": {
        "required": True,
        "help": "folder in which the job saves its position",
    },
    "--quarantine": {"required": True, "help": "folder for unusable input"},
    "--location": {"required": True, "help": "folder that the job writes to"},
    "--index": {"required": True, "help": "folder of the search index"},
    "--hits": {"type": int, "default": 20, "help": "events to find (%(default)s)"},
    "--table": {
        "required": True,
        "help": "the stores, transcripts, VIEW/rows or PROGRESS/contexts",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {"type": int, "default": 50, "help": "rows to print (%(default)s)"},
    "--model": {"default": "live", "metavar": "MODEL"},
    "--context": {"choices": ("accepted", "seen"), "default": "accepted"},
    "--lookahead": {
        "action": "store_true",
        "help": "run long sessions in parallel, for a few more calls",
    },
    "--store": {"default": DEFAULT_STORE, "help": "name of the store (%(default)s)"},
    "--pattern": {
        "default": f"{DEFAULT_STORE}*",
        "help": "stores to use (%(default)s)",
    },
    "--settings": {
        "help": "Parquet table that gives each file_name a session_id and a campaign"
    },
    "--session": {
        "help": "session of the files without settings (one for each recording)"
    },
    "--campaign": {"default": DEFAULT_CAMPAIGN},
    "--start": {
        "type": _start,
        "default": "latest",
        "help": "earliest, latest or an ISO instant (%(default)s)",
    },
    "--batch-rows": {
        "type": int,
        "help": "messages per batch (10, or as few as the log allows)",
    },
    "--segment-rows": {
        "type": int,
        "help": "messages per file of a new folder log, so that readers can cap batches",
    },
    "--refresh": {
        "type": float,
        "default": 5,
        "help": "seconds between batches (%(default)s)",
    },
    "--forget-hours": {
        "type": _hours,
        "help": "let go of state that is this old (never)",
    },
    "--once": {"action": "store_true", "help": "work off the backlog and stop"},
    "--echo": {"action": "store_true", "help": "print what becomes of every message"},
    "--trace": {
        "type": Trace,
        "metavar": "FOLDER",
        "help": "keep every message's outcome and each batch's counts",
    },
    "--where": {
        "type": _equality,
        "nargs": "+",
        "default": [],
        "metavar": "FIELD=VALUE",
        "help": "events to use",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep refreshing, with the whole feed of the time range",
    },
    "--each-utterance-once": {
        "action": "store_true",
        "help": "skip utterances that were published before",
    },
    "--file-per-recording": {
        "action": "store_true",
        "help": "write a new folder of plain single transcripts",
    },
    "--now": {"type": _instant, "help": "end of the time range (the present)"},
    "--minutes": {
        "type": float,
        "default": 15,
        "help": "length of the time range (%(default)s)",
    },
    "--bucket-seconds": {
        "type": float,
        "default": 60,
        "help": "width of a bar (%(default)s)",
    },
}

_ENRICHMENT_ARGUMENTS = """
    --source --sink --model --context --lookahead --record-calls --forget-hours --progress --start --batch-rows --once
    --trace --echo
"""

_Job = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[_Job, list[str]] = {}


def _command(arguments: str) -> Callable[[_Job], _Job]:
    def register(job: _Job) -> _Job:
        _COMMANDS[job] = arguments.split()
        return job

    return register


@_command("--recordings --location --file-per-recording")
def build_transcripts(spark: SparkSession, args: Namespace) -> None:
    """Convert speech recognition output to cleaned and clipped JSON Lines transcripts."""
    write_fn = (
        transcripts.export_transcripts
        if args.file_per_recording
        else transcripts.write_transcripts
    )
    write_fn(recordings.build_transcripts(_read_recordings(spark, args)), args.location)


@_command(
    "--transcripts --sink --quarantine --settings --session --campaign --segment-rows"
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish transcripts to the raw log, keyed by session and in order."""
    settings_df = (
        spark.read.schema(TABLE_SCHEMAS["transcript_files"]).parquet(args.settings)
        if args.settings
        else None
    )
    sink = _open_log(args.sink, args.segment_rows)
    publishing.publish_folder(
        spark,
        args.transcripts,
        sink,
        args.quarantine,
        settings_df,
        args.session,
        args.campaign,
    )


@_command(_ENRICHMENT_ARGUMENTS)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Annotate the raw stream, drop table talk, and publish enriched events."""
    source = _open_log(args.source)
    sink = _open_log(args.sink)
    trigger = _build_live_trigger_config(spark, source, args)
    await_queries(
        _build_enrichment(spark, args).start(
            spark, source, sink, args.progress, start=args.start, pace=trigger
        )
    )


@_command(
    "--source --stores --progress --store --each-utterance-once --echo --refresh --once"
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the enriched stream into an event store."""
    options = {
        "store_name": args.store,
        "each_utterance_once": args.each_utterance_once,
        "echo": args.echo,
    }
    stores = EventStores(spark, args.stores)
    await_queries(
        start_store_loader(
            spark,
            _open_log(args.source),
            stores,
            args.progress,
            pace=_build_trigger_config(args),
            **options,
        )
    )


@_command(f"{_ENRICHMENT_ARGUMENTS} --stores --store")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the enrichment job and the store loader together."""
    raw_log = _open_log(args.source)
    stores = EventStores(spark, args.stores)
    enrichment = _build_enrichment(spark, args)
    stages = Stages(
        spark,
        raw_log,
        enrichment,
        _open_log(args.sink),
        stores,
        args.progress,
        args.store,
        args.start,
    )
    trigger = _build_live_trigger_config(spark, raw_log, args)
    if args.once:
        stages.catch_up(trigger.batch_rows)
    else:
        await_queries(stages.start(trigger))


@_command("view --source --location --refresh --once")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of the enriched stream."""
    await_queries(
        [
            _VIEWS[args.view](spark, args.location).start(
                _open_log(args.source), _build_trigger_config(args)
            )
        ]
    )


@_command("--source --calls --location --forget-hours --refresh --once")
def watch_overdue(spark: SparkSession, args: Namespace) -> None:
    """Track raw messages whose model response is overdue."""
    responses_df = spark.readStream.schema(TABLE_SCHEMAS["model_responses"]).parquet(
        args.calls
    )
    await_queries(
        [
            OverdueMessages(spark, args.location).start(
                _open_log(args.source),
                responses_df,
                _build_trigger_config(args),
                args.forget_hours,
            )
        ]
    )


@_command("shown --location --output --rows")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show a live view as of its last batch."""
    _write_or_show(_DISPLAY_VIEWS[args.shown](spark, args.location).read(), args)


@_command(
    "--stores --pattern --now --minutes --bucket-seconds --follow --refresh --output --rows"
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the total, risk pie chart, stacked bar chart and feed for a fixed or sliding time window."""
    stores = EventStores(spark, args.stores)
    window_duration = args.minutes * MINUTE
    bucket_width = args.bucket_seconds * SECOND
    now = args.now or datetime.now(UTC)
    if args.follow:
        clock_offset = datetime.now(UTC) - now
        live_dashboard = RecentDashboard(
            stores,
            args.pattern,
            window_duration,
            bucket_width,
            clock=lambda: datetime.now(UTC) - clock_offset,
        )
        await_queries(
            [
                live_dashboard.start(
                    spark,
                    lambda panels_df: panels_df.show(args.rows, truncate=60),
                    args.refresh * SECOND,
                )
            ]
        )
    else:
        events_df = stores.read(
            args.pattern, since=(now - window_duration).date(), until=now.date()
        )
        _write_or_show(
            dashboard_snapshot(events_df, lit(now), window_duration, bucket_width), args
        )


@_command("terms --stores --pattern --output --rows")
def search(spark: SparkSession, args: Namespace) -> None:
    """Find stored events that match any of the search terms."""
    matches_df = search_events(
        EventStores(spark, args.stores).read(args.pattern), args.terms
    )
    _write_or_show(
        matches_df.select(
            "ts", "session_id", "matched_terms", "raw_text", *FEED_FIELDS
        ),
        args,
    )


@_command("--stores --store --index")
def index(spark: SparkSession, args: Namespace) -> None:
    """Build a full-text index of one store's events, replacing any existing index."""
    SearchIndex(spark, args.index).rebuild(
        EventStores(spark, args.stores).read(args.store)
    )


@_command("terms --stores --store --index --hits --output --rows")
def rank(spark: SparkSession, args: Namespace) -> None:
    """Search a store's index and show matching events ranked by relevance."""
    hits_df = SearchIndex(spark, args.index).search([" ".join(args.terms)], args.hits)
    # The limit drops no rows. It gives Spark a size estimate for this side of the join, which avoids shuffling the store.
    matches_df = hits_df.limit(args.hits).join(
        EventStores(spark, args.stores).read(args.store), "doc_id"
    )
    _write_or_show(
        matches_df.select(
            "hit_no", "score", "ts", "session_id", "raw_text", *FEED_FIELDS
        ).orderBy("hit_no"),
        args,
    )


@_command("--recordings --stores --store --model --context --lookahead")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich archived recordings in one batch and overwrite the target store."""
    stores = EventStores(spark, args.stores)
    model = _build_context_model(spark, args)
    backfill_recordings(
        _read_recordings(spark, args), stores, model, args.store, args.context
    )


@_command("--source --stores --store --model --context --lookahead")
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Re-enrich the entire raw log and overwrite the target store."""
    stores = EventStores(spark, args.stores)
    model = _build_context_model(spark, args)
    reprocess_log(
        _open_log(args.source).read(spark),
        stores,
        model,
        args.store,
        col("sent_at"),
        args.context,
    )


@_command("--source --stores --quarantine --pattern --store")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the entire enriched log into the stores, keyed by utterance."""
    messages_df = _open_log(args.source).read(spark)
    quarantine_rejected(messages_df, args.quarantine)
    maintenance.merge_into_store(
        EventStores(spark, args.stores),
        decode_enriched_events(messages_df),
        args.pattern,
        args.store,
    )


@_command("--stores --pattern")
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the stores to remove duplicates caused by retries and replays."""
    maintenance.dedupe_store(EventStores(spark, args.stores), args.pattern)


@_command("--stores --pattern --model")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Retry model annotation for stored fallback events."""
    maintenance.repair_fallbacks(
        EventStores(spark, args.stores), _model(spark, args.model), args.pattern
    )


@_command("--stores --pattern")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files created by streaming writes to the stores."""
    EventStores(spark, args.stores).compact(args.pattern)


@_command("--table")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List orphaned files and directories that a table no longer references."""
    for path in find_orphaned_paths(spark, args.table):
        print(path)


@_command("--source --stores --pattern --output --rows")
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the stores against the enriched log for each game."""
    events_df = EventStores(spark, args.stores).read(args.pattern)
    _write_or_show(
        reporting.reconcile(_open_log(args.source).read(spark), events_df), args
    )


@_command("plan --archive|--stores --pattern --where --output --rows")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on an archive, or an event report on the stores."""
    if args.stores and args.plan in reporting.REPORTS:
        _write_or_show(
            reporting.build_report(
                EventStores(spark, args.stores),
                args.plan,
                args.pattern,
                **dict(args.where),
            ),
            args,
        )
    elif args.archive and not args.where:
        _write_or_show(get_all_plans()[args.plan](spark, args.archive), args)
    else:
        raise argparse.ArgumentError(
            None,
            f"--where needs --stores, which works with: {', '.join(reporting.REPORTS)}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tablescribe", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arguments:
            if "|" not in name:
                subparser.add_argument(name, **_ARGUMENTS[name])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in name.split("|"):
                exclusive_group.add_argument(
                    option, **_ARGUMENTS[option] | {"required": False}
                )
    args = parser.parse_args(argv)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (ModelSetupError, argparse.ArgumentError) as exc:
        parser.error(str(exc))


def _open_log(uri: str, segment_rows: int | None = None) -> Log:
    if uri.startswith("kafka://"):
        servers, _, topic = uri.removeprefix("kafka://").partition("/")
        return KafkaLog(servers, topic)
    # These commands write each message to a file log exactly once.
    return FileLog(uri, Repeats.NEVER, segment_rows)


def _model(spark: SparkSession, name: str) -> Model:
    if name == "live":
        return LiveModel.from_environment()
    if name.startswith("recorded:"):
        return RecordedModel(
            read_table(spark, name.removeprefix("recorded:"), "model_responses")
        )
    if name not in _MOCK_MODELS:
        raise ModelSetupError(f"There is no model called {name!r}.")
    return _MOCK_MODELS[name]()


def _build_context_model(spark: SparkSession, args: Namespace) -> Model:
    model = _model(spark, args.model)
    return (
        replace(model, lookahead=args.lookahead)
        if isinstance(model, RowModel)
        else model
    )


def _build_enrichment(spark: SparkSession, args: Namespace) -> Enrichment:
    model = _build_context_model(spark, args)
    return Enrichment(
        model,
        args.context,
        None,
        args.forget_hours,
        args.record_calls,
        args.trace,
        args.echo,
    )


def _build_trigger_config(args: Namespace) -> Pace:
    return Pace(None if args.once else args.refresh * SECOND)


def _build_live_trigger_config(
    spark: SparkSession, source: Log, args: Namespace
) -> Pace:
    return Pace(
        None if args.once else 0 * SECOND,
        args.batch_rows or get_live_trigger(spark, source).batch_rows,
    )


def _read_recordings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["recordings"]).parquet(args.recordings)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
