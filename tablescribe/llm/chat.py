r"""Format conversations as training text, with a loss mask over the assistant turns.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. In roles and texts, the backslash and the
delimiters ``###`` and ``</turn>`` are escaped as ``\b``, ``\h`` and ``\e``, and colons in roles as ``\c``. Message text
therefore cannot inject a turn boundary, and formatting and parsing round-trip exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tablescribe.functions.expressions import let
from tablescribe.llm.columns import between, split_into_pages, running, expand_struct
from tablescribe.operators.ordered import Slices
from tablescribe.session import staged

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", r"\c"))
_MAX_TURN_INDEX = 2**63 - 1

Escapes = tuple[tuple[str, str], ...]


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted conversations.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted`` and ``loss_spans``. The spans (``start``, exclusive
    ``end``, in code points) cover the text of each ``loss_role`` turn, excluding delimiters. Each conversation normally
    produces one row. To bound task memory, one with many thousands of turns is split at turn boundaries into several
    rows, ordered by ``part`` and with ``is_whole`` set to false.

    Turns are sorted by number with nulls last, and ties within an output row are broken by role and text. Duplicate
    rows are kept as repeated turns. Null roles and texts become empty strings, rows with a null id form a single
    conversation, and other columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_index = coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX)).alias("turn")
    # The serial id is stable once materialized, and acts as a tiebreaker so that even identical turns can be split.
    staged_turns = staged(
        turns.select(
            "conv_id",
            turn_index,
            role,
            text,
            monotonically_increasing_id().alias("serial"),
        ),
        "turns",
    )
    slices = Slices.of(staged_turns, ["conv_id"], ["turn", "serial"])
    parts = staged_turns.withColumns(
        {"part": slices.slice_of(staged_turns), "is_whole": ~slices.is_cut()}
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    conversations = parts.groupBy("conv_id", "part", "is_whole").agg(sorted_turns)

    def format_turn(turn: Column) -> Column:
        header = concat(
            lit(_OPEN), _escape(turn["role"], _ROLE_ESCAPES), lit(_AFTER_ROLE)
        ).alias("head")
        body = _escape(turn["text"], _TEXT_ESCAPES).alias("body")
        return struct(header, body, (turn["role"] == loss_role).alias("has_loss"))

    return expand_struct(
        conversations, let(transform("turns", format_turn), _render_turns)
    ).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(fields: Column) -> Column:
        role = _unescape(substr(fields[0], lit(len(_OPEN) + 1)), _ROLE_ESCAPES)
        return struct(
            role.alias("role"), _unescape(fields[1], _TEXT_ESCAPES).alias("text")
        )

    raw_turns = array_remove(split(formatted, _CLOSE), "")
    return transform(
        raw_turns, lambda raw_turn: let(split(raw_turn, _AFTER_ROLE, 2), parse_turn)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(pages: Column) -> Column:
        escaped_texts = transform(
            loss_spans, lambda span: between(pages, span["start"], span["end"])
        )
        return transform(escaped_texts, lambda text: _unescape(text, _TEXT_ESCAPES))

    return let(split_into_pages(formatted), extract_spans)


def _render_turns(turns: Column) -> Column:
    def build_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            bounds = (offsets[i] + length(turn["head"])).alias("start"), (
                offsets[i + 1] - len(_CLOSE)
            ).alias("end")
            return when(turn["has_loss"], struct(*bounds))

        return F.filter(transform(turns, build_span), lambda span: span.isNotNull())

    def concat_turns(rendered_turns: Column) -> Column:
        offsets = running(transform(rendered_turns, lambda text: length(text)))
        return struct(
            array_join(rendered_turns, "").alias("formatted"),
            let(offsets, build_loss_spans).alias("loss_spans"),
        )

    return let(
        transform(turns, lambda turn: concat(turn["head"], turn["body"], lit(_CLOSE))),
        concat_turns,
    )


def _escape(text: Column, escapes: Escapes) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def _unescape(text: Column, escapes: Escapes) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
