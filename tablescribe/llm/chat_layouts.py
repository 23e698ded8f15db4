"""Normalize chat records from different layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].content``. Records with the same schema
share a fingerprint regardless of values, key order or list lengths. The first record with a given schema is matched to
a declarative layout, which is cached by fingerprint for subsequent records.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from tablescribe.llm.columns import expand_struct
from tablescribe.llm.workers import map_texts, broadcast_worker_singleton

_TURN_TYPE = pa.struct(
    [("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
)
_MAPPED_RECORD_TYPE = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("layout", pa.string()),
        ("turns", pa.list_(_TURN_TYPE)),
    ]
)
_LAYOUT_CACHE_SIZE = 2**14


@dataclass(frozen=True)
class TurnSource:
    """A rule for extracting one turn from the record itself, or one per element of the list at ``each``.

    The turn's text is the non-empty values at the ``text`` paths, joined with blank lines. The role is read from
    ``role_path`` if set and is otherwise the constant ``role``. The turn number is read from ``turn_path`` if set and
    is otherwise assigned sequentially from 0. Optional turns are skipped when their text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    turn_path: str = ""
    each: str = ""
    is_optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A field mapping for records that have all ``required`` paths. ``roles`` maps role names to canonical ones."""

    name: str
    required: tuple[str, ...]
    sources: tuple[TurnSource, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_PROMPT_SOURCE = TurnSource(
    ("system", "system_prompt"), "system", is_optional=True
)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_PROMPT_SOURCE,
            TurnSource(prompt_paths, "user"),
            TurnSource((response_path,), "assistant"),
        ),
    )


def _message_list_layout(
    name: str,
    list_path: str,
    role_path: str,
    text_paths: tuple[str, ...],
    role_aliases: Mapping[str, str],
) -> Layout:
    return Layout(
        name,
        (f"{list_path}.{role_path}",),
        (
            _SYSTEM_PROMPT_SOURCE,
            TurnSource(text_paths, role_path=role_path, each=list_path),
        ),
        role_aliases,
    )


def _single_turn_layout(
    name: str,
    turn_path: str,
    role_path: str,
    text_path: str,
    role_aliases: Mapping[str, str],
) -> Layout:
    return Layout(
        name,
        (turn_path, role_path),
        (
            TurnSource(
                (text_path, f"{text_path}[].text"),
                role_path=role_path,
                turn_path=turn_path,
            ),
        ),
        role_aliases,
    )


# Order matters: the first layout that matches a record's schema is used.
LAYOUTS = (
    _message_list_layout(
        "messages", "messages[]", "role", ("content", "content[].text"), {}
    ),
    _message_list_layout(
        "speakers", "conversations[]", "from", ("value",), _ROLE_ALIASES
    ),
    _message_list_layout(
        "parts", "contents[]", "role", ("parts[].text",), _ROLE_ALIASES
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _prompt_response_layout("question_response", ("question",), "response"),
    _single_turn_layout("turn_row", "turn", "role", "text", {}),
    _single_turn_layout("message_row", "index", "message.role", "message.content", {}),
    _single_turn_layout("speaker_row", "position", "from", "value", _ROLE_ALIASES),
)


def map_records(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and canonical ``turns`` columns.

    Records that match no layout are kept, with a null layout and no turns. Records that are null or not JSON objects
    also get a null fingerprint. Null or missing roles and texts become empty strings, numbers and booleans are
    converted to strings, and non-integer turn numbers become null.
    """
    get_mapper = broadcast_worker_singleton(
        records.sparkSession, partial(_LayoutMapper, tuple(layouts))
    )
    mapped = map_texts(
        "record",
        lambda texts: pa.array(
            map(get_mapper().convert, texts.to_pylist()), _MAPPED_RECORD_TYPE
        ),
        _MAPPED_RECORD_TYPE,
    )
    return expand_struct(records, mapped)


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row of ``conv_id``, ``turn``, ``role`` and ``text`` per turn extracted by :func:`map_records`."""
    return map_records(records.select("conv_id", "record"), layouts).select(
        "conv_id", inline("turns")
    )


def build_layout_report(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records per fingerprint and layout, with an example ``conv_id``, to help identify unmapped schemas."""
    by_schema = map_records(records.select("conv_id", "record"), layouts).groupBy(
        "fingerprint", "layout"
    )
    return by_schema.agg(count("*").alias("records"), F.min("conv_id").alias("conv_id"))


class _LayoutMapper:
    """Converts JSON records to turns, with a per-worker cache of the layout matched to each fingerprint."""

    def __init__(self, layouts: tuple[Layout, ...]) -> None:
        self._layouts = layouts
        self._chosen: dict[str, Layout | None] = {}

    def convert(self, text: str) -> tuple[str | None, str | None, list[tuple]]:
        try:
            record = json.loads(text)
            paths = (
                set(_iter_field_paths(record, "")) if isinstance(record, dict) else None
            )
        except (ValueError, RecursionError):
            paths = None
        if paths is None:
            return None, None, []
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :16
        ]
        if fingerprint not in self._chosen:
            if len(self._chosen) == _LAYOUT_CACHE_SIZE:
                self._chosen.clear()
            self._chosen[fingerprint] = next(
                (
                    candidate
                    for candidate in self._layouts
                    if paths.issuperset(candidate.required)
                ),
                None,
            )
        layout = self._chosen[fingerprint]
        return (
            (fingerprint, layout.name, _extract_turns(record, layout))
            if layout
            else (fingerprint, None, [])
        )


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            child_path = f"{path}.{key}" if path else key
            yield child_path
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _extract_turns(record: dict, layout: Layout) -> list[tuple[int | None, str, str]]:
    turns: list[tuple[int | None, str, str]] = []
    for source in layout.sources:
        for message in (
            _get_values_at_path(record, source.each) if source.each else [record]
        ):
            text = "\n\n".join(
                part
                for path in source.text
                for part in _iter_strings_at_path(message, path)
                if part
            )
            role = (
                "".join(_iter_strings_at_path(message, source.role_path))
                if source.role_path
                else source.role
            )
            index_values = (
                _get_values_at_path(message, source.turn_path)
                if source.turn_path
                else [len(turns)]
            )
            turn_index = next(
                (
                    value
                    for value in index_values
                    if type(value) is int and -(2**63) <= value < 2**63
                ),
                None,
            )
            if text or not source.is_optional:
                turns.append((turn_index, layout.roles.get(role, role), text))
    return turns


def _get_values_at_path(root: Any, path: str) -> list[Any]:
    values = [root]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _iter_strings_at_path(root: Any, path: str) -> Iterator[str]:
    for value in _get_values_at_path(root, path):
        if isinstance(value, str):
            # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
            yield value.encode(errors="replace").decode()
        elif isinstance(value, int | float):
            yield json.dumps(value)
