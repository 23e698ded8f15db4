"""Parse a model's HTTP response into a typed annotation, in steps: body, reply text, JSON object, fields.

Each parsing step takes the names of the columns produced by the previous step.
:mod:`tablescribe.operators.parsing` chains them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tablescribe.functions.strict_json import (
    as_integer,
    as_string,
    has_key,
    is_falsy,
    extract_first_array_object,
    extract_field,
    extract_int_field,
)
from tablescribe.functions.text import strip
from tablescribe.vocabulary import (
    ANNOTATION_DEFAULTS,
    FALLBACK_ACTION_LENGTH,
    FALLBACK_HINT,
)

HTTP_OK = 200
_MAX_TOKENS_PER_CALL = 1_000_000_000

# Fields to parse and their types: two from the response body, and the flag used to filter annotations.
CONTENT_FIELD = {"content": "array<struct<text: variant>>"}
USAGE_FIELD = {"usage": "struct<input_tokens: variant, output_tokens: variant>"}
FLAG_FIELD = {"is_game_event": "variant"}


def extract_reply_text(response_col: str, body_col: str) -> Column:
    """Return the stripped text of the first content block, or null. ``response_col`` is the parsed ``body_col``."""
    # If a later element does not match the schema or has a duplicate key, parse the first element separately.
    fallback_text = extract_field(
        extract_first_array_object(body_col, "content"), "text"
    )
    return strip(
        F.expr(
            as_string(
                f"if({response_col}.fault IS NULL, get({response_col}.content, 0).text, {fallback_text})"
            )
        )
    )


def get_call_error(http_status: Column, reply: Column) -> Column:
    """Return the error code for a failed call, or null if the call returned a reply."""
    return (
        when(http_status.isNull(), "no_answer")
        .when(http_status != HTTP_OK, "http_error")
        .when(reply.isNull(), "bad_body")
    )


def extract_billed_tokens(response_col: str, usage_field: str) -> Column:
    """Return ``input_tokens`` or ``output_tokens`` from a parsed response, or null if not an integer in range."""
    token_count = F.expr(as_integer(f"{response_col}.usage.{usage_field}"))
    return when(token_count.between(0, _MAX_TOKENS_PER_CALL), token_count)


def extract_json(reply_col: str) -> Column:
    """Extract the text from the first ``{`` to the last ``}``, removing surrounding code fences and prose.

    A reply that lacks either brace is returned unchanged.
    """
    return F.expr(rf"""CASE
        WHEN startswith({reply_col}, '{{') AND endswith({reply_col}, '}}') THEN {reply_col}
        WHEN contains({reply_col}, '{{') AND contains({reply_col}, '}}') THEN regexp_extract({reply_col}, r'(?s)^[^{{]*+(.*\}})')
        ELSE {reply_col}
    END""")


def extract_keep_flag(record_col: str) -> Column:
    """Return true for a game event, false for table talk, or null if there is no parsed annotation."""
    return F.expr(
        f"CASE WHEN {record_col} IS NOT NULL THEN {_keep_flag_sql(record_col)} END"
    )


def build_typed_annotation(
    record_col: str, json_col: str, fields: Sequence[str]
) -> Column:
    """Build a struct of ``keep`` and the given fields from ``record_col``, the parsed form of ``json_col``.

    Defaults apply only to missing keys. An explicit null from the model is preserved.
    """

    def build_field_sql(name: str) -> str:
        if name == "roll":
            return extract_int_field(record_col, json_col, name)
        return f"coalesce({record_col}.{name}, if({has_key(json_col, name)}, NULL, '{ANNOTATION_DEFAULTS[name]}'))"

    field_exprs = {"keep": _keep_flag_sql(record_col)} | {
        name: build_field_sql(name) for name in fields
    }
    return F.expr(
        f"CASE WHEN {record_col} IS NOT NULL THEN {_struct_sql(field_exprs)} END"
    )


def build_fallback_annotation(text_col: str) -> Column:
    """Build a fallback annotation so an utterance still appears on the dashboard after a model failure."""
    field_exprs = {"keep": "true"} | {
        name: f"'{default}'" for name, default in ANNOTATION_DEFAULTS.items()
    }
    field_exprs.update(
        action=f"left({text_col}, {FALLBACK_ACTION_LENGTH})",
        roll="int(NULL)",
        dm_hint=f"'{FALLBACK_HINT}'",
    )
    return F.expr(_struct_sql(field_exprs))


def is_fallback(dm_hint: Column) -> Column:
    """Return whether the hint marks a fallback event created after a model failure. Never null."""
    return dm_hint.eqNullSafe(FALLBACK_HINT)


def is_kept(keep: Column) -> Column:
    """Return whether to keep the utterance. A null flag (model failure) defaults to true to avoid losing game events."""
    return coalesce(keep, lit(True))


def outcome_status(keep: Column) -> Column:
    """Map the keep flag to a status: ``ok``, ``dropped`` or ``fallback``."""
    return when(keep, "ok").when(~keep, "dropped").otherwise("fallback")


def _keep_flag_sql(record_col: str) -> str:
    return f"NOT {is_falsy(f'{record_col}.is_game_event')}"


def _struct_sql(field_exprs: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in field_exprs.items())})"
