"""Build LLM requests: system instructions, user prompt and request body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from tablescribe.functions.expressions import let
from tablescribe.functions.text import encode_json
from tablescribe.vocabulary import (
    MAX_ACTION_WORDS,
    MAX_HINT_WORDS,
    RISK_LEVELS,
    ROLL_TYPES,
)

DEFAULT_MODEL = "scriba-lesto"
MAX_TOKENS = 400

# Three-line prompt template. The placeholders take the context as JSON and the new utterance verbatim.
PROMPT_FORMAT = 'Ultime frasi: %s\nNuova frase: "%s"\nRispondi solo con il JSON.'

INSTRUCTIONS = f"""\
You keep the log of a tabletop role-playing game for its game master. Each message brings the latest \
utterances and one new one, all written down by a speech recogniser that often mishears. Describe \
the new utterance only, and leave a field empty or null rather than guess.
Answer with one JSON object and nothing else. Write its texts in Italian. Its keys are:
- is_game_event: true when dice, blows, spells, checks, wounds or healing are in play; false for \
banter and talk about the rules
- character: who acts
- action: what happens, with mishearings put right, in at most {MAX_ACTION_WORDS} words
- roll: the die result as a number, if one is spoken
- roll_type: one of {", ".join(ROLL_TYPES)}
- party_risk: the party's danger, one of {", ".join(RISK_LEVELS)}
- dm_hint: one thing the game master could do next, in at most {MAX_HINT_WORDS} words"""

# Each pattern contains an unescaped double quote, so none can match inside a JSON string.
_JSON_SPACING_REPLACEMENTS = {
    '},{"t":': '}, {"t":',
    '{"t":': '{"t": ',
    ',"text":': ', "text": ',
}


def format_context_json(context: Column) -> Column:
    """Serialize an array of ``(t, text)`` to JSON, with a space after each separator and lowercase Unicode escapes."""
    json_str = to_json(context, {"ignoreNullFields": "false"})
    for compact, spaced in _JSON_SPACING_REPLACEMENTS.items():
        json_str = replace(json_str, lit(compact), lit(spaced))
    return let(
        json_str,
        lambda text: when(
            text.contains("\\u00"), _lowercase_unicode_escapes(text)
        ).otherwise(text),
    )


def build_prompt(context: Column, text: Column) -> Column:
    """Build the user message for one utterance and its context."""
    return format_string(PROMPT_FORMAT, format_context_json(context), text)


def build_request(
    prompt: Column,
    model: str = DEFAULT_MODEL,
    system: str = INSTRUCTIONS,
    max_tokens: int = MAX_TOKENS,
) -> Column:
    """Build the JSON request body for one model call."""
    message = struct(lit("user").alias("role"), prompt.alias("content"))
    return encode_json(
        lit(model).alias("model"),
        lit(max_tokens).alias("max_tokens"),
        lit(system).alias("system"),
        array(message).alias("messages"),
    )


def _lowercase_unicode_escapes(json_str: Column) -> Column:
    # Temporarily replace escaped backslashes with NUL so they cannot start an escape. JSON never contains a raw NUL.
    escaped_backslash = lit("\\\\")
    placeholder = lit("\0")
    json_str = replace(json_str, escaped_backslash, placeholder)
    for digit in "ABCDEF":
        json_str = regexp_replace(json_str, rf"(?<=\\u00[01]){digit}", digit.lower())
    return replace(json_str, placeholder, escaped_backslash)
