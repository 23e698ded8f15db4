"""Parse individual replies in Python, for cases where the next request depends on the result.

These functions match the column expressions in :mod:`tablescribe.functions.annotation`.
"""

from __future__ import annotations

import json
from typing import Any, NoReturn


def reply_of(body: str | bytes) -> str | None:
    """Return the text of a response body's first content block, or None if there is none."""
    match _try_parse_json(body):
        case {"content": [{"text": str(text)}, *_]}:
            return text
    return None


def lets_through(reply: str | None) -> bool:
    """Return whether to keep the utterance. Only a parseable reply with a falsy ``is_game_event`` drops it."""
    annotation = (
        _try_parse_json(reply[reply.find("{") : reply.rfind("}") + 1])
        if reply
        else None
    )
    match annotation:
        case {"is_game_event": flag}:
            return bool(flag)
    return True


def _try_parse_json(text: str | bytes) -> Any:
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON.")
