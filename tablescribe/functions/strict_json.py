"""Spark SQL expressions for strict JSON parsing on top of Spark's lenient parsers.

``from_json`` can be configured to reject single quotes and ``NaN``, but it stops after the first value,
so it accepts ``{"a": 1} and more``. Strict parsing therefore takes two steps: :func:`parse_first_object`
reads the fields, and :func:`null_if_malformed` checks that there is no trailing content.

Each function takes and returns SQL expression strings. With ``Column`` objects, building one parse
would take hundreds of calls from Python to the JVM, and every job parses several times.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

# Randomly generated to avoid collisions with input keys.
_SENTINEL_KEY = secrets.token_hex(8)

# Falsy JSON values, as serialized by Spark.
_FALSY_LITERALS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_first_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse the JSON object at the start of the text into a struct with the given fields.

    ``fields`` maps names to Spark types. For duplicate keys, the last value is used. A non-string
    value in a ``string`` field is returned as compact JSON. A ``variant`` field preserves the value's
    type and distinguishes an explicit null from a missing key. An extra corrupt-record field, ``fault``,
    is set if the text does not start with an object or a value does not match its type.
    """
    return (
        f"from_json({text}, '{_build_record_schema(fields)}', {_STRICT_JSON_OPTIONS})"
    )


def null_if_malformed(record: str, text: str, fields: Mapping[str, str]) -> str:
    """Return the ``record`` from :func:`parse_first_object` if the text is exactly one JSON object, otherwise null."""
    field_types = set(fields.values())
    is_single_value = _is_single_json_value(text)
    if field_types <= {"string", "variant"}:
        # Fast path: these objects are nearly always flat, so it is enough that the first closing brace ends the text.
        ends_at_first_brace = (
            f"octet_length(substring_index({text}, '}}', 1)) + 1 = octet_length({text})"
        )
        is_single_value = f"if({ends_at_first_brace}, true, {is_single_value})"
    is_valid = f"{record}.fault IS NULL AND {is_single_value}"
    if field_types - {"string"}:
        # A string field accepts any value, but for other types a fault may be a type mismatch rather than a syntax error.
        is_valid = rf"if({record}.fault IS NULL, {is_single_value}, {text} RLIKE r'^\s*\{{' AND {is_json(text)})"
    return f"CASE WHEN {is_valid} THEN {_unescape_fields(record, text, fields)} END"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value, optionally surrounded by JSON whitespace."""
    wrapped = f"""concat('{{"value":', {text}, '}}')"""
    return f"({_is_single_json_value(text)} AND {parse_first_object(wrapped, {})}.fault IS NULL)"


def extract_field(text: str, key: str) -> str:
    """Extract one field of a valid JSON object as a variant. This requires an additional parse."""
    return f"{parse_first_object(text, {key: 'variant'})}.{key}"


def extract_first_array_object(text: str, key: str) -> str:
    """Return the first element of the array at ``key`` in a valid JSON object as JSON, or null if it is not an object."""
    array_json, elements = (
        f"{parse_first_object(text, {key: data_type})}.{key}"
        for data_type in ("string", "array<string>")
    )
    return rf"CASE WHEN {array_json} RLIKE r'^\[\s*\{{' THEN get({elements}, 0) END"


def has_key(text: str, key: str) -> str:
    """Check whether a JSON object has the given top-level key, even if its value is null."""
    # An unescaped key appears verbatim in the text, so most missing keys can be ruled out without parsing.
    may_have_key = rf"""contains({text}, '"{key}"') OR contains({text}, '\\')"""
    return f"(({may_have_key}) AND array_contains(json_object_keys({text}), '{key}'))"


def is_falsy(variant: str) -> str:
    """Check whether a variant is JSON null, false, zero or empty. A missing value is not falsy."""
    return f"coalesce(to_json({variant}) IN {_FALSY_LITERALS}, false)"


def as_string(variant: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN cast({variant} AS string) END"


def as_integer(variant: str) -> str:
    """Return a variant's value if it is a JSON integer, otherwise null."""
    return f"CASE WHEN schema_of_variant({variant}) = 'BIGINT' THEN try_cast({variant} AS bigint) END"


def extract_int_field(record: str, text: str, key: str) -> str:
    """Cast a string field of the ``record`` parsed from ``text`` to int, truncating any fraction.

    The result is null unless the value is a number or a string of ASCII digits within the int range.
    """
    value = f"{record}.{key}"
    is_numeric = rf"{value} RLIKE r'^[0-9]+\z' OR to_json({extract_field(text, key)}) RLIKE '^-?[0-9]'"
    return f"CASE WHEN {value} IS NOT NULL AND ({is_numeric}) THEN try_cast(try_cast({value} AS double) AS int) END"


def _is_single_json_value(text: str) -> str:
    """Check for a single JSON value by wrapping it in an object before a sentinel key and expecting exactly two keys."""
    keys = (
        f"""json_object_keys(concat('{{"value":', {text}, ',"{_SENTINEL_KEY}":0}}'))"""
    )
    return f"{keys} <=> array('value', '{_SENTINEL_KEY}')"


def _build_record_schema(fields: Mapping[str, str]) -> str:
    field_defs = (
        f"`{name}`: {data_type}"
        for name, data_type in {**fields, "fault": "string"}.items()
    )
    return f"struct<{', '.join(field_defs)}>"


def _unescape_fields(record: str, text: str, fields: Mapping[str, str]) -> str:
    """Restore emoji that Spark escapes when serializing an array into a string field, by reparsing it as a variant.

    Variants reject duplicate keys, so only fields that contain an escape are reparsed, each separately.
    """
    escape_conditions = {
        name: rf"contains({record}.{name}, r'\uD8')"
        for name, data_type in fields.items()
        if data_type == "string"
    }
    if not escape_conditions:
        return record
    field_exprs = {name: f"{record}.{name}" for name in (*fields, "fault")}
    for name, condition in escape_conditions.items():
        field_exprs[name] = (
            f"coalesce(if({condition}, string({extract_field(text, name)}), NULL), {record}.{name})"
        )
    struct_fields = ", ".join(
        f"{expr} AS `{name}`" for name, expr in field_exprs.items()
    )
    # Wrap this rare case in a lambda so Spark skips code generation for it.
    return f"if({' OR '.join(escape_conditions.values())}, transform(array(0), _ -> struct({struct_fields}))[0], {record})"
