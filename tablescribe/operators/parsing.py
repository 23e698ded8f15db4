"""Parse a JSON column once per row, regardless of how many downstream filters or projections use it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tablescribe.functions import annotation
from tablescribe.functions.strict_json import parse_first_object, null_if_malformed
from tablescribe.operators.relational import with_pushdown_barrier
from tablescribe.vocabulary import ANNOTATION_FIELDS

RECORD_COL = "_record"
TOKEN_KINDS = ("input_tokens", "output_tokens")

_JSON_COL = "_json"


def with_parsed_record(
    df: DataFrame, json_expr: str, fields: Iterable[str]
) -> DataFrame:
    """Parse string ``fields`` into the ``RECORD_COL`` struct, null unless ``json_expr`` yields exactly one JSON object."""
    return with_pushdown_barrier(
        _with_json_object(df, expr(json_expr), dict.fromkeys(fields, "string")),
        RECORD_COL,
    ).drop(_JSON_COL)


def with_reply(responses: DataFrame) -> DataFrame:
    """Add ``reply``: the text returned by each recorded call, or null if there is none."""
    reply = annotation.extract_reply_text(RECORD_COL, _JSON_COL)
    return (
        _with_response(responses, annotation.CONTENT_FIELD)
        .withColumn("reply", reply)
        .drop(RECORD_COL, _JSON_COL)
    )


def with_tokens(responses: DataFrame) -> DataFrame:
    """Add the billed ``input_tokens`` and ``output_tokens`` for each recorded call that reports them."""
    tokens = {
        kind: annotation.extract_billed_tokens(RECORD_COL, kind) for kind in TOKEN_KINDS
    }
    return (
        _with_response(responses, annotation.USAGE_FIELD)
        .withColumns(tokens)
        .drop(RECORD_COL, _JSON_COL)
    )


def with_verdict(df: DataFrame, reply_col: str) -> DataFrame:
    """Add ``keep``: true for gameplay, false for table talk, null if ``reply_col`` contains no annotation."""
    return (
        _with_annotation(df, reply_col, ())
        .withColumn("keep", annotation.extract_keep_flag(RECORD_COL))
        .drop(RECORD_COL, _JSON_COL)
    )


def parse_annotation(
    df: DataFrame, reply_col: str, fields: Sequence[str] = ANNOTATION_FIELDS
) -> DataFrame:
    """Add an ``annotation`` struct of ``keep`` and ``fields``, null unless ``reply_col`` contains a single JSON object."""
    typed_annotation = annotation.build_typed_annotation(RECORD_COL, _JSON_COL, fields)
    annotated = _with_annotation(df, reply_col, fields).withColumn(
        "annotation", typed_annotation
    )
    return with_pushdown_barrier(annotated, "annotation").drop(RECORD_COL, _JSON_COL)


def _with_response(responses: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return _with_json_object(
        responses, when(col("http_status") == annotation.HTTP_OK, col("body")), fields
    )


def _with_annotation(df: DataFrame, reply_col: str, fields: Sequence[str]) -> DataFrame:
    return _with_json_object(
        df,
        annotation.extract_json(reply_col),
        annotation.FLAG_FIELD | dict.fromkeys(fields, "string"),
    )


def _with_json_object(
    df: DataFrame, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    parsed = df.withColumn(_JSON_COL, json_text).withColumn(
        RECORD_COL, expr(parse_first_object(_JSON_COL, fields))
    )
    return parsed.withColumn(
        RECORD_COL, expr(null_if_malformed(RECORD_COL, _JSON_COL, fields))
    )
