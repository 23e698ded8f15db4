"""Tests for parsing response bodies into annotations. All replies and malformed bodies are synthetic."""

from __future__ import annotations

import json

from tablescribe.functions.annotation import extract_json, build_fallback_annotation
from tablescribe.functions.text import WHITE_SPACE
from tablescribe.models.replies import lets_through, reply_of
from tablescribe.operators.parsing import parse_annotation, with_reply, with_verdict
from tablescribe.vocabulary import ANNOTATION_DEFAULTS, FALLBACK_HINT
from tests.samples import make_response_body, generate_edge_case_tables
from tests.support import evaluate, collect_sorted_rows, table


def _parse_annotation(spark, reply):
    ((annotation,),) = collect_sorted_rows(
        parse_annotation(table(spark, "reply string", [(reply,)]), "reply"),
        "annotation",
    )
    return annotation


def _read(spark, bodies, http_status=200):
    responses = table(
        spark, "http_status int, body string", [(http_status, body) for body in bodies]
    ).coalesce(1)
    return with_verdict(with_reply(responses), "reply").toArrow().to_pydict()


def test_reply_is_stripped_text_of_first_content_block(spark):
    cases = {
        make_response_body("\u00a0ciao\n"): "ciao",
        make_response_body(""): "",
        '{"content": [{"text": "a"}, 5]}': "a",
        '{"content": [{"text": "a", "text": "b"}]}': "b",
        '{"content": [{"type": "tool"}, {"text": "b"}]}': None,
        '{"content": [5, {"text": "b"}]}': None,
        '{"content": {"text": "a"}}': None,
        '{"content": [{"text": "a"}], "content": 5}': None,
        '{"content": 5, "content": [{"text": "a"}]}': "a",
        make_response_body(7): None,
        make_response_body("a") + "}": None,
    }
    assert dict(zip(cases, _read(spark, cases)["reply"])) == cases


def test_reply_is_null_for_non_200_status(spark):
    replies = [
        _read(spark, [make_response_body("a")], status)["reply"]
        for status in (200, 201, 429, None)
    ]
    assert replies == [["a"], [None], [None], [None]]


def test_extract_json_strips_code_fences_and_surrounding_text(spark):
    cases = {
        '```json\n{"a": {"b": 1}}\n```': '{"a": {"b": 1}}',
        "🎲 {1} e {2} fine": "{1} e {2}",
        "} {": "",
        "solo {": "solo {",
        "niente": "niente",
        None: None,
    }
    assert dict(zip(cases, evaluate(spark, extract_json("x"), list(cases)))) == cases


def test_explicit_null_is_detected_for_escaped_keys_but_not_nested_keys(spark):
    assert _parse_annotation(spark, r'{"party\u005frisk": null}')["party_risk"] is None
    assert (
        _parse_annotation(spark, '{"more": {"party_risk": null}}')["party_risk"]
        == ANNOTATION_DEFAULTS["party_risk"]
    )


def test_defaults_fill_missing_keys_but_not_explicit_nulls(spark):
    assert _parse_annotation(spark, "{}") == {"keep": True, **ANNOTATION_DEFAULTS}
    nulls = dict.fromkeys(ANNOTATION_DEFAULTS)
    assert _parse_annotation(spark, json.dumps(nulls)) == {"keep": True, **nulls}


def test_annotation_values_are_not_validated(spark):
    annotation = _parse_annotation(
        spark, '{"is_game_event": "false", "party_risk": "extreme", "character": 7}'
    )
    assert (annotation["keep"], annotation["party_risk"], annotation["character"]) == (
        True,
        "extreme",
        "7",
    )


def test_fallback_truncates_action_to_sixty_code_points(spark):
    (annotation,) = evaluate(spark, build_fallback_annotation("x"), ["🎲" * 70])
    assert annotation == {
        "keep": True,
        **ANNOTATION_DEFAULTS,
        "action": "🎲" * 60,
        "dm_hint": FALLBACK_HINT,
    }


def test_python_and_spark_parsers_agree_on_replies_and_verdicts(spark):
    bodies = [
        call["body"]
        for seed in range(4)
        for call in generate_edge_case_tables(seed)["model_responses"]
        if call["body"]
    ]
    replies = [reply and reply.strip(WHITE_SPACE) for reply in map(reply_of, bodies)]
    parsed = _read(spark, bodies)
    assert parsed["reply"] == replies
    assert [keep is not False for keep in parsed["keep"]] == list(
        map(lets_through, replies)
    )


def test_first_block_text_is_extracted_despite_duplicate_keys(spark):
    replies = {
        '{"content":[{"text":"x","text":"{}"},5]}': "{}",
        '{"content":[ {"text":"{🎲}"},{"text":{"a":1,"a":2}}]}': "{🎲}",
        '{"content":[5,{"text":"{}"}]}': None,
        r'{"content":["{\"text\":\"{}\"}"]}': None,
        r'{"content":"[{\"text\":\"{}\"}]"}': None,
    }
    responses = table(
        spark, "http_status int, body string", [(200, body) for body in replies]
    )
    assert dict(collect_sorted_rows(with_reply(responses), "body", "reply")) == replies


def test_emoji_does_not_affect_duplicate_key_handling_in_other_fields(spark):
    reply = '{"character":["🎲"],"action":{"a":1,"a":2},"party_risk":"high"}'
    parsed = parse_annotation(
        table(spark, "reply string", [(reply,), (reply.replace("🎲", "x"),)]), "reply"
    )
    without_emoji, with_emoji = collect_sorted_rows(
        parsed, "annotation.character", "annotation.action", "annotation.party_risk"
    )
    assert with_emoji == ('["🎲"]', without_emoji[1], "high")
    assert json.loads(without_emoji[1]) == {"a": 2}
