"""Rule-based licence detection using only built-in Spark functions.

Each text is split into sentences. Sentences with legal keywords are normalised and mapped to the ids of known licence
sentences, and ordered rules then match licences against the sequence of ids. See German, Manabe and Inoue,
"A Sentence-Matching Method for Automatic License Identification of Source Code Files" (2010).
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    exists,
    flatten,
    format_string,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tablescribe.functions.expressions import let, alias_columns
from tablescribe.llm.columns import expand_struct
from tablescribe.llm.license_rules import (
    NORMALISATION_RULES,
    LICENSE_FAMILIES,
    FILLER_SENTENCE_IDS,
    LEGAL_KEYWORDS,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
)

# SPDX values for a text with no licence statement and for one with an unrecognised statement.
NO_LICENSE = "NONE"
UNKNOWN_LICENSE = "NOASSERTION"
UNKNOWN_SENTENCE = "Unknown"

# Licence texts are hard-wrapped, so a single line break does not end a sentence.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[\t\r ]*+\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in each full text and add the results as columns, without a shuffle.

    ``licenses`` lists the distinct SPDX ids in order of appearance; "all rights reserved" is included only if no other
    licence is found. ``license`` is the most restrictive of them (the first on a tie) and ``license_family`` is its
    family. ``license_sentences`` is the sequence of sentence ids. If no licence is found, ``license`` is
    ``NOASSERTION`` (family ``unknown``) when a sentence mentions licensing, and ``NONE`` (family ``none``) otherwise,
    including for null or empty texts.
    """
    lowercase_text = lower(coalesce(col("text").cast("string"), lit("")))
    return expand_struct(
        docs, let(let(lowercase_text, _extract_sentence_ids), _summarize_licenses)
    )


def _has_legal_keyword(text: Column) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _extract_sentence_ids(text: Column) -> Column:
    legal_sentences = F.filter(split(text, _SENTENCE_END_PATTERN), _has_legal_keyword)
    ids_per_sentence = transform(
        legal_sentences,
        lambda sentence: let(_normalise_sentence(sentence), _match_sentence_patterns),
    )
    return when(_has_legal_keyword(text), flatten(ids_per_sentence)).otherwise(array())


def _normalise_sentence(sentence: Column) -> Column:
    return reduce(
        lambda text, rule: regexp_replace(text, *rule),
        NORMALISATION_RULES,
        format_string(" %s ", sentence),
    )


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the ids of all matching patterns in order of appearance. Lists and headers often match several."""
    positions = array(
        *(
            regexp_instr(sentence, lit(f" (?:{pattern}) "))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    matches = zip_with(
        positions,
        lit(list(SENTENCE_PATTERNS)),
        lambda position, sentence_id: struct(
            position.alias("at"), sentence_id.alias("id")
        ),
    )
    matched_ids = sort_array(F.filter(matches, lambda match: match["at"] > 0))["id"]
    mentions_license = sentence.rlike(" (?:licensed under|license|redistribut[a-z]*) ")
    fallback_ids = lit([UNKNOWN_SENTENCE])
    return let(
        matched_ids,
        lambda ids: when((size(ids) == 0) & mentions_license, fallback_ids).otherwise(
            ids
        ),
    )


def _apply_rules(ids: Column) -> Column:
    """Apply the rules in order and return the distinct licence ids. Each rule consumes the sentences it matches."""
    tokens = transform(
        ids,
        lambda sentence_id: when(
            ~sentence_id.isin(*FILLER_SENTENCE_IDS), format_string("<%s>", sentence_id)
        ),
    )
    sequence = array_join(tokens, "")
    search_strings = lit(
        [
            "".join(f"<{sentence_id}>" for sentence_id in rule.sentences.split())
            for rule in RULES
        ]
    )
    replacements = lit([f"[{rule.license}]" for rule in RULES])
    rule_indices = F.sequence(lit(0), lit(len(RULES) - 1))
    rewritten = aggregate(
        rule_indices,
        sequence,
        lambda acc, index: replace(acc, search_strings[index], replacements[index]),
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"), 1))


def _summarize_licenses(ids: Column) -> Column:
    families = {
        rule.license: rule.family for rule in (*RULES, ALL_RIGHTS_RESERVED_RULE)
    }
    families |= {UNKNOWN_LICENSE: "unknown", NO_LICENSE: "none"}
    family_map = map_from_arrays(lit(list(families)), lit(list(families.values())))

    def apply_rights_reserved_fallback(licenses: Column) -> Column:
        is_rights_reserved = (size(licenses) == 0) & array_contains(
            ids, ALL_RIGHTS_RESERVED_RULE.sentences
        )
        return when(
            is_rights_reserved, lit([ALL_RIGHTS_RESERVED_RULE.license])
        ).otherwise(licenses)

    def build_summary(licenses: Column) -> Column:
        def build_sort_key(license_id: Column, position: Column) -> Column:
            return struct(
                array_position(lit(list(LICENSE_FAMILIES)), family_map[license_id]),
                position,
                license_id.alias("id"),
            )

        fallback_license = when(
            exists(ids, lambda sentence_id: ~sentence_id.isin(*FILLER_SENTENCE_IDS)),
            UNKNOWN_LICENSE,
        ).otherwise(NO_LICENSE)
        strictest = coalesce(
            array_min(transform(licenses, build_sort_key))["id"], fallback_license
        )
        fields = {
            "license": strictest,
            "license_family": family_map[strictest],
            "licenses": licenses,
        }
        return struct(*alias_columns(fields | {"license_sentences": ids}))

    return let(
        when(
            size(ids) > 0, let(_apply_rules(ids), apply_rights_reserved_fallback)
        ).otherwise(array()),
        build_summary,
    )
