"""Unicode-aware text functions. No Unicode normalization is applied, so comparisons are accent-sensitive."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

# Every code point with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_WORD_CHAR_CLASS = r"\p{L}\p{Nd}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Strip and lowercase text so that names and phrases can be compared."""
    return lower(strip(text))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters and digits), preserving order."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(f"[{_WORD_CHAR_CLASS}]+"), 0
    )


def word_count(lowercase_text: Column) -> Column:
    """Count the :func:`words` in already lowercased text."""
    return regexp_count(lowercase_text, lit(f"[{_WORD_CHAR_CLASS}]+"))


def count_occurrences(lowercase_text: Column, word: str) -> Column:
    """Count the :func:`words` equal to ``word`` in lowercased text. A substring check skips the regex for most rows."""
    word_pattern = f"(?:^|[^{_WORD_CHAR_CLASS}]){word}(?![{_WORD_CHAR_CLASS}])"
    return when(
        lowercase_text.contains(word), regexp_count(lowercase_text, lit(word_pattern))
    ).otherwise(0)


def words_of(text: str) -> list[str]:
    """Return the distinct :func:`words` in a Python string, such as a configuration value."""
    runs = groupby(text.lower(), key=lambda char: char.isalpha() or char.isdecimal())
    return list(dict.fromkeys("".join(run) for is_word, run in runs if is_word))


def whitespace_word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(null_to_empty(text), lit(r"(?U)\S+"))


def extract_numbers(text: Column) -> Column:
    """Extract all maximal runs of ASCII digits as strings."""
    return regexp_extract_all(null_to_empty(text), lit("[0-9]+"), 0)


def extract_first_number(text: Column) -> Column:
    """Extract the first run of ASCII digits, or an empty string if there is none."""
    return regexp_extract(text, "[0-9]+", 0)


def hash_texts(*texts: Column | str) -> Column:
    """Hash several strings into one non-null SHA-256 digest. Null and empty strings hash differently."""
    return unhex(sha2(to_json(array(*texts)), 256))


def encode_json(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, keeping null fields and leaving non-ASCII text unescaped."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
