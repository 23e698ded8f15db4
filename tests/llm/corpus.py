"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SYLLABLES = "ba che di for gan hel is jo ka lum mer no op pra qui ros sta tu ul ven wi zor".split()
STOP_WORDS = "the of and to in is that it for was".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate random words, about 30% of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, word_count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random text in nine-word sentences."""
    tokens = words(seed, word_count, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
