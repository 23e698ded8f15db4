"""Corpus preprocessing: quality filtering, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, which contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tablescribe.llm.bpe import encode_texts
from tablescribe.llm.decontamination import drop_contaminated
from tablescribe.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tablescribe.llm.pii import mask_pii
from tablescribe.llm.plans import BYTE_LEVEL_TOKENIZER, read_corpus
from tablescribe.llm.quality import drop_low_quality, fit_quality_model
from tablescribe.llm.vocabularies import resolve_tokenizer_path
from tablescribe.session import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is treated as empty."""
    return drop_low_quality(
        docs,
        fit_quality_model(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Null IDs and wordless texts are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark data. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and adjust ``n_chars`` by the change in text length. Nulls are preserved."""
    if "n_chars" not in docs.columns:
        return mask_pii(docs)
    text_length = coalesce(length("text"), lit(0))
    masked_df = mask_pii(docs.withColumn("n_chars", col("n_chars") - text_length))
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded_df = encode_texts(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", hide_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
