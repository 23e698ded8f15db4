"""Predefined jobs that read their input Parquet tables from a corpus directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tablescribe.llm.bpe import decode_ids, encode_texts
from tablescribe.llm.decontamination import find_leaks
from tablescribe.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from tablescribe.llm.language import identify_language, learn_profiles
from tablescribe.llm.licenses import scan_licenses
from tablescribe.llm.neighbours import build_index, find_nearest_neighbours
from tablescribe.llm.pii import detect_pii
from tablescribe.llm.pii_recognisers import RECOGNISERS
from tablescribe.llm.quality import fit_quality_model, score_quality
from tablescribe.llm.token_counts import count_tokens, build_token_count_table
from tablescribe.llm.vocabularies import resolve_tokenizer_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each row in ``documents``, holding out a third from training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_in_fold(1, of=3))
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract licence information from each row in ``documents``."""
    return scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each row in ``documents``, holding out a fifth of ``labels`` to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    ensemble = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents``, returning digests of the token ids and decoded text for comparing runs."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [
                hashlib.sha256(ids[a:b]).hexdigest()
                for a, b in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    tokenizer = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all ``embeddings`` for each vector whose id is a multiple of 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row in ``documents`` for ``benchmark`` contamination, reporting leaked items and their coverage."""
    leaks = find_leaks(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    coverage = coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage")
    return leaks.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), coverage, "leaks"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans of each row in ``documents``, with counts and a digest of the base recognisers' spans."""
    base_kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.is_base]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``documents`` by linking pairs with at least 85% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4, percent=85)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each row in ``documents`` and flag those that exceed the context window."""
    docs = read_corpus(spark, data_dir)
    tokenizer = resolve_tokenizer_path(PIECE_TOKENIZER)
    counts = count_tokens(docs, tokenizer, build_token_count_table(docs, tokenizer))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
