"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.llm.chat import format_chats
from flockplan.llm.frames import in_fold, materialize_to_parquet, word_count
from flockplan.llm.language import fit_language_tagger, identify_language
from flockplan.llm.language_model import fit_language_model, score_documents
from flockplan.llm.licenses import scan_licenses
from flockplan.llm.minhash import SimilarityConfig
from flockplan.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    compute_source_sizes,
    source_targets,
)
from flockplan.llm.near_duplicates import near_duplicate_groups
from flockplan.llm.neighbours import build_index, search
from flockplan.llm.pieces import PieceModel, encode_pieces, load_piece_model
from flockplan.llm.quality_classifier import classify_quality, fit_quality_classifier
from flockplan.llm.quality_rules import evaluate_line_quality
from flockplan.llm.top_k import exact_top_k, quantize

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def standard_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load ``PIECE_MODEL_FILE`` from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def standard_targets(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Compute targets for a mix of 150% of the corpus, with round-robin weights 5, 2, 1 and up to 2 epochs per source."""
    return source_targets(
        assign_round_robin_weights(compute_source_sizes(docs, size), (5, 2, 1)),
        share=1.5,
        max_repeats=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their standard targets and report the number of words sampled from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    # Only the sizes are needed, so scan the text column once and materialize the result without it.
    doc_sizes = materialize_to_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
        ),
        "document-sizes",
    )
    targets = materialize_to_parquet(
        standard_targets(doc_sizes, F.col("size")), "source-targets"
    )
    mixed = mix_sources(
        doc_sizes, targets, F.col("size"), identity=("doc_id", "text_hash")
    )
    sampled_sizes = mixed.groupBy("row").agg(F.sum("size").alias("taken"))
    return (
        doc_sizes.join(targets, doc_sizes.source.eqNullSafe(targets.source))
        .join(sampled_sizes, "row", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            doc_sizes.source,
        )
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with its training spans, excluding snapshots of longer conversations."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document line by line and report its statistics, failing line counts and whether it is kept."""
    evaluated = evaluate_line_quality(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    clean_chars = F.coalesce(F.length("clean_text"), F.lit(0)).cast("long")
    return evaluated.withColumn("clean_chars", clean_chars).drop("text", "clean_text")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, standard_piece_model(), verify=True).select(
        "doc_id", "n_tokens", "round_trip", "ids"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or quotes.

    The ``base`` columns and the word positions cover exact phrase matches. ``labels`` also includes template
    matches, and ``score`` is the maximum containment: 1 for a phrase match and 0 if nothing matched.
    """
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "bigint(array_min(mentions.first_word)) AS first_word",
        "bigint(array_max(mentions.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, matches.label)), ',') AS labels",
        "IF(size(mentions) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
        "bigint(size(matches)) AS n_matches",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    predictions = identify_language(
        docs, fit_language_tagger(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model, holding out a seventh of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    score_cols = ("base_score", "score", "network_score")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_cols,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise all vectors and find the exact top 5 by inner product for every vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding")
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier, holding out a third of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 80% on two-word shingles) and flag the one to keep per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )
