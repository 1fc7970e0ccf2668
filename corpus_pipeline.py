"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
Stages never truncate text, and return an empty DataFrame for empty input. Extra columns pass
through unchanged, regardless of name, unless a stage documents that it overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.llm.frames import materialize_to_parquet
from flockplan.llm.language import fit_language_tagger, filter_by_language_score
from flockplan.llm.mixing import mix_sources
from flockplan.llm.near_duplicates import drop_near_duplicates
from flockplan.llm.pieces import encode_pieces
from flockplan.llm.quality_rules import clean_and_filter_documents
from flockplan.llm.queries import (
    read_corpus_table,
    standard_piece_model,
    standard_targets,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where one language covers at least half of the words, and set ``lang`` to that language.

    The tagger is trained on documents that already have a ``lang``. Null texts and texts without letters are dropped.
    Duplicate rows are kept or dropped together, and ties between languages are broken by sort order.
    """
    return filter_by_language_score(docs, fit_language_tagger(docs))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much text in cleaning.

    Overwrites ``text`` and ``n_chars`` with the cleaned text and its length. Null and empty texts are dropped.
    Duplicate rows are kept or dropped together.
    """
    return clean_and_filter_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Duplicate rows collapse to one, and a null id is kept only if its cluster has no other id. Null and empty texts
    never match another text, so they are kept once per id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its standard target, in shuffled order. A document sampled twice appears twice.

    A null source is treated as its own source, and null or empty texts are never sampled. Duplicate rows are sampled
    together, and each counts towards the target.
    """
    return mix_sources(docs, standard_targets(docs), position_columns=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with SentencePiece, replacing ``text`` with ``ids``, ``n_tokens`` and a ``round_trip`` check.

    Existing columns with these names are overwritten. All rows are kept, including duplicates. A null text yields
    null ids, and an empty text yields an empty array.
    """
    return encode_pieces(docs, standard_piece_model(), verify=True).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", clean_lines),
    ("near_dedup", deduplicate),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialised as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
    executor recomputes at most part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
