"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written before the next stage reads it.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.llm import digest_index, jaccard, language, mixing, pieces
from crashcast.llm.staging import Staging, other_columns
from crashcast.sources.tables import read_table


def keep_written_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language, that is without a letter, and labels the rest by prediction."""
    found = language.identify_languages(docs).where(f"lang_pred <> '{language.UNKNOWN}'")
    return found.withColumn("lang", found["lang_pred"]).select(*other_columns(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return digest_index.deduplicate(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles."""
    return jaccard.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources and puts all into training order."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(*other_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into piece ids, with the next best segmentations for sampling."""
    return pieces.encode_pieces(docs, pieces.read_model()).drop("text")


STAGES = [
    ("language", keep_written_language),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar),
    ("mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    stage = Staging(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, step) in enumerate(STAGES):
        docs = stage.put(f"{i}-{name.replace(' ', '-')}", step(spark, docs, sf_dir))
    return docs
