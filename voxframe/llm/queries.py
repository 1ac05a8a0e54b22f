"""Ready-made corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import (
    decontaminate,
    licenses,
    neardup,
    pages,
    pieces,
    repeats,
    sampling,
    spelling,
    token_files,
    token_store,
    toxicity,
    vectors,
    whitening,
)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label linked by their cosine, and which one of each group stays."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The sample of documents that reads like those labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    found = sampling.resample(read_table(spark, folder, "documents").select("doc_id", "text"), good)
    return found.select("doc_id", "log_weight", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    return toxicity.toxic_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontaminate.contamination_digest(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(read_table(spark, folder, "pages"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    return token_files.document_token_counts(read_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to the text."""
    return pieces.encode_pieces(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from a store of directly addressable token codes."""
    return token_store.stored_documents(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by shared word shingles, and which one of each group stays."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the spelling that it is probably a slip of."""
    return spelling.document_spelling(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and which one of each group stays."""
    return repeats.exact_duplicates(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on its strongest principal components, each with unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
