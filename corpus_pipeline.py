"""Prepare a document collection for training: filter, de-duplicate, decontaminate and tokenize.

Every stage is a function of (spark, docs, folder).  Its result is written as
Parquet and read again as the input of the next one, so a lost executor costs
no earlier stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.llm import decontaminate, neardup, pieces, sampling, toxicity
from voxframe.runtime import materialize
from voxframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model learned from the labels finds toxic."""
    labels = read_table(spark, folder, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_examples(docs, labels)))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a sample that reads like the documents labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]  # out of the way of the columns that sampling adds
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("others"))
    kept = sampling.resample(packed, good).where("kept")
    return kept.select(*[F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    return pieces.encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, f"pipeline/{name}")
    return docs
