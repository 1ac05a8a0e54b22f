"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import materialize
from .idfilter import id_filter
from .tokens import WORDS_AND_MARKS, Tokens, mix, slices

#: Hashed one- and two-token features; the last bucket counts tokens that repeat the one before.
BUCKETS = 10_000
REPEAT = BUCKETS - 1
#: Target documents that the target model is fitted on at most (about).
MAX_TARGETS = 100_000
#: Features of the corpus at large that the target model starts from, so that few target texts say little.
PRIOR = 100_000
#: Features from which on a text's length no longer adds to its weight in the draw, so that the floor is one per feature.
SPAN = 100
#: Bits of a score that one pass of the top-k search settles.
DIGIT_BITS = 16


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature bucket of every token and token pair, and the number of its text."""
    tokens = Tokens(texts, WORDS_AND_MARKS, lower=False)
    single = tokens.hashes
    owner = np.repeat(np.arange(len(texts)), np.diff(tokens.first))
    inside = owner[1:] == owner[:-1]
    pair = (mix(single[:-1] * np.uint64(3) + single[1:]) % np.uint64(REPEAT)).astype(np.int64)
    pair = np.where(single[1:] == single[:-1], REPEAT, pair)[inside]
    return np.concatenate([(single % np.uint64(REPEAT)).astype(np.int64), pair]), np.concatenate([owner, owner[1:][inside]])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of one partition, each text by its weight."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            bucket, owner = features(part["text"])
            np.add.at(counts, bucket, part["weight"].to_numpy()[owner])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def count_features(texts: DataFrame) -> np.ndarray:
    """How often each feature occurs in a table of ``text`` and ``weight``."""
    counts = np.zeros(BUCKETS)
    for row in texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def fit_counts(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of the target texts and of all texts, where each distinct text counts once.

    ``target_ids`` (one column of ids) names the documents of the target, of which
    about ``MAX_TARGETS`` are learned from, chosen by their hashed ids.  All texts are
    counted where they lie; then one text of each group of copies is counted again
    and its surplus taken off, so only those texts are moved.  Copies without any
    id count one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keys = materialize(texts.select("id", F.xxhash64("text").alias("key")), spark, "resample")
    targets = target_ids.toDF("id").distinct()
    share = min(MAX_TARGETS / max(targets.count(), 1), 1)
    targets = targets.where(F.shiftrightunsigned(F.xxhash64(F.col("id").cast("string"), F.lit(5)), 11) <= share * 2**53)

    def count(some: DataFrame, some_keys: DataFrame) -> np.ndarray:
        copied = some_keys.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies")).where("copies > 1 and id is not null")
        copied = materialize(copied, spark, "resample")
        one_of_each = some.withColumn("key", F.xxhash64("text")).where(id_filter(copied)("id")).join(copied, ["id", "key"]).dropDuplicates(["id", "key"])
        every = count_features(some.select("text", F.lit(1).cast("long").alias("weight")))
        return every - count_features(one_of_each.select("text", (F.col("copies") - 1).alias("weight")))

    return count(texts.join(F.broadcast(targets), "id"), keys.join(F.broadcast(targets), "id")), count(texts, keys)


def importance(docs: DataFrame, counts: tuple[np.ndarray, np.ndarray] | None, text_column: str = "text") -> DataFrame:
    """The counted documents with ``log_weight``: how much likelier each whole text is under the target model.

    It is 0 without tokens or counts.  A text's own features are taken out of the
    counts of all texts first, or a long text would be likely there for holding
    itself.  ``_draw_weight`` is the same for a text cut to ``SPAN`` features of its kind.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                total, size = np.zeros(part.num_rows), np.ones(part.num_rows)
                if counts:
                    target, everything = counts
                    bucket, owner = features(part[text_column])
                    pair, own = np.unique(owner * BUCKETS + bucket, return_counts=True)
                    owner, bucket = pair // BUCKETS, pair % BUCKETS
                    size = np.bincount(owner, weights=own, minlength=part.num_rows)
                    share = np.maximum(everything[bucket] - own, 0) + 1
                    share /= np.maximum(everything.sum() - size, 0)[owner] + BUCKETS
                    ratio = np.log((target[bucket] + PRIOR * share) / (target.sum() + PRIOR)) - np.log(share)
                    total = np.bincount(owner, weights=own * ratio, minlength=part.num_rows)
                yield part.append_column("log_weight", pa.array(total, pa.float64())).append_column("_draw_weight", pa.array(total * SPAN / np.maximum(size, SPAN)))

    added = [T.StructField(name, T.DoubleType()) for name in ("log_weight", "_draw_weight")]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))


def top_k_threshold(scores: DataFrame, column: str, k: int) -> int | None:
    """The ``k``-th largest value of a long column, or None if there are fewer rows.

    Settles the value 16 bits at a time from counts of at most 65,536 groups,
    so no sort and no task ever holds all rows.
    """
    known, left = 0, k
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        above = F.lit(True) if shift + DIGIT_BITS == 64 else F.shiftright(column, shift + DIGIT_BITS) == known
        digit = F.shiftright(column, shift)
        for row in scores.where(above).groupBy(digit.alias("digit")).count().orderBy(F.desc("digit")).collect():
            if left <= row["count"]:
                known = row.digit
                break
            left -= row["count"]
        else:
            return None
    return known


def _sample_score(id_column: str, seed: int) -> Column:
    """Draw weight plus Gumbel noise that depends on the id alone, as an integer of equal order."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return ((F.col("_draw_weight") - F.log(-F.log(uniform))) * float(1 << 32)).cast("long")


def draw(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", floor: float = -8.0, seed: int = 17) -> tuple[tuple[np.ndarray, np.ndarray] | None, int | None]:
    """Fit both models and find the score from which documents are in the sample (None: no document is)."""
    counts = None if target_ids.isEmpty() else fit_counts(docs, target_ids, id_column, text_column)
    scored = importance(docs.select(id_column, text_column), counts, text_column).select("_draw_weight", _sample_score(id_column, seed).alias("rank"))
    scored = materialize(scored, docs.sparkSession, "resample")
    k = scored.where(F.col("_draw_weight") >= floor).count()
    return counts, top_k_threshold(scored, "rank", k) if k else None


def resample(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", floor: float = -8.0, seed: int = 17) -> DataFrame:
    """Mark the documents of a sample that reads like the target texts, drawn without replacement.

    Each document's log weight is the log ratio of two hashed n-gram models of
    its whole text, one of the target texts and one of the rest of the corpus,
    where copies count once.  For the draw, the weight of a text of over 100
    features is scaled to 100, so that long texts are not judged by their length.  Adding
    Gumbel noise and keeping the ``k`` largest sums draws ``k`` documents with
    chances in proportion to their weights.  ``k`` is the number of documents
    whose scaled weight is at least ``floor``, so the sample follows the share of
    fitting text in the corpus instead of a fixed size.

    Returns the documents with ``log_weight`` and ``kept``, in place of columns of
    these names.  Null, empty and blank texts have log weight 0.  Equal scores
    (repeated rows) are kept or dropped together.  Without target texts the two
    models say nothing, and all documents are kept.
    """
    docs = docs.drop("log_weight", "_draw_weight", "kept")
    counts, least = draw(docs, target_ids, id_column, text_column, floor, seed)
    kept = F.lit(False) if least is None else _sample_score(id_column, seed) >= least
    return importance(docs, counts, text_column).withColumn("kept", kept).drop("_draw_weight")
