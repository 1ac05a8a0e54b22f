"""Exact duplicates: a store of known texts that is addressed by minimal perfect hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .text_sql import ascii_lower

#: Known texts of a shard on average, and documents that are looked up at once (about).
SHARD_TEXTS, LOOK_UP_ROWS = 50_000, 200_000
#: One row per shard and load.  A slot holds a digest, the document that stays, and the number of copies.
STORE = "shard long, levels array<binary>, digests binary, winners binary, copies binary, n_rows long"
#: Stands for the document that stays where no copy has an id.
NOBODY = np.iinfo(np.int64).min


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: SHA-256 of every whole text with A-Z in lower case; null counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)).alias("digest"))


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests (rows of four words) fall among ``size`` places on a level."""
    hashed = np.full(len(digests), level + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for word in digests.T:
        hashed = (hashed ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(31)
    return (hashed % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of flags that give each of these distinct digests a slot of its own, without gaps.

    A digest that falls on a place alone takes it; the others go on to the next,
    smaller level.  Its slot is the number of taken places before its own.
    """
    levels = []
    while len(digests):
        at = _positions(digests, len(levels), 2 * len(digests))
        alone = np.bincount(at, minlength=2 * len(digests)) == 1
        levels.append(alone)
        digests = digests[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest.  One that the hash was not built for gets any slot, or -1."""
    found, first, left = np.full(len(digests), -1), 0, np.arange(len(digests))
    for number, taken in enumerate(levels):
        at = _positions(digests[left], number, len(taken))
        here = taken[at]
        found[left[here]] = first + np.cumsum(taken)[at[here]] - 1
        first += int(taken.sum())
        left = left[~here]
    return found


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, 4)


def _unpack(part: dict) -> dict:
    """A row of the store as arrays."""
    levels = [np.frombuffer(level, dtype=bool) for level in part["levels"]]
    digests = np.frombuffer(part["digests"], dtype=np.uint64).reshape(-1, 4)
    return {"levels": levels, "digests": digests, "winners": np.frombuffer(part["winners"], dtype=np.int64).copy(), "copies": np.frombuffer(part["copies"], dtype=np.int64).copy()}


def _look_up(part: dict, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which digests a part of the store holds, and their slots; all bytes must agree."""
    slot = slots(part["levels"], digests)
    held = slot >= 0
    held[held] = (part["digests"][slot[held]] == digests[held]).all(axis=1)
    return held, slot[held]


def _learn(key: tuple, known: pa.Table, load: pa.Table) -> pa.Table:
    """Add the texts of a load to a shard: known ones to their slots, the others as a new part."""
    digests, winners, copies = _words(load["digest"]), load["winner"].to_numpy(), load["copies"].to_numpy()
    parts = [_unpack(part) for part in known.to_pylist()]
    for part in parts:
        held, slot = _look_up(part, digests)
        part["winners"][slot] = np.maximum(part["winners"][slot], winners[held])
        part["copies"][slot] += copies[held]
        digests, winners, copies = digests[~held], winners[~held], copies[~held]
    if len(digests):
        levels = perfect_hash(digests)
        order = np.argsort(slots(levels, digests))
        parts.append({"levels": levels, "digests": digests[order], "winners": winners[order], "copies": copies[order]})
    return pa.table({
        "shard": pa.array([key[0].as_py()] * len(parts), pa.int64()),
        "levels": pa.array([[level.tobytes() for level in part["levels"]] for part in parts], pa.list_(pa.binary())),
        **{name: pa.array([part[name].tobytes() for part in parts], pa.binary()) for name in ("digests", "winners", "copies")},
        "n_rows": pa.array([int(part["copies"].sum()) for part in parts], pa.int64()),
    })


def learn_texts(digests: DataFrame, known: DataFrame | None, n_shards: int) -> DataFrame:
    """The store of known texts after a load of :func:`text_digests`; ``known`` is the store before it, if any.

    The number of shards stays the same for the life of a store.  Choose it so that
    a shard holds some 50,000 distinct texts in the end.
    """
    spark = digests.sparkSession
    if known is None:
        known = spark.createDataFrame([], STORE)
    load = digests.groupBy("digest").agg(F.coalesce(F.max(F.col("doc_id").cast("long")), F.lit(NOBODY)).alias("winner"), F.count("*").alias("copies"))
    load = load.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))
    return materialize(known.groupBy("shard").cogroup(load.groupBy("shard")).applyInArrow(_learn, STORE), spark, "texts")


def _judge(rows: pa.Table, known: pa.Table) -> pa.Table:
    """The document that stays and the number of copies for every row of a piece of a shard."""
    digests = _words(rows["digest"])
    keep, size = np.full(len(digests), NOBODY), np.zeros(len(digests), dtype=np.int64)
    for part in known.to_pylist():
        part = _unpack(part)
        held, slot = _look_up(part, digests)
        keep[held], size[held] = part["winners"][slot], part["copies"][slot]
    return pa.table({"doc_id": rows["doc_id"], "keep_id": pa.array(keep, mask=keep == NOBODY), "group_size": size, "digest": rows["digest"]})


def find_repeats(digests: DataFrame, known: DataFrame, n_shards: int) -> DataFrame:
    """Look every document up in a store that has learned it.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id among the
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat an
    id count one by one and stay or go together.  A row without an id counts too,
    but stays only if no equal text has one; its ``keep_id`` is null then.

    A text that very many documents share lies in one shard.  So a shard's
    documents are dealt over as many pieces as their number asks for, each with the
    shard's part of the store.
    """
    pieces = known.groupBy("shard").agg(F.ceil(F.sum("n_rows") / LOOK_UP_ROWS).alias("n_pieces"))
    rows = digests.select(F.col("doc_id").cast("long").alias("doc_id"), "digest", F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard"))
    rows = rows.join(pieces, "shard").select("doc_id", "digest", "shard", F.pmod(F.xxhash64("doc_id"), "n_pieces").alias("piece"))
    all_pieces = pieces.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_pieces") - 1)).alias("piece"))
    store = known.join(all_pieces, "shard")
    judged = rows.groupBy("shard", "piece").cogroup(store.groupBy("shard", "piece")).applyInArrow(_judge, "doc_id long, keep_id long, group_size long, digest binary")
    return judged.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Exact duplicates of a collection, learned in two loads: the older half of the ids, then the newer one.

    Equal are texts that differ at most in the case of A-Z; the newest copy stays.
    See :func:`find_repeats` for the columns.  An empty table gives no rows, and
    other columns of ``docs`` are neither read nor returned.
    """
    digests = materialize(text_digests(docs), docs.sparkSession, "texts")
    n_docs, middle = digests.agg(F.count("*"), F.floor(F.min("doc_id") / 2 + F.max("doc_id") / 2)).first()
    n_shards = n_docs // SHARD_TEXTS + 1
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    known = learn_texts(digests.where(~newer), None, n_shards)
    known = learn_texts(digests.where(newer), known, n_shards)
    return find_repeats(digests, known, n_shards)
