"""Near-duplicate documents by min-max hashing of their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import connected_groups
from ..runtime import batch_bytes, materialize
from .idfilter import id_filter
from .tokens import BLANK_SEPARATED, STEP, Tokens, mix, powers, slices

SHINGLE_WORDS = 5
#: Signature values per band, and how seldom a pair at the least similarity may share no band: once in so many times.
ROWS, MISS_ONCE_IN = 6, 20_000

#: Remaining members of a bucket up to which they are compared pair by pair.
SMALL_BUCKET = 8
#: Texts of a block of a larger bucket, and their characters, at most (about).
BLOCK_TEXTS, BLOCK_CHARS = 1_000, 8_000_000
#: Bytes of text that a Python worker gets at once, and that it cuts into words at once.
BATCH_BYTES, SLICE_BYTES = 4_000_000, 500_000


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order, and where each text's begin.

    Texts are cut into words a few at a time, since that takes many times their size in memory.
    """
    sets: list[np.ndarray] = []
    for batch in pa.table({"text": texts.cast(pa.large_string())}).to_batches():
        for part in slices(batch, "text", SLICE_BYTES):
            runs, first = Tokens(part["text"], BLANK_SEPARATED).runs(SHINGLE_WORDS)
            sets += [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def bands_for(min_similarity: float) -> int:
    """Bands that let pairs of at least this similarity meet, however few shingles they have.

    A permutation gives both texts the same smallest and largest shingle if both of
    these, out of ``n`` in either text, are among the shared ones; with few
    shingles that is less likely than with many.
    """
    percent = round(min_similarity * 100)
    if percent <= 50:
        raise ValueError("min_similarity must be above 0.5")
    shared = [(n, -(-percent * n // 100)) for n in range(2, 1000)]
    same = min([(percent / 100) ** 2, *(k * (k - 1) / (n * (n - 1)) for n, k in shared if k < n)])
    return int(np.ceil(np.log(MISS_ONCE_IN) / -np.log1p(-(same ** (ROWS // 2))))) if same < 1 else 1


def band_keys(shingles: np.ndarray, first: np.ndarray, bands: int) -> np.ndarray:
    """A row of band keys for each set of shingles; no set may be empty.

    Each permutation of the hash space gives two signature values, the
    smallest and the largest shingle under it, so half as many permutations
    are evaluated as in plain minwise hashing.
    """
    factors = mix(np.arange(1, bands * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(first) - 1, bands), dtype=np.uint64)
    for k, factor in enumerate(factors):
        order = shingles * factor
        band = k * 2 // ROWS
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(order, first[:-1]) * STEP + np.uint64(k))
        keys[:, band] = mix(keys[:, band] + np.maximum.reduceat(order, first[:-1]) * STEP)
    return keys


def _signatures(n_bands: int):
    """Size, digests and band keys of each text's shingles."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, first = shingle_sets(part["text"])
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                keys = np.zeros((0, n_bands), np.uint64)
                digests = np.zeros((2, part.num_rows), np.uint64)
                if len(some):
                    keys = band_keys(shingles, np.append(first[some], first[-1]), n_bands)
                    for row, salt in zip(digests, powers(STEP, 3)[1:], strict=True):
                        row[some] = np.add.reduceat(mix(shingles + salt), first[some])
                bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, n_bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.ListArray.from_arrays(bounds, keys.ravel().view(np.int64))],
                    names=["id", "n_shingles", "digest_a", "digest_b", "bands"],
                )

    return sign


def _similar(min_similarity: float):
    """Keep the pairs whose full shingle sets are similar enough."""
    percent = round(min_similarity * 100)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sets = [shingle_sets(part[c]) for c in ("text_a", "text_b")]
                keep = []
                for i in range(part.num_rows):
                    x, y = (shingles[first[i] : first[i + 1]] for shingles, first in sets)
                    both = np.sort(np.concatenate([x, y]))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(shared * 100 >= percent * (len(both) - shared) and shared > 0)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_similarity: float = 0.85) -> DataFrame:
    """Group documents that share most of their five-word shingles, directly or through others.

    Returns one row per document: its id, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id of its group) and ``kept`` (it has that
    id).  Words are separated by ASCII white space and compared without regard
    to the case of A-Z.  A text of fewer than five words is one shingle; null,
    empty and blank texts have none and stand alone, as do rows without an id.

    Documents with the same set of shingles are one from the start.  The others
    meet in the buckets of their signature bands.  First every member of a bucket
    is compared with one hub, the member that shares most buckets with others,
    which in a group of edited copies is the text they were made from.  Buckets
    whose members then belong to one group are done.  In the others all members
    are compared: pair by pair in small buckets, and in large ones as products
    of incidence matrices, block by block, which give one link per member and
    never the pairs.  So no link inside a bucket is lost.  Similarity is computed
    on full shingle sets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(_signatures(bands_for(min_similarity)), "id long, n_shingles long, digest_a long, digest_b long, bands array<long>")
    with batch_bytes(spark, BATCH_BYTES):
        signed = materialize(signed, spark, "neardup")
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy(same).agg(F.min("id").alias("class_id"), F.first("bands").alias("bands"))
    classes = materialize(classes, spark, "neardup")

    placed = classes.select(F.explode("bands").alias("bucket"), F.col("class_id").alias("id"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(placed.join(shared, "bucket"), spark, "neardup")
    ids = members.select("id").distinct()
    candidates = materialize(texts.where(id_filter(ids)("id")).join(ids, "id", "left_semi").dropDuplicates(["id"]), spark, "neardup")

    groups = _link(members, candidates, min_similarity)
    classes = classes.select(*same, "class_id").join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    found = signed.drop("bands").join(classes, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "class_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce(component, "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))
    )


def _link(members: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Groups of linked ids among the members of each bucket, as ``(id, component_id)``."""
    spark = members.sparkSession
    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().join(left, "a").join(right, "b")
        with batch_bytes(spark, BATCH_BYTES):
            return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(min_similarity), "a long, b long"), spark, "neardup")

    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("hub")).select("bucket", F.col("hub.id").alias("hub"))
    members = materialize(members.join(hubs, "bucket"), spark, "neardup")
    links = similar(members.select(F.col("id").alias("a"), F.col("hub").alias("b")))

    groups = materialize(connected_groups(links), spark, "neardup")
    members = members.where("id <> hub").join(groups, "id", "left").select("bucket", "id", F.coalesce("component_id", "id").alias("component_id"))
    kinds = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
    )
    unlike = kinds.where("low < high").groupBy("who", "n").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    members = materialize(members.join(unlike, "bucket"), spark, "neardup")

    small = members.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("id").alias("b"), F.col("component_id").alias("b_component"))
    links = links.union(similar(small.join(other, "bucket").where("component_id < b_component").select(F.col("id").alias("a"), "b")))

    lengths = texts.select("id", F.length("text").alias("chars"))
    large = members.where(F.col("n") > SMALL_BUCKET).select("bucket", "id").join(lengths, "id")
    sizes = large.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("n_blocks"))
    large = large.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    fanned = large.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    fanned = fanned.select("bucket", "id", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    fanned = fanned.join(texts, "id")  # after the joins by bucket, so that the blocks of one bucket are dealt to many tasks
    blocks = fanned.groupBy("bucket", "low", "high").applyInArrow(_block_links(min_similarity), "a long, b long")
    with batch_bytes(spark, BATCH_BYTES):
        blocks = materialize(blocks, spark, "neardup")
    return connected_groups(links.union(blocks))


def _block_links(min_similarity: float):
    """Links that join all similar texts of a block pair, one for each text at most."""
    percent = round(min_similarity * 100)

    def link(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        shingles, first = shingle_sets(block["text"])
        sizes = np.diff(first)
        value, column, holders = np.unique(shingles, return_inverse=True, return_counts=True)
        several = holders > 1  # no other shingle can be shared
        place = np.cumsum(several) - 1
        owner = np.repeat(np.arange(len(ids)), sizes)
        use = several[column]
        owner, column = owner[use], place[column[use]]
        shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
        for at in range(0, int(several.sum()), 4096):  # columns by slices, so that the matrix stays small
            here = (column >= at) & (column < at + 4096)
            holds = np.zeros((len(ids), 4096), dtype=np.float32)
            holds[owner[here], column[here] - at] = 1
            shared += holds @ holds.T
        shared = shared.astype(np.int64)
        linked = (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        group = ids.copy()
        far = np.iinfo(np.int64).max
        while True:  # the smallest id reachable inside the block pair
            nearest = np.minimum(group, np.where(linked, group[None, :], far).min(axis=1))
            if (nearest == group).all():
                break
            group = nearest
        joined = group != ids
        return pa.table({"a": ids[joined], "b": group[joined]})

    return link


def drop_near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, unchanged.

    Most documents are known to stay without a join, so they are not moved.
    """
    repeated = materialize(near_duplicates(docs, min_similarity=min_similarity).where("not kept").select("doc_id"), docs.sparkSession, "neardup")
    may_go = F.coalesce(id_filter(repeated, "doc_id")("doc_id"), F.lit(False))
    return docs.where(~may_go).union(docs.where(may_go).join(repeated, "doc_id", "left_anti").select(docs.columns))
