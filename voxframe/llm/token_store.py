"""Token ids in directly addressable codes: compact blocks that give any token without decoding the rest."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import run_folder
from .encode import Encoder, default_tokenizer
from .tokens import slices

#: Bits of one continuation bitmap that one entry of its rank directory covers.
RANK_BITS = 512
#: Tokens of a block at most, unless one document alone has more.
BLOCK_TOKENS = 1 << 20
#: Separates documents in the store.
END_ID = 0
BLOCK_SCHEMA = "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Split ids into levels of eight bits.

    Level 0 holds the lowest byte of every id.  A bitmap marks the ids that go
    on; the next level holds the next byte of those alone, and so on.  The rank
    directory counts the marks before every 512th bit, so the place of an id on
    the next level takes one look-up and at most 64 bytes of counting.
    """
    levels, ids = [], np.asarray(ids, dtype=np.uint32)
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        sums = np.add.reduceat(ONES[bitmap].astype(np.uint32), np.arange(0, len(bitmap), RANK_BITS // 8)) if len(bitmap) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(sums)[:-1]]).astype("<u4") if len(sums) else sums
        levels.append(struct.pack("<I", len(ids)) + (ids & np.uint32(0xFF)).astype(np.uint8).tobytes() + bitmap.tobytes() + ranks.tobytes())
        if not more.any():
            return struct.pack("<B", len(levels)) + b"".join(levels)
        ids = ids[more] >> np.uint32(8)


class Codes:
    """Reads what ``pack`` wrote."""

    def __init__(self, packed: bytes):
        self.levels = []
        at = 1
        for _ in range(packed[0]):
            (n,) = struct.unpack_from("<I", packed, at)
            n_bitmap, at = -(-n // 8), at + 4
            chunks = np.frombuffer(packed, np.uint8, n, at)
            bitmap = np.frombuffer(packed, np.uint8, n_bitmap, at + n)
            ranks = np.frombuffer(packed, "<u4", -(-n // RANK_BITS), at + n + n_bitmap)
            self.levels.append((chunks, bitmap, ranks))
            at += n + n_bitmap + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """One id, without decoding any other."""
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * depth)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            below = ONES[bitmap[block * RANK_BITS // 8 : i >> 3]].sum(dtype=np.int64) + ONES[bitmap[i >> 3] & ((1 << (i & 7)) - 1)]
            i = int(ranks[block]) + int(below)
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        values = None
        for chunks, bitmap, _ in reversed(self.levels):
            own = chunks.astype(np.uint32)
            if values is not None:
                own[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= values << np.uint32(8)
            values = own
        return values


def write_store(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Write the ids of all documents, in ascending order of ``doc_id``, as a table of blocks.

    Every document ends with id 0; a null or empty text is that id alone.  A block holds
    whole documents.  The texts are sorted before they are encoded, so each is encoded once.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, plain=False)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        found: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal start, doc_ids, found
            ids, lengths = np.frombuffer(b"".join(found), dtype="<u2"), [len(x) // 2 for x in found]
            row = {"part": part, "start": start, "n_tokens": len(ids), "doc_ids": doc_ids, "lengths": lengths, "codes": pack(ids)}
            start, doc_ids, found = start + len(ids), [], []
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        size = 0
        for batch in batches:
            for piece in slices(batch, "text"):
                for doc_id, ids in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"]), strict=True):
                    if found and size + len(ids) // 2 >= BLOCK_TOKENS:
                        yield block()
                        size = 0
                    doc_ids.append(doc_id)
                    found.append(ids + END_ID.to_bytes(2, "little"))
                    size += len(ids) // 2 + 1
        if found:
            yield block()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())]
)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pydict()
            ids = Codes(block["codes"][0]).all().astype("<u4")
            lengths = np.array(block["lengths"][0], dtype=np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n : end].tobytes()) for n, end in zip(lengths, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["part"] * len(lengths), pa.int32()), pa.array(block["doc_ids"][0], pa.int64()), pa.array(block["start"][0] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["part", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )


def read_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document of a store.

    ``start`` counts the ids of all documents before it.  Only the totals of the
    parts, one row for each writing task, are summed up in order.
    """
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = blocks.mapInArrow(_checksums, "part int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(totals), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a new store in the shared checkpoint folder and describe them as read back from it."""
    spark = docs.sparkSession
    path = run_folder(spark, "token_store")
    write_store(docs, path, tokenizer_file)
    return read_documents(spark.read.parquet(path))
