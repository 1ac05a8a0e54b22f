"""Token counts of documents in flat token files that have no index."""

from __future__ import annotations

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

#: Ends every document; the tokenizer never gives it for text.
END_OF_TEXT = 50256
BLOCK_TOKENS = 1 << 20
FILE_SCHEMA = "file int, block int, tokens binary, ended array<long>"


def write_flat(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Write each partition's documents as one stream of 16-bit ids, cut into blocks of equal size.

    Blocks end anywhere, also inside a document.  ``ended`` lists the ids of the
    documents whose last token is in the block; a scan does not need it.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, block = Encoder(tokenizer_file, plain=True), TaskContext.get().partitionId(), 0
        rest, ended = bytearray(), []

        def row(tokens: bytes, doc_ids: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int32()), pa.array([block], pa.int32()), pa.array([tokens], pa.binary()), pa.array([doc_ids], pa.list_(pa.int64()))],
                names=["file", "block", "tokens", "ended"],
            )

        for batch in batches:
            for piece in slices(batch, "text"):
                for doc_id, ids in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"]), strict=True):
                    rest += ids
                    rest += END_OF_TEXT.to_bytes(2, "little")
                    while len(rest) > 2 * BLOCK_TOKENS:
                        yield row(bytes(rest[: 2 * BLOCK_TOKENS]), ended)
                        del rest[: 2 * BLOCK_TOKENS]
                        block, ended = block + 1, []
                    ended.append(doc_id)
        if rest:
            yield row(bytes(rest), ended)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(blocks, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _scan(separator: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = np.frombuffer(batch["tokens"][row].as_buffer(), dtype="<u2")
                ends = np.flatnonzero(tokens == separator)
                yield pa.RecordBatch.from_arrays(
                    [batch["file"].slice(row, 1), batch["block"].slice(row, 1), pa.array([len(tokens)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "n_tokens", "ends"],
                )

    return scan


def count_tokens(blocks: DataFrame, separator: int = END_OF_TEXT) -> DataFrame:
    """Tokens of every document of flat token files, its separator not counted.

    ``blocks`` has ``file``, ``block`` (its number within the file) and ``tokens``
    (little-endian 16-bit ids).  Returns ``file``, ``document`` (its number within the
    file, from 0) and ``n_tokens``.  Every block is searched on its own; then a
    prefix scan over the blocks of a file gives where each block begins, how many
    documents ended before it and where the last of them did, which completes
    the documents that cross block boundaries.  Tokens after the last separator
    form a last document.
    """
    found = blocks.select("file", "block", "tokens").mapInArrow(_scan(separator), "file int, block int, n_tokens long, ends array<long>")
    ordered = Window.partitionBy("file").orderBy("block")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("offset", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    last = F.col("offset") + F.try_element_at("ends", F.lit(-1))
    found = found.withColumn("last", F.when(F.size("ends") > 0, last))
    found = found.select(
        "file",
        "offset",
        "ends",
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.when(F.lead("block").over(ordered).isNull(), F.col("offset") + F.col("n_tokens")).alias("file_end"),
    )
    ends = F.transform("ends", lambda end: end + F.col("offset"))
    open_end = F.when(F.col("file_end") > F.coalesce(F.try_element_at(ends, F.lit(-1)), "previous") + 1, F.array("file_end")).otherwise(F.array().cast("array<long>"))
    found = found.select("file", "documents", F.concat(F.array("previous"), ends, open_end).alias("cuts"))
    sizes = F.zip_with(F.slice("cuts", F.lit(1), F.size("cuts") - 1), F.slice("cuts", F.lit(2), F.size("cuts") - 1), lambda a, b: b - a - 1)
    return found.select("file", "documents", F.posexplode(sizes).alias("at", "n_tokens")).select("file", (F.col("documents") + F.col("at")).alias("document"), "n_tokens")


def document_token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, from flat token files written for the purpose.

    Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "token_files")
    write_flat(docs, path, tokenizer_file)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    named = files.select("file", "ended", F.coalesce(F.sum(F.size("ended")).over(earlier), F.lit(0)).alias("documents"))
    named = named.select("file", "documents", F.posexplode("ended").alias("at", "doc_id")).select("file", (F.col("documents") + F.col("at")).alias("document"), "doc_id")
    return named.join(count_tokens(files), ["file", "document"]).select("doc_id", "n_tokens")
