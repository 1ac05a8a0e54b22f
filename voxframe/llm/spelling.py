"""Spelling variants: words one edit apart, found by products of letter counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .text_sql import ascii_lower

#: Runs of at least seven letters.
LONG_RUN, MIN_LENGTH = r"[A-Za-z\x{C0}-\x{FF}]{7,}", 7
#: One in so many pairs of a document and a word loses a letter.
SLIP_EVERY = 31
#: Words of a cell on average, and words and letters of one block of a large cell at most (about).
CELL_WORDS, BLOCK_WORDS, BLOCK_LETTERS = 700, 2_000, 2_000_000
#: Pairs whose letters are compared at once.
VERIFY_AT_ONCE = 100_000


def document_words(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """``(word, n)``: the words of all documents and how often they occur, slips included.

    A word whose CRC-32 with its document's id is a multiple of 31 loses one
    letter there, so every collection holds slips of known origin.  Documents
    without an id keep all letters; a null text has no words.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc"), F.explode(F.regexp_extract_all("text", F.lit(LONG_RUN), F.lit(0))).alias("run"))
    runs = runs.select("doc", ascii_lower(F.col("run")).alias("run")).withColumn("hash", F.crc32(F.concat("doc", F.lit(":"), "run")))
    lost = (F.col("hash") % F.length("run")).cast("int")
    slip = F.concat(F.col("run").substr(F.lit(1), lost), F.col("run").substr(lost + 2, F.length("run")))
    words = runs.select(F.when(F.col("hash") % SLIP_EVERY == 0, slip).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _half(word: Column, span: Column, by_start: Column) -> Column:
    half = F.floor(span / 2).cast("int")
    return F.when(by_start, word.substr(F.lit(1), half)).otherwise(word.substr(F.length(word) - half + 1, half))


def _pairs_of_blocks(words: DataFrame) -> DataFrame:
    """Each word once for every pair of blocks in which it is compared.

    The words of ``span`` letters are compared with each other and with those of
    one letter more.  Two words one edit apart share their first or their last
    ``span // 2`` letters, so a cell holds the words of such a length that begin (or
    end) alike.  Large cells are cut into blocks, and every pair of blocks meets.
    """
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("span"))
    rows = rows.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_start"))
    sizes = rows.groupBy("span").agg(F.ceil(F.count("*") / (2 * CELL_WORDS)).alias("n_cells"))
    # Few rows: a word for each of k lengths takes k * k / 2 letters, so even 100 TB of text have under 15 million lengths.
    rows = rows.join(F.broadcast(sizes), "span").withColumn("cell", F.pmod(F.xxhash64(_half(F.col("word"), F.col("span"), F.col("by_start"))), "n_cells"))
    cell = ["span", "by_start", "cell"]
    blocks = rows.groupBy(cell).agg(F.ceil(F.greatest(F.count("*") / BLOCK_WORDS, F.count("*") * F.col("span") / BLOCK_LETTERS)).cast("int").alias("n_blocks"))
    rows = rows.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), "n_blocks").cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    return rows.select("word", "n", *cell, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (letters, padded with 0) differ by one edit; ``longer`` marks one letter more in ``b``."""
    width = a.shape[1] - 1
    ahead = a[:, :width] == b[:, :width]
    behind = np.where(longer[:, None], a[:, :width] == b[:, 1:], ahead)[:, ::-1]
    same_start = np.where(ahead.all(axis=1), width, ahead.argmin(axis=1))
    same_end = np.where(behind.all(axis=1), width, behind.argmin(axis=1))
    return np.where(longer, same_start + same_end >= width, same_start + same_end == width - 1)


def _near_words(key: tuple, members: pa.Table) -> pa.Table:
    """For each word of two blocks, how many near words it has there and the most frequent of them."""
    span, by_start, _, low, high = (part.as_py() for part in key)
    members = members.sort_by("word").combine_chunks()
    text, n, block = members["word"].to_pylist(), members["n"].to_numpy(), members["block"].to_numpy()
    letters = np.array(text, dtype=f"<U{span + 1}").view(np.uint32).reshape(len(text), span + 1)
    longer = letters[:, span] != 0
    # Letters share 32 columns, which can only bring words closer.  Single precision is exact up to 2 ** 24.
    row, place = np.nonzero(letters)
    exact = np.float32 if span < 4096 else np.float64
    counts = np.bincount(row * 32 + letters[row, place] % 32, minlength=len(text) * 32).reshape(-1, 32).astype(exact)
    squares = (counts * counts).sum(axis=1)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    distance = squares[left][:, None] + squares[right][None, :] - 2 * (counts[left] @ counts[right].T)
    close = distance <= 2
    close &= ~(longer[left][:, None] & longer[right][None, :])  # those meet where the span is one more
    a, b = np.nonzero(close)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    a, b = np.where(longer[a], b, a), np.where(longer[a], a, b)
    half, near = span // 2, [np.empty((2, 0), dtype=int)]
    for start in range(0, len(a), VERIFY_AT_ONCE):
        i, j = a[start:start + VERIFY_AT_ONCE], b[start:start + VERIFY_AT_ONCE]
        alike = (letters[i, :half] == letters[j, :half]).all(axis=1)
        found = _one_edit(letters[i], letters[j], longer[j]) & (alike == by_start)  # each pair counts in one cell
        near.append(np.stack([i[found], j[found]]))
    near = np.concatenate(near, axis=1)
    mine, other = np.concatenate([near, near[::-1]], axis=1)
    order = np.lexsort((other, -n[other], mine))  # by frequency, then in the order of the sorted words
    mine, other = mine[order], other[order]
    word, first, n_near = np.unique(mine, return_index=True, return_counts=True)
    names, form = members["word"], other[first]
    return pa.table({"word": names.take(word), "n_near": n_near, "form": names.take(form), "form_n": n[form]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` of every word with near words: their number and the most frequent one."""
    pairs = _pairs_of_blocks(words).groupBy("span", "by_start", "cell", "low", "high")
    found = pairs.applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return best.select("word", "n_near", "best.form", (-F.col("best.minus_n")).alias("form_n"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Point every word to the spelling that it is probably a slip of.

    ``words`` has one row per ``word`` with its frequency ``n``.  Two words are near
    if one inserted, deleted or replaced code point turns one into the other.  The
    ``form`` of a word is its most frequent near word (the first in code-point order
    of several), if that is at least ``times`` as frequent; ``root`` is where the
    forms lead in the end, or the word itself.  ``n_near`` counts all near words.
    An empty table gives no rows, and columns other than these are left out.
    """
    spark = words.sparkSession
    words = words.select("word", "n")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"))
    found = materialize(found, spark, "spelling")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    most, reach = found.agg(F.max("n")).first()[0] or 1, 1
    while times ** reach <= most:  # each form is so many times as frequent, and each pass doubles the steps taken
        later = steps.select(F.col("word").alias("root"), F.col("root").alias("end"))
        steps = steps.join(later, "root", "left").select("word", F.coalesce("end", "root").alias("root"))
        reach *= 2
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(docs: DataFrame) -> DataFrame:
    """:func:`spelling_variants` of the words of all documents."""
    return spelling_variants(materialize(document_words(docs), docs.sparkSession, "spelling"))
