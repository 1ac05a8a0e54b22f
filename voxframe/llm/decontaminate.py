"""Find and remove passages of benchmark tests in training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..runtime import materialize
from .text_sql import words

WINDOW_WORDS = 10
#: Distinct test windows that are broadcast at most (24 bytes each); more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 2_000_000


def windows(hashes: Column, length: int) -> Column:
    """Hash of each run of ``length`` word hashes, in order; none if there are fewer words.

    ``hashes`` must be a column that exists, not an expression, which would be
    computed again for every window.
    """
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(hashes, at, length)))


def test_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_id, window, n_words, passage)``: the word windows of every test item, each once.

    An item of fewer words than a window, but not none, is one window.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    at = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    cut = items.select("item_id", "words", length.alias("n_words"), at.alias("at"))
    passage = F.slice("words", F.col("at"), F.col("n_words"))
    return cut.select("item_id", F.xxhash64(F.transform(passage, lambda word: F.xxhash64(word))).alias("window"), "n_words", F.array_join(passage, " ").alias("passage")).distinct()


def find_windows(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``(doc_id, start, n_words, passage)`` for every place where a test window occurs.

    ``start`` counts words from 1.  The windows of each text are hashed inside
    its row and looked up in the hash table of test windows; a hit counts only if
    its words are equal to the test's.
    """
    known = tests.select("window", "n_words", "passage").distinct()
    if known.count() <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    lengths = [row.n_words for row in tests.select("n_words").distinct().collect()]  # at most WINDOW_WORDS values
    texts = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    texts = texts.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    found = None
    for length in sorted(lengths):
        placed = texts.select("doc_id", "words", F.posexplode(windows(F.col("hashes"), length)).alias("at", "window"))
        hits = placed.join(known.where(F.col("n_words") == length), "window")
        hits = hits.where(F.array_join(F.slice("words", F.col("at") + 1, length), " ") == F.col("passage"))
        hits = hits.select("doc_id", (F.col("at") + 1).alias("start"), "n_words", "passage")
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("start int, n_words int, passage string").fields]))
    return found


def hit_words(places: DataFrame) -> DataFrame:
    """``(doc_id, n_hit)``: words of each document inside any occurrence, overlaps counted once."""
    spans = places.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("n_words")).alias("end"))
    before = F.max("end").over(Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))
    return spans.select("doc_id", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats passages of benchmark items.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a ten-word test window), ``items`` (sorted ids of the test
    items found, as strings) and ``contaminated``.  Null, empty and wordless
    texts have no words and no hits; items without words match nothing; rows
    without an id are reported without hits.
    """
    spark = docs.sparkSession
    tests = materialize(test_windows(benchmark), spark, "decontaminate")
    places = materialize(find_windows(docs, tests), spark, "decontaminate")
    items = places.select("doc_id", "passage").distinct().join(tests.select("item_id", "passage"), "passage")
    items = items.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = hit_words(places).join(items, "doc_id", "left")
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def contamination_digest(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """As contamination, with the number and the SHA-256 of the item list in place of the list."""
    found = contamination(docs, benchmark)
    listed = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), "contaminated")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no test window occurs, unchanged."""
    spark = docs.sparkSession
    tests = materialize(test_windows(benchmark), spark, "decontaminate")
    hit = materialize(find_windows(docs, tests).select("doc_id").distinct(), spark, "decontaminate")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
