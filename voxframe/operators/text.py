"""Transcript text jobs: watch-list spotting, word statistics and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_row_number
from ..functions.text import fold_text, fold_words, mask_phrases
from ..functions.timecols import utc_day
from .replies import ALT0, RES0, _d, result_replies

def final_word_arrays(replies: DataFrame) -> DataFrame:
    """Per final result reply: folded words, confidences, starts and ends as parallel arrays."""
    res = result_replies(replies).filter(F.coalesce(RES0()["final"], F.lit(False)))
    ts = F.coalesce(ALT0()["timestamps"], F.array())
    wc = ALT0()["word_confidence"]
    return res.select(
        "conversation_id", "seq", "ts",
        fold_words(F.transform(ts, lambda t: t[0])).alias("words"),
        F.transform(ts, lambda t, i: _d(F.get(F.get(wc, i), 1))).alias("conf"),
        F.transform(ts, lambda t: _d(t[1])).alias("starts"),
        F.transform(ts, lambda t: _d(t[2])).alias("ends"),
    )


def watch_phrases(terms: DataFrame, list_name: str = "keyword") -> DataFrame:
    """Watch-list phrases, trimmed, folded and split on white space: ``term_id, phrase, tokens``."""
    t = terms.filter(F.col("list_name") == list_name).select(
        "term_id", "phrase", F.split(F.trim(fold_text(F.col("phrase"))), r"\s+").alias("tokens")
    )
    t = t.withColumn("tokens", F.filter("tokens", lambda x: x != ""))
    return t.filter(F.size("tokens") > 0).withColumn("first", F.get(F.col("tokens"), 0))


def spot_hits(replies: DataFrame, terms: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Runs of consecutive final words equal to a watch phrase, scored by their weakest word.

    Candidate positions come from an equi-join of each word with the phrases
    starting with it; the rest of the phrase is compared in-row against the
    reply's word array.
    """
    arr = final_word_arrays(replies)
    pos = arr.select("*", F.posexplode("words").alias("i", "w"))
    ph = watch_phrases(terms)
    cand = pos.join(ph, pos["w"] == ph["first"], "inner")
    n = F.size("tokens")
    run = F.slice("words", F.col("i") + 1, n)
    confs = F.slice("conf", F.col("i") + 1, n)
    hits = cand.filter(run == F.col("tokens")).withColumn(
        "score", F.when(~F.exists(confs, lambda c: c.isNull()), F.array_min(confs))
    )
    hits = hits.filter(F.col("score").isNotNull() & (F.col("score") >= threshold))
    return hits.select(
        "conversation_id", "seq", "ts", "term_id", F.col("phrase"),
        F.col("i").cast("int").alias("start_word_no"),
        F.get(F.col("starts"), F.col("i")).alias("start_s"),
        F.get(F.col("ends"), F.col("i") + n - 1).alias("end_s"),
        "score",
    )


def spot_keywords(replies: DataFrame, terms: DataFrame, threshold: float = 0.3) -> DataFrame:
    return spot_hits(replies, terms, threshold).select(
        "conversation_id", "seq", "term_id", "start_word_no", "start_s", "end_s", "score"
    )


def keyword_daily_trend(replies: DataFrame, terms: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Daily hits and conversations per watch-list phrase."""
    hits = spot_hits(replies, terms, threshold).withColumn("day", utc_day("ts"))
    return hits.groupBy("term_id", "day").agg(
        F.first("phrase").alias("phrase"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("conversation_id").alias("conversations"),
    ).select("term_id", "phrase", "day", "hits", "conversations")


def final_words(replies: DataFrame) -> DataFrame:
    """Folded words of final results, one row each, with conversation and reply time."""
    arr = final_word_arrays(replies)
    return arr.select("conversation_id", "ts", F.explode("words").alias("word"))


def word_counts(replies: DataFrame) -> DataFrame:
    return final_words(replies).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("conversation_id").alias("conversations")
    )


def word_frequency(replies: DataFrame) -> DataFrame:
    """Every folded final word with its count, conversations and rank (ties by word bytes).

    The rank is numbered per (count, first character) bucket plus the sizes of
    all earlier buckets, so no single task orders the whole vocabulary.
    """
    counts = word_counts(replies)
    ranked = global_row_number(
        counts,
        order=[F.col("occurrences").desc(), F.col("word")],
        buckets=[-F.col("occurrences"), F.substring("word", 1, 1)],
        out="rank",
    )
    return ranked.select("word", "occurrences", "conversations", "rank")


def approx_top_words(replies: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent folded final words (exact counts; top-k kept per partition, then merged)."""
    counts = word_counts(replies)
    return counts.orderBy(F.col("occurrences").desc(), F.col("word")).limit(k).select("word", "occurrences")


def approx_confidence_quantiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of final word confidence per UTC day, with the exact count."""
    res = result_replies(replies).filter(F.coalesce(RES0()["final"], F.lit(False)))
    wc = ALT0()["word_confidence"]
    ts = F.coalesce(ALT0()["timestamps"], F.array())
    conf = res.select("ts", F.explode(F.transform(ts, lambda t, i: _d(F.get(F.get(wc, i), 1)))).alias("c"))
    conf = conf.filter(F.col("c").isNotNull()).withColumn("day", utc_day("ts"))
    q = conf.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("c", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("day", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def _digit_runs(text):
    run3 = r"[0-9](?=[0-9]{2})|(?<=[0-9])[0-9](?=[0-9])|(?<=[0-9]{2})[0-9]"
    return F.regexp_replace(text, run3, "X")


def mask_text(df: DataFrame, phrases: Column | list[str], col: str = "text") -> DataFrame:
    """Digits in runs of three or more become X; listed phrases become stars; adds ``masked_words``.

    ``phrases`` is one list for all rows, or an array column with each row's own.
    """
    if isinstance(phrases, list):
        phrases = F.array(*[F.lit(p) for p in phrases]).cast("array<string>")
    # Phrases first: a masked digit is a letter, which would end a word elsewhere.
    out = df.withColumn("_m", mask_phrases(F.col(col), phrases))
    return out.withColumn(col, _digit_runs(F.col("_m.text"))).withColumn("masked_words", F.col("_m.n").cast("int")).drop("_m")


def _first_tokens(text: Column) -> Column:
    """The letter runs and single other characters of a text, in one case, each once."""
    return F.array_distinct(F.regexp_extract_all(F.upper(F.lower(text)), F.lit(r"\p{L}+|[^\p{L}\s]"), F.lit(0)))


def phrases_by_text(texts: DataFrame, phrases: DataFrame, keys: list[str], col: str = "text") -> DataFrame:
    """Per row of ``texts`` the phrases that may occur in it: ``keys`` and an array ``phrases``.

    A phrase can only match where its first letter run or character stands, so
    an equi-join on that finds every candidate and the list may have any length.
    """
    starts = phrases.select("phrase", F.get(_first_tokens(F.col("phrase")), 0).alias("token"))
    tokens = texts.select(*keys, F.explode(_first_tokens(F.col(col))).alias("token"))
    return tokens.join(starts, "token").groupBy(*keys).agg(F.collect_set("phrase").alias("phrases"))


def mask_transcripts(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Utterances with digit runs and the phrases of the ``profanity`` list masked."""
    from .replies import decode_utterances

    keys = ["conversation_id", "seq"]
    utterances = decode_utterances(replies).select(*keys, "text")
    listed = terms.filter(F.col("list_name") == "profanity").select(F.trim("phrase").alias("phrase")).distinct()
    found = phrases_by_text(utterances, listed, keys)
    return mask_text(utterances.join(found, keys, "left"), F.col("phrases")).select(*keys, "text", "masked_words")
