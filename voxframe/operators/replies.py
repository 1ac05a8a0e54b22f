"""Recognizer reply log to classified replies, utterances, words and alternatives.

A reply holds one of: a ``state``, an ``error``, ``results`` or
``speaker_labels``; only results and labels may share one.  Empty arrays count
as absent.  Everything here is built-in expressions over ``from_json`` and a
variant parse, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.reply_schema import (
    KIND_ERROR,
    KIND_IGNORED,
    KIND_INVALID,
    KIND_RESULT,
    KIND_RESULT_SPEAKERS,
    KIND_SPEAKERS,
    KIND_STATE,
    REPLY_SCHEMA,
    RESULT_KINDS,
)


def _present(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)) > 0


def dedupe_replies(replies: DataFrame) -> DataFrame:
    """One row per ``(conversation_id, seq)``; repeated deliveries are copies.

    The log is hash-partitioned by conversation once, here: the de-duplication
    and every later per-conversation window (pairing, status rows) run on
    that one shuffle instead of shuffling the payloads twice.
    """
    return replies.repartition("conversation_id").dropDuplicates(["conversation_id", "seq"])


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, however often later steps name them.

    A plain column would be computed again in every filter and projection that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def classify(replies: DataFrame) -> DataFrame:
    """Parsed replies with ``kind``, ``reason`` and the parsed struct ``r``.

    Input must be de-duplicated.  Keys are case-sensitive.
    """
    df = _once(replies, r=F.from_json("payload", REPLY_SCHEMA), _sent=F.expr("try_parse_json(payload)"))
    # Word lists as they were sent: a list of the wrong shape is null once parsed.
    sent = F.expr(
        "try_variant_get(_sent, '$.results', "
        "'array<struct<alternatives:array<struct<timestamps:string,word_confidence:string>>>>')"
    )
    has_state = F.col("r.state").isNotNull()
    has_error = F.col("r.error").isNotNull()
    has_results = _present(F.col("r.results"))
    has_labels = _present(F.col("r.speaker_labels"))
    n_present = sum(c.cast("int") for c in (has_state, has_error, has_results, has_labels))
    def unreadable(field: str) -> Column:
        parsed = F.transform("r.results", lambda x: F.transform(x["alternatives"], lambda a: a[field].isNull()))
        given = F.transform(sent, lambda x: F.transform(x["alternatives"], lambda a: a[field].isNotNull()))
        both = F.zip_with(F.flatten(parsed), F.flatten(given), lambda lost, there: lost & there)
        return F.coalesce(F.exists(both, lambda x: x), F.lit(False))

    bad_field = unreadable("timestamps") | unreadable("word_confidence") | F.exists(
        F.col("r.results"),
        lambda x: x["final"].isNull()
        | ~_present(x["alternatives"])
        | F.exists(
            x["alternatives"],
            lambda a: a["transcript"].isNull()
            | F.exists(F.coalesce(a["timestamps"], F.array()), lambda t: F.coalesce(F.size(t) != 3, F.lit(True)))
            | F.exists(F.coalesce(a["word_confidence"], F.array()), lambda t: F.coalesce(F.size(t) != 2, F.lit(True))),
        ),
    )
    shape = F.expr("schema_of_variant(_sent)")
    malformed = shape.isNull() | ~shape.startswith("OBJECT")
    kind = (
        F.when(F.col("payload").isNull(), KIND_IGNORED)
        .when(malformed, KIND_INVALID)
        .when(n_present == 0, KIND_IGNORED)
        .when(has_state & (n_present == 1), F.when(F.col("r.state") == "listening", KIND_STATE).otherwise(KIND_INVALID))
        .when(has_error & (n_present == 1), KIND_ERROR)
        .when(has_results & ~has_state & ~has_error,
              F.when(bad_field, KIND_INVALID).when(has_labels, KIND_RESULT_SPEAKERS).otherwise(KIND_RESULT))
        .when(has_labels & (n_present == 1), KIND_SPEAKERS)
        .otherwise(KIND_INVALID)
    )
    reason = (
        F.when(F.col("payload").isNull(), None)
        .when(malformed, "malformed")
        .when(n_present == 0, None)
        .when(has_state & (n_present == 1), F.when(F.col("r.state") != "listening", "unknown_state"))
        .when(has_error & (n_present == 1), None)
        .when(has_results & ~has_state & ~has_error, F.when(bad_field, "bad_field"))
        .when(has_labels & (n_present == 1), None)
        .otherwise("mixed")
    )
    return _once(df, kind=kind, reason=reason).drop("_sent")


def classified_replies(replies: DataFrame) -> DataFrame:
    """De-duplicate and classify a raw reply log."""
    return classify(dedupe_replies(replies))


def classify_responses(replies: DataFrame) -> DataFrame:
    """Label of every reply: state, error, result, result_speakers, speakers, ignored or invalid."""
    return classified_replies(replies).select("conversation_id", "seq", "ts", "kind", "reason")


# ---- columns of result replies -------------------------------------------------

def RES0() -> Column:
    """First result of a parsed reply."""
    return F.get(F.col("r.results"), 0)


def ALT0() -> Column:
    """Best hypothesis of the first result."""
    return F.get(RES0()["alternatives"], 0)


def _d(c: Column) -> Column:
    return c.cast("double")


def utterance_exprs() -> dict[str, Column]:
    """Number, final flag, confidence, text, start and end of the first result's best hypothesis."""
    ts = ALT0()["timestamps"]
    return {
        "utterance_no": F.coalesce(F.col("r.result_index") + 1, F.lit(0)).cast("int"),
        "is_final": RES0()["final"],
        "confidence": F.coalesce(ALT0()["confidence"], F.lit(-1.0)),
        "text": ALT0()["transcript"],
        "start_s": F.coalesce(_d(F.get(F.get(ts, 0), 1)), F.lit(0.0)),
        "end_s": F.coalesce(_d(F.get(F.try_element_at(ts, F.lit(-1)), 2)), F.lit(0.0)),
    }


def utterance_columns() -> list[Column]:
    """:func:`utterance_exprs` as named columns."""
    return [c.alias(name) for name, c in utterance_exprs().items()]


def result_replies(replies: DataFrame) -> DataFrame:
    return classified_replies(replies).filter(F.col("kind").isin(*RESULT_KINDS))


def decode_utterances(replies: DataFrame) -> DataFrame:
    """One utterance row per result reply, from its first result and best hypothesis."""
    return result_replies(replies).select("conversation_id", "seq", "ts", *utterance_columns())


def word_structs(final: Column) -> Column:
    """Words of the best hypothesis: word, confidence (final rows only), start and end."""
    ts = F.coalesce(ALT0()["timestamps"], F.array())
    wc = ALT0()["word_confidence"]
    return F.transform(
        ts,
        lambda t, i: F.struct(
            t[0].alias("word"),
            F.when(final, _d(F.get(F.get(wc, i), 1))).alias("confidence"),
            _d(t[1]).alias("start_s"),
            _d(t[2]).alias("end_s"),
        ),
    )


def word_rows(results: DataFrame) -> DataFrame:
    """One row per word of the best hypothesis of each result reply."""
    final = F.coalesce(RES0()["final"], F.lit(False))
    return results.select(
        "conversation_id", "seq", "ts", final.alias("is_final"),
        F.posexplode(word_structs(final)).alias("word_no", "w"),
    ).select(
        "conversation_id", "seq", "ts", F.col("word_no").cast("int").alias("word_no"),
        "w.word", "w.start_s", "w.end_s", "w.confidence", "is_final",
    )


def word_table(replies: DataFrame) -> DataFrame:
    """Words with start, end and (final rows only) confidence."""
    return word_rows(result_replies(replies)).select(
        "conversation_id", "seq", "word_no", "word", "start_s", "end_s", "confidence", "is_final"
    )


def _best(x: Column) -> Column:
    return F.get(x["alternatives"], 0)


def complete_transcripts(replies: DataFrame) -> DataFrame:
    """Complete mode: the final results of a reply joined into one utterance."""
    finals = F.filter(F.col("r.results"), lambda x: x["final"])
    words = F.flatten(F.transform(finals, lambda x: F.coalesce(_best(x)["timestamps"], F.array())))
    first_ts = F.when(RES0()["final"], F.get(F.get(ALT0()["timestamps"], 0), 1))
    return result_replies(replies).select(
        "conversation_id",
        "seq",
        F.coalesce(F.col("r.result_index") + 1, F.lit(0)).cast("int").alias("utterance_no"),
        F.array_join(F.transform(finals, lambda x: _best(x)["transcript"]), "").alias("text"),
        F.size(words).cast("int").alias("n_words"),
        F.coalesce(_d(first_ts), F.lit(0.0)).alias("start_s"),
        F.coalesce(_d(F.get(F.try_element_at(words, F.lit(-1)), 2)), F.lit(0.0)).alias("end_s"),
        F.lit(0.0).alias("confidence"),
        F.lit(True).alias("is_final"),
    )


def confusion_network(replies: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Word-alternative slots of final first results, candidates at or above ``threshold``."""
    if not 0.0 <= threshold < 1.0:
        raise ValueError("threshold must be in [0, 1)")
    res = result_replies(replies).filter(RES0()["final"] & RES0()["word_alternatives"].isNotNull())
    slots = res.select(
        "conversation_id", "seq", F.posexplode(RES0()["word_alternatives"]).alias("slot_no", "slot")
    )
    cands = slots.select(
        "conversation_id", "seq", "slot_no",
        F.col("slot.start_time").alias("start_s"), F.col("slot.end_time").alias("end_s"),
        F.posexplode("slot.alternatives").alias("candidate_no", "c"),
    )
    keep = F.lit(True) if threshold <= 0 else (F.col("c.confidence") >= threshold)
    return cands.filter(keep).select(
        "conversation_id", "seq", F.col("slot_no").cast("int"), "start_s", "end_s",
        F.col("candidate_no").cast("int"), F.col("c.word").alias("word"),
        F.col("c.confidence").alias("confidence"),
    )


def keyword_hit_rows(results: DataFrame) -> DataFrame:
    """One row per keyword hit of every final result of each result reply."""
    rs = results.select("conversation_id", "seq", "ts", F.posexplode("r.results").alias("result_no", "res"))
    rs = rs.filter(F.col("res.final") & F.col("res.keywords_result").isNotNull())
    kw = rs.select("conversation_id", "seq", "ts", "result_no",
                   F.explode("res.keywords_result").alias("keyword", "hits"))
    return kw.select(
        "conversation_id", "seq", "ts", F.col("result_no").cast("int"), "keyword",
        F.posexplode("hits").alias("hit_no", "h"),
    ).select(
        "conversation_id", "seq", "ts", "result_no", "keyword", F.col("hit_no").cast("int"),
        F.col("h.start_time").alias("start_s"), F.col("h.end_time").alias("end_s"),
        F.col("h.confidence").alias("confidence"),
    )


def keyword_hits(replies: DataFrame, requested: DataFrame) -> DataFrame:
    """Recognizer keyword hits for the requested keywords (one ``keyword`` column), exact match."""
    hits = keyword_hit_rows(result_replies(replies))
    wanted = requested.select(F.col("keyword")).distinct()
    return hits.join(wanted, "keyword", "left_semi").select(
        "conversation_id", "seq", "result_no", "keyword", "hit_no", "start_s", "end_s", "confidence"
    )


def nbest(replies: DataFrame, k: int = 3) -> DataFrame:
    """Hypotheses 2..k of each result reply's first result, with their rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    alts = F.slice(F.coalesce(RES0()["alternatives"], F.array()), 2, max(k - 1, 0)) if k > 1 else F.array()
    return result_replies(replies).select(
        "conversation_id", "seq", F.posexplode(alts).alias("pos", "a")
    ).select(
        "conversation_id", "seq", (F.col("pos") + 2).cast("int").alias("rank"),
        F.col("a.transcript").alias("transcript"),
    )
