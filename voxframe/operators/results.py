"""Reply flow: speaker pairing, status rows and the results table.

Per conversation, the non-ignored replies in ``seq`` order drive everything:

* a final result without its own speaker labels is *held*; the next
  non-ignored reply releases it (labels pair with it, any result or a closing
  ``listening`` releases it without speakers, an error lands on it);
* the first ``listening`` state is a handshake, every later one a completion;
* an error reply is an error row unless it landed on a held utterance.

All of it is one window pass (``lead``, ``lag`` and a running count) over the
replies of a conversation; the labels that pair with a held utterance travel
inside the ``lead`` struct, so no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.reply_schema import (
    KIND_ERROR,
    KIND_IGNORED,
    KIND_INVALID,
    KIND_RESULT,
    KIND_RESULT_SPEAKERS,
    KIND_SPEAKERS,
    KIND_STATE,
    RESULT_KINDS,
)
from .replies import ALT0, RES0, _d, classified_replies, utterance_exprs

def _conv_window() -> Window:
    return Window.partitionBy("conversation_id").orderBy("seq")


def reply_flow(classified: DataFrame) -> DataFrame:
    """Non-ignored replies with pairing outcome, paired labels and status flags."""
    conv_w = _conv_window()
    df = classified.filter(F.col("kind") != KIND_IGNORED)
    is_result = F.col("kind").isin(*RESULT_KINDS)
    final_result = is_result & F.coalesce(RES0()["final"], F.lit(False))
    df = df.withColumn("is_final_result", final_result)
    nxt = F.lead(
        F.struct(
            F.col("kind").alias("kind"),
            F.col("seq").alias("seq"),
            F.col("r.error").alias("error"),
            F.col("r.speaker_labels").alias("labels"),
        )
    ).over(conv_w)
    prev = F.lag(F.struct(F.col("kind").alias("kind"), F.col("is_final_result").alias("fin"))).over(conv_w)
    n_states = F.sum(F.when(F.col("kind") == KIND_STATE, 1).otherwise(0)).over(
        conv_w.rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn("_next", nxt).withColumn("_prev", prev).withColumn("_n_states", n_states)
    own = F.col("kind") == KIND_RESULT_SPEAKERS
    nk = F.col("_next.kind")
    outcome = F.when(
        F.col("is_final_result"),
        F.when(own, "own")
        .when(nk.isNull(), "end")
        .when(nk == KIND_SPEAKERS, "labels")
        .when(nk.isin(*RESULT_KINDS), "result")
        .when(nk == KIND_STATE, "completion")
        .when(nk == KIND_ERROR, "error")
        .otherwise("invalid"),
    )
    df = df.withColumn("outcome", outcome)
    df = df.withColumn(
        "label_seq",
        F.when(F.col("outcome") == "own", F.col("seq")).when(F.col("outcome") == "labels", F.col("_next.seq")),
    ).withColumn(
        "paired_labels",
        F.when(F.col("outcome") == "own", F.col("r.speaker_labels")).when(
            F.col("outcome") == "labels", F.col("_next.labels")
        ),
    ).withColumn(
        "held_error", F.when(F.col("outcome") == "error", F.col("_next.error"))
    )
    landed = (F.col("_prev.kind") == KIND_RESULT) & F.coalesce(F.col("_prev.fin"), F.lit(False))
    df = df.withColumn("error_row", (F.col("kind") == KIND_ERROR) & ~F.coalesce(landed, F.lit(False)))
    df = df.withColumn("completion_row", (F.col("kind") == KIND_STATE) & (F.col("_n_states") > 1))
    return df.drop("_next", "_prev", "_n_states")


def pair_speaker_messages(replies: DataFrame) -> DataFrame:
    """What released each final utterance, and where its speaker labels came from."""
    flow = reply_flow(classified_replies(replies))
    return flow.filter("is_final_result").select(
        "conversation_id", "seq", "outcome", "label_seq", F.col("held_error").alias("error")
    )


# ---- words with speakers ---------------------------------------------------------

WORD_TYPE = (
    "array<struct<word:string,confidence:double,start_s:double,end_s:double,"
    "speaker:int,speaker_confidence:double>>"
)
UPDATE_TYPE = "array<struct<start_s:double,speaker:int,confidence:double>>"


def aligned_words(final: Column, labels: Column) -> Column:
    """Words of the best hypothesis with speaker and speaker confidence.

    A word takes the first label, in array order, whose ``from`` equals its
    start exactly; no match gives -1 and -1.0; no paired labels gives null.
    """
    ts = F.coalesce(ALT0()["timestamps"], F.array())
    wc = ALT0()["word_confidence"]

    def one(t, i):
        start = _d(t[1])
        match = F.get(F.filter(labels, lambda lab: lab["from"] == start), 0)
        return F.struct(
            t[0].alias("word"),
            F.when(final, _d(F.get(F.get(wc, i), 1))).alias("confidence"),
            start.alias("start_s"),
            _d(t[2]).alias("end_s"),
            F.when(labels.isNotNull(), F.coalesce(match["speaker"], F.lit(-1))).cast("int").alias("speaker"),
            F.when(labels.isNotNull(), F.coalesce(match["confidence"], F.lit(-1.0))).alias("speaker_confidence"),
        )

    return F.transform(ts, one)


def unused_labels(labels: Column) -> Column:
    """Labels that no word chose, with their position: unmatched ones and losing duplicates."""
    starts = F.transform(F.coalesce(ALT0()["timestamps"], F.array()), lambda t: _d(t[1]))
    indexed = F.transform(labels, lambda lab, j: F.struct(j.alias("label_no"), lab.alias("l")))

    def unused(x):
        f = x["l"]["from"]
        earlier = F.slice(labels, 1, x["label_no"])
        chosen = F.array_contains(starts, f) & ~F.exists(earlier, lambda y: y["from"] == f)
        return ~F.coalesce(chosen, F.lit(False))

    return F.filter(indexed, unused)


def _paired(flow: DataFrame) -> DataFrame:
    return flow.filter(F.col("is_final_result") & F.col("paired_labels").isNotNull())


def align_speakers(replies: DataFrame) -> DataFrame:
    """Speaker of every word of a final utterance (null when no labels were paired)."""
    flow = reply_flow(classified_replies(replies)).filter("is_final_result")
    words = aligned_words(F.lit(True), F.col("paired_labels"))
    return flow.select("conversation_id", "seq", F.posexplode(words).alias("word_no", "w")).select(
        "conversation_id", "seq", F.col("word_no").cast("int"),
        F.col("w.speaker").alias("speaker"), F.col("w.speaker_confidence").alias("speaker_confidence"),
    )


def speaker_updates(replies: DataFrame) -> DataFrame:
    """Paired labels that no word used, per final utterance."""
    flow = _paired(reply_flow(classified_replies(replies)))
    return flow.select(
        "conversation_id", "seq", F.explode(unused_labels(F.col("paired_labels"))).alias("u")
    ).select(
        "conversation_id", "seq", F.col("u.label_no").cast("int").alias("label_no"),
        F.col("u.l.from").alias("start_s"), F.col("u.l.speaker").alias("speaker"),
        F.col("u.l.confidence").alias("confidence"),
    )


# ---- status rows -----------------------------------------------------------------

def _is_result() -> Column:
    return F.col("kind").isin(*RESULT_KINDS)


def _is_status() -> Column:
    return F.col("error_row") | F.col("completion_row")


def row_columns() -> list[Column]:
    """Columns of a result row from a reply of the flow: an utterance, an error or a completion.

    A reply gives at most one row (its kind decides which), so utterance and
    status rows come from one pass over the flow, with no union.
    """
    res = _is_result()
    utt = utterance_exprs()
    cols = []
    for name, status_value in (
        ("utterance_no", F.lit(0)),
        ("is_final", F.lit(False)),
        ("confidence", F.lit(-1.0)),
        ("text", F.lit("")),
        ("start_s", F.lit(0.0)),
        ("end_s", F.lit(0.0)),
    ):
        cols.append(F.when(res, utt[name]).otherwise(status_value).alias(name))
    cols.append(
        F.when(res, F.col("held_error")).when(F.col("error_row"), F.col("r.error")).cast("string").alias("error")
    )
    cols.append(F.coalesce(F.col("completion_row"), F.lit(False)).alias("completed"))
    return cols


def status_from_flow(flow: DataFrame) -> DataFrame:
    """Error rows and completion rows of the flow."""
    return flow.filter(_is_status()).select("conversation_id", "seq", "ts", *row_columns())


def status_rows(replies: DataFrame) -> DataFrame:
    """Error and completion rows of each conversation."""
    return status_from_flow(reply_flow(classified_replies(replies))).select(
        "conversation_id", "seq", "error", "completed", "utterance_no", "confidence",
        "start_s", "end_s", "text",
    )


def _mode_filter(mode: str) -> Column:
    """Rows a result mode keeps: ``final`` drops interim utterances, status rows always pass."""
    if mode not in ("partial", "final"):
        raise ValueError("mode must be 'partial' or 'final'")
    if mode == "final":
        return _is_status() | (_is_result() & (F.coalesce(RES0()["final"], F.lit(False)) | F.col("held_error").isNotNull()))
    return _is_status() | _is_result()


def select_mode(replies: DataFrame, mode: str = "final") -> DataFrame:
    """Result mode over utterance and status rows: ``final`` drops interim utterances."""
    flow = reply_flow(classified_replies(replies))
    rows = flow.filter(_mode_filter(mode)).select("conversation_id", "seq", *row_columns(), _is_result().alias("_utterance"))
    own_error = F.when(~F.coalesce("_utterance", F.lit(False)), F.col("error")).alias("error")
    return rows.select("conversation_id", "seq", "utterance_no", "is_final", "text", own_error, "completed")


# ---- the results table -----------------------------------------------------------

RESULT_COLUMNS = [
    "conversation_id", "seq", "ts", "utterance_no", "is_final", "confidence", "text",
    "start_s", "end_s", "error", "completed", "alternatives", "words", "speaker_updates", "keywords",
]


def _keyword_map() -> Column:
    finals = F.filter(F.col("r.results"), lambda x: x["final"])
    entries = F.flatten(
        F.transform(finals, lambda x: F.map_entries(F.coalesce(x["keywords_result"], F.create_map().cast(
            "map<string,array<struct<normalized_text:string,start_time:double,end_time:double,confidence:double>>>"))))
    )
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    hits = F.transform(
        keys,
        lambda k: F.flatten(
            F.transform(
                F.filter(entries, lambda e: e["key"] == k),
                lambda e: F.transform(
                    e["value"],
                    lambda h: F.struct(
                        h["start_time"].alias("start_s"), h["end_time"].alias("end_s"),
                        h["confidence"].alias("confidence"),
                    ),
                ),
            )
        ),
    )
    return F.map_from_arrays(keys, hits)


def results_from_flow(flow: DataFrame, mode: str = "final", k: int = 3) -> DataFrame:
    """Utterance rows (with words, speakers, alternatives, keywords) plus status rows, in one pass."""
    res = _is_result()
    final = F.coalesce(RES0()["final"], F.lit(False))
    labels = F.when(F.col("is_final_result"), F.col("paired_labels"))
    alts = F.transform(F.slice(F.coalesce(RES0()["alternatives"], F.array()), 2, max(k - 1, 1)), lambda a: a["transcript"])
    if k <= 1:
        alts = F.array().cast("array<string>")
    updates = F.when(
        labels.isNotNull(),
        F.transform(unused_labels(labels), lambda x: F.struct(
            x["l"]["from"].alias("start_s"), x["l"]["speaker"].alias("speaker"), x["l"]["confidence"].alias("confidence"))),
    )
    keyword_type = "map<string,array<struct<start_s:double,end_s:double,confidence:double>>>"
    rows = flow.filter(_mode_filter(mode)).select(
        "conversation_id", "seq", "ts", *row_columns(),
        F.when(res, alts).otherwise(F.array()).cast("array<string>").alias("alternatives"),
        F.when(res, aligned_words(final, labels)).otherwise(F.array()).cast(WORD_TYPE).alias("words"),
        F.when(res, F.coalesce(updates, F.array())).otherwise(F.array()).cast(UPDATE_TYPE).alias("speaker_updates"),
        F.coalesce(F.when(res & final, _keyword_map()), F.create_map()).cast(keyword_type).alias("keywords"),
    )
    return rows.select(*RESULT_COLUMNS)


def joined_finals(classified: DataFrame) -> DataFrame:
    """Make every result reply one final utterance: texts of its final results joined, words in order, no alternatives.

    A reply with interim results only gives an empty utterance.
    """
    finals = F.filter(F.col("r.results"), lambda x: x["final"])
    best = F.transform(finals, lambda x: F.get(x["alternatives"], 0))
    times = F.flatten(F.transform(best, lambda a: F.coalesce(a["timestamps"], F.array())))
    confidences = F.flatten(F.transform(best, lambda a: F.transform(F.coalesce(a["timestamps"], F.array()), lambda t, i: F.get(a["word_confidence"], i))))
    utterance = (
        F.coalesce(F.get(best, 0), ALT0())
        .withField("transcript", F.array_join(F.transform(best, lambda a: a["transcript"]), ""))
        .withField("timestamps", times)
        .withField("word_confidence", confidences)
        .withField("confidence", F.lit(0.0))
    )
    interim = RES0().withField("final", F.lit(True)).withField("keywords_result", F.when(F.size(finals) > 0, RES0()["keywords_result"]))
    first = F.coalesce(F.get(finals, 0), interim).withField("alternatives", F.array(utterance))
    results = F.concat(F.array(first), F.slice(finals, 2, F.greatest(F.size(finals), F.lit(1))))  # the others keep their keywords
    is_result = F.col("kind").isin(*RESULT_KINDS)
    return classified.withColumn("r", F.when(is_result, F.col("r").withField("results", results)).otherwise(F.col("r")))


COMPLETE_WORDS = "array<struct<word:string,start_s:double,end_s:double,confidence:double,speaker:int,speaker_confidence:double>>"


def complete_reply_log(replies: DataFrame) -> DataFrame:
    """The reply log in complete mode: one joined utterance per result reply, errors and completions.

    Each utterance waits for its speaker labels like any final one.  Its ``start_s`` is
    known only if the reply's first result is final.
    """
    known_start = F.when(RES0()["final"], _d(F.get(F.get(ALT0()["timestamps"], 0), 1)))
    flow = reply_flow(joined_finals(classified_replies(replies).withColumn("known_start", known_start)))
    words = F.transform(aligned_words(F.lit(True), F.col("paired_labels")), lambda w: F.struct(*[w[c].alias(c) for c in ("word", "start_s", "end_s", "confidence", "speaker", "speaker_confidence")]))
    return flow.where(_is_status() | _is_result()).select(
        "conversation_id", "seq", "ts", *row_columns(), F.coalesce("known_start", F.lit(0.0)).alias("first_start"),
        F.when(_is_result(), words).otherwise(F.array().cast(COMPLETE_WORDS)).alias("words"),
    ).select("conversation_id", "seq", "completed", "ts", "utterance_no", "text", F.col("first_start").alias("start_s"), "end_s", "confidence", "error", "words")


def decode_reply_log(replies: DataFrame, mode: str = "final", k: int = 3) -> DataFrame:
    """The full results table of a raw reply log (invalid replies excluded).

    ``partial`` keeps interim utterances and ``final`` drops them.  ``complete``
    drops them too and joins all final results of a reply into one utterance.
    """
    classified = classified_replies(replies)
    if mode == "complete":
        classified, mode = joined_finals(classified), "final"
    return results_from_flow(reply_flow(classified), mode, k)


def invalid_replies(replies: DataFrame) -> DataFrame:
    """Quarantine: replies that could not be used, with the reason."""
    return classified_replies(replies).filter(F.col("kind") == KIND_INVALID).select(
        "conversation_id", "seq", "ts", "kind", "reason", "payload"
    )


def suppress_false_completions_rows(results: DataFrame) -> DataFrame:
    """Drop completion rows caused by an error; keep the error rows."""
    w = Window.partitionBy("conversation_id").orderBy("seq", "completed")
    has_err = F.col("error").isNotNull()
    prev_err = F.coalesce(F.lag(has_err).over(w), F.lit(False))
    prev_done = F.coalesce(F.lag("completed").over(w), F.lit(False))
    drop = F.col("completed") & (has_err | (prev_err & ~prev_done))
    return results.withColumn("_drop", drop).filter(~F.col("_drop")).drop("_drop")


def suppress_false_completions(replies: DataFrame) -> DataFrame:
    return suppress_false_completions_rows(decode_reply_log(replies)).select(
        "conversation_id", "seq", "completed", "error"
    )


def drop_control_rows(results: DataFrame) -> DataFrame:
    """Remove completion rows and end-of-call placeholder rows."""
    completion = F.col("completed") & F.col("error").isNull()
    placeholder = (
        (F.col("utterance_no") == 0) & (F.col("text") == "") & F.col("error").isNull() & ~F.col("is_final")
    )
    return results.filter(~(F.coalesce(completion, F.lit(False)) | F.coalesce(placeholder, F.lit(False))))


# ---- per-call views ----------------------------------------------------------------

_CALL_CONV = r"^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$"


def with_call_columns(df: DataFrame) -> DataFrame:
    """``call_id`` (``session#occurrence``) and ``channel`` from a call conversation id.

    Other conversation ids (audio file paths) are their own call, channel 0.
    """
    cid = F.col("conversation_id")
    is_call = cid.rlike(_CALL_CONV)
    return df.withColumn(
        "call_id",
        F.when(is_call, F.concat(F.regexp_extract(cid, _CALL_CONV, 1), F.lit("#"), F.regexp_extract(cid, _CALL_CONV, 2))).otherwise(cid),
    ).withColumn(
        "channel", F.when(is_call, F.regexp_extract(cid, _CALL_CONV, 3).cast("int")).otherwise(F.lit(0))
    )


def first_reply_times(replies_deduped: DataFrame) -> DataFrame:
    """``call_start``: time of each conversation's first reply (smallest seq)."""
    return replies_deduped.groupBy("conversation_id").agg(F.min_by("ts", "seq").alias("call_start"))


def with_latency(results: DataFrame, replies_deduped: DataFrame) -> DataFrame:
    from ..functions.timecols import whole_seconds_between

    return results.join(first_reply_times(replies_deduped), "conversation_id", "left").withColumn(
        "latency_s", whole_seconds_between("ts", "call_start")
    )


def final_utterance_rows(replies: DataFrame) -> DataFrame:
    """Final utterances with no error, with call, channel, call start and latency."""
    deduped = replies.dropDuplicates(["conversation_id", "seq"])
    res = decode_reply_log(replies)
    fin = res.filter(F.col("is_final") & ~F.col("completed") & F.col("error").isNull())
    return with_call_columns(with_latency(fin, deduped))


FINAL_UTTERANCE_COLUMNS = [
    "call_id", "channel", "conversation_id", "seq", "call_start", "ts", "latency_s", "utterance_no", "text",
]


def final_utterances(replies: DataFrame) -> DataFrame:
    return final_utterance_rows(replies).select(*FINAL_UTTERANCE_COLUMNS)


def split_channels(replies: DataFrame) -> DataFrame:
    """Route final utterances: channel 1 to output 1, every other channel to output 2."""
    return final_utterances(replies).select(
        "conversation_id", "seq", "channel",
        F.when(F.col("channel") == 1, 1).otherwise(2).cast("int").alias("output"),
    )


def reception_latency(replies: DataFrame) -> DataFrame:
    deduped = replies.dropDuplicates(["conversation_id", "seq"])
    return with_latency(decode_reply_log(replies), deduped).select(
        "conversation_id", "seq", "completed", "ts", "latency_s"
    )


def transcript_lines(results: DataFrame, prefix: bool = False) -> DataFrame:
    """One text line per result row: error first, else completion, else ``n: text``."""
    from ..functions.timecols import utc_clock

    line = (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("ERROR: "), F.col("error")))
        .when(F.col("completed"), F.lit("COMPLETED"))
        .otherwise(F.concat(F.col("utterance_no").cast("string"), F.lit(": "), F.coalesce(F.col("text"), F.lit(""))))
    )
    if prefix:
        line = F.concat(utc_clock("ts"), F.lit(" "), line)
    return results.withColumn("line", line)


def call_transcript(replies: DataFrame) -> DataFrame:
    """Both channels' final utterances of each call, interleaved by start time."""
    fin = final_utterance_rows(replies).filter(F.col("channel").isin(1, 2))
    trimmed = F.regexp_replace(F.col("text"), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    rows = fin.withColumn("text", trimmed).filter(F.length("text") > 0)
    w = Window.partitionBy("call_id").orderBy("start_s", "channel", "seq")
    return rows.select(
        "call_id",
        F.row_number().over(w).cast("long").alias("turn_no"),
        F.when(F.col("channel") == 1, "customer").otherwise("agent").alias("party"),
        "start_s",
        "text",
    )


def attach_input_attributes(results: DataFrame, inputs: DataFrame) -> DataFrame:
    """As-of join: each result gets ``feed_seq`` and ``input_ts`` of the latest input at or before it.

    ``inputs`` has ``conversation_id, feed_seq, input_ts``.  Results and
    inputs are unioned and ordered by time per conversation (inputs first at
    equal times); the last input seen is carried forward with a running
    ``last(..., ignorenulls)``.
    """
    r = results.select(
        "conversation_id", "seq", "completed", F.col("ts").alias("_t"),
        F.lit(None).cast("struct<feed_seq:bigint,input_ts:timestamp>").alias("_in"), F.lit(1).alias("_side"),
    )
    i = inputs.select(
        "conversation_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("boolean").alias("completed"),
        F.col("input_ts").alias("_t"),
        F.struct(F.col("feed_seq").cast("long").alias("feed_seq"), F.col("input_ts").alias("input_ts")).alias("_in"),
        F.lit(0).alias("_side"),
    )
    w = Window.partitionBy("conversation_id").orderBy("_t", "_side", "_in.feed_seq", "seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = r.unionByName(i).withColumn("_last", F.last("_in", ignorenulls=True).over(w))
    return u.filter(F.col("_side") == 1).select(
        "conversation_id", "seq", "completed", F.col("_last.feed_seq").alias("feed_seq"),
        F.col("_last.input_ts").alias("input_ts"),
    )


def fill_call_metadata(finals: DataFrame, legs: DataFrame) -> DataFrame:
    """Fill a missing call GUID or call start from the first earlier row of the same call.

    ``finals`` are final-utterance rows (``call_id``, ``ts``, ``seq``,
    ``call_start``); the GUID comes from the first leg (by ``started_at``)
    of the session named by the call id.
    """
    first_leg = legs.groupBy("session_id").agg(
        F.min_by("call_guid", F.struct("started_at", "conn_id")).alias("call_guid")
    )
    session = F.regexp_extract(F.col("call_id"), r"^(.*)#[^#]*$", 1)
    f = finals.withColumn("_session", F.when(session == "", F.col("call_id")).otherwise(session))
    f = f.join(first_leg.withColumnRenamed("session_id", "_session"), "_session", "left")
    w = Window.partitionBy("call_id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return f.select(
        "call_id", "conversation_id", "seq",
        F.coalesce(F.col("call_guid"), F.first("call_guid", ignorenulls=True).over(w)).alias("call_guid"),
        F.coalesce(F.col("call_start"), F.first("call_start", ignorenulls=True).over(w)).alias("call_start"),
    )
