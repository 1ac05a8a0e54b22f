"""Jobs over the recognizer reply log (``stt_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import replies as R
from ..operators import results as S
from ..runtime import materialize, run_folder
from ..sources.tables import read_table


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stt_replies")


def _keywords(spark: SparkSession, folder: str) -> DataFrame:
    terms = read_table(spark, folder, "watch_terms")
    return terms.filter(F.col("list_name") == "keyword").select(F.col("phrase").alias("keyword"))


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every reply, with a reason for invalid ones."""
    return R.classify_responses(_replies(spark, folder))


def decode_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """One utterance per result reply."""
    return R.decode_utterances(_replies(spark, folder))


def word_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of the best hypothesis."""
    return R.word_table(_replies(spark, folder))


def complete_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-mode utterances: final results of a reply joined."""
    return R.complete_transcripts(_replies(spark, folder))


def confusion_network(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    """Word-alternative slots and candidates of final results."""
    return R.confusion_network(_replies(spark, folder), threshold)


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Recognizer keyword hits for the keywords of the watch list."""
    return R.keyword_hits(_replies(spark, folder), _keywords(spark, folder))


def nbest(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Alternative hypotheses 2..k of each result reply."""
    return R.nbest(_replies(spark, folder), k)


def pair_speaker_messages(spark: SparkSession, folder: str) -> DataFrame:
    """How each final utterance was released and which labels it got."""
    return S.pair_speaker_messages(_replies(spark, folder))


def align_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """Speaker of each word of final utterances."""
    return S.align_speakers(_replies(spark, folder))


def speaker_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Speaker labels no word used."""
    return S.speaker_updates(_replies(spark, folder))


def status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Error and completion rows per conversation."""
    return S.status_rows(_replies(spark, folder))


def select_mode(spark: SparkSession, folder: str, mode: str = "final") -> DataFrame:
    """Utterance and status rows under the given result mode."""
    return S.select_mode(_replies(spark, folder), mode)


def decode_reply_log(
    spark: SparkSession, folder: str, mode: str = "final", out: str | None = None
) -> DataFrame:
    """The reply job: raw reply log to the results table.

    Writes the results table (partitioned by UTC date) and a quarantine table
    of invalid replies with their reason to ``out`` (a fresh run folder by
    default) and returns the written results.
    """
    from ..functions.timecols import utc_day

    replies = _replies(spark, folder)
    out = out or run_folder(spark, "reply_log")
    results = S.decode_reply_log(replies, mode)
    results.withColumn("date", utc_day("ts")).repartition("date", "conversation_id").write.partitionBy(
        "date"
    ).mode("append").parquet(f"{out}/results")
    S.invalid_replies(replies).write.mode("append").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/results").select(*S.RESULT_COLUMNS)


def complete_reply_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The reply log in complete mode: joined utterances with words and speakers, errors and completions.

    Appends the results and, with a reason, the invalid replies below ``out`` (a
    fresh run folder by default); returns the results as written.
    """
    out = out or run_folder(spark, "complete_results")
    results = S.complete_reply_log(_replies(spark, folder))
    results.write.mode("append").parquet(f"{out}/results")
    S.invalid_replies(_replies(spark, folder)).write.mode("append").parquet(f"{out}/invalid")
    return spark.read.schema(results.schema).parquet(f"{out}/results")


def suppress_false_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows kept after dropping error-caused completions."""
    return S.suppress_false_completions(_replies(spark, folder))


def drop_control_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows without completion and placeholder rows."""
    return S.drop_control_rows(S.decode_reply_log(_replies(spark, folder))).select(
        "conversation_id", "seq", "completed", "error"
    )


def final_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """Final utterances per call with party channel, reception time and latency."""
    return S.final_utterances(_replies(spark, folder))


def split_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Final utterances routed by channel."""
    return S.split_channels(_replies(spark, folder))


def reception_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Reception time and whole seconds since call start of each result row."""
    return S.reception_latency(_replies(spark, folder))


def call_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """One interleaved customer/agent dialogue per call."""
    return S.call_transcript(_replies(spark, folder))


def transcript_report(
    spark: SparkSession, folder: str, prefix: bool = False, out: str | None = None
) -> DataFrame:
    """One text line per result row, written as one text file per conversation.

    Files are written below ``out`` (a fresh run folder by default) in folders
    named by conversation; returns the lines.
    """
    from ..sinks.files import write_transcript_files

    lines = S.transcript_lines(S.decode_reply_log(_replies(spark, folder)), prefix)
    lines = materialize(lines.select("conversation_id", "seq", "completed", "line"), spark, "transcript_lines")
    write_transcript_files(lines, out or run_folder(spark, "transcripts"))
    return lines


def attach_input_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each result with the latest blob-feed input of its conversation at or before it."""
    from ..operators.audio import feed_inputs

    results = S.decode_reply_log(_replies(spark, folder))
    return S.attach_input_attributes(results, feed_inputs(read_table(spark, folder, "blob_feed")))


def fill_call_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Final utterances with the call GUID and start filled from earlier rows of the call."""
    from ..operators.legs import parse_legs

    finals = S.final_utterance_rows(_replies(spark, folder))
    legs = parse_legs(read_table(spark, folder, "gateway_frames"))
    return S.fill_call_metadata(finals, legs)


def write_results(
    spark: SparkSession,
    folder: str,
    which: str = "utterances",
    fmt: str = "parquet",
    by: str = "call",
    out: str | None = None,
) -> DataFrame:
    """Append final utterances (``which='utterances'``) or full results to files per call or channel."""
    from ..sinks.results import write_results as _write

    replies = _replies(spark, folder)
    if which == "utterances":
        rows = S.final_utterances(replies)
    elif which == "full":
        rows = S.with_call_columns(S.decode_reply_log(replies))
    else:
        raise ValueError("which must be 'utterances' or 'full'")
    # Written once to the checkpoint folder, so the files and the per-group
    # counts both read it instead of decoding the reply log twice.
    rows = materialize(rows, spark, "result_rows")
    return _write(rows, out or run_folder(spark, "results"), fmt, by)


def deliver_results(spark: SparkSession, folder: str, send=None) -> DataFrame:
    """Receipts of posting every result row as JSON through ``send`` (a dry-run sender by default)."""
    from ..sinks.results import acknowledge_all
    from ..sinks.results import deliver_results as _deliver

    return _deliver(S.decode_reply_log(_replies(spark, folder)), send or acknowledge_all)


# Reference SQL (DuckDB dialect) over the raw ``stt_replies`` and
# ``watch_terms`` tables, stating what the decoding jobs above return.  Tests
# compare each job with its statement.

#: Replies de-duplicated and classified; ``res`` holds the result replies with
#: their first result ``r0`` and its best hypothesis ``a0``.
REPLY_KINDS_CTE = """
WITH d AS (
    SELECT DISTINCT ON (conversation_id, seq) * FROM stt_replies
),
o AS (
    SELECT *,
        CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
             THEN payload END AS j
    FROM d
),
h AS (
    SELECT *,
        coalesce(json_type(j, '$.state'), 'NULL') <> 'NULL' AS has_state,
        coalesce(json_type(j, '$.error'), 'NULL') <> 'NULL' AS has_error,
        coalesce(json_array_length(j, '$.results'), 0) > 0 AS has_results,
        coalesce(json_array_length(j, '$.speaker_labels'), 0) > 0 AS has_labels,
        coalesce(list_bool_or(list_transform(json_extract(j, '$.results[*]'), lambda x:
            coalesce(json_type(x, '$.final'), 'NULL') = 'NULL'
            OR coalesce(json_array_length(x, '$.alternatives'), 0) = 0
            OR coalesce(list_bool_or(list_transform(json_extract(x, '$.alternatives[*]'), lambda a:
                coalesce(json_type(a, '$.transcript'), 'NULL') = 'NULL'
                OR coalesce(list_bool_or(list_transform(json_extract(a, '$.timestamps[*]'),
                                                        lambda t: json_array_length(t) <> 3)), false)
                OR coalesce(list_bool_or(list_transform(json_extract(a, '$.word_confidence[*]'),
                                                        lambda t: json_array_length(t) <> 2)), false))), false))),
            false) AS bad_field
    FROM o
),
n AS (
    SELECT *, CAST(has_state AS INT) + CAST(has_error AS INT) + CAST(has_results AS INT)
        + CAST(has_labels AS INT) AS n_present
    FROM h
),
c AS (
    SELECT conversation_id, seq, ts, payload, j,
        CASE WHEN payload IS NULL THEN 'ignored'
             WHEN j IS NULL THEN 'invalid'
             WHEN n_present = 0 THEN 'ignored'
             WHEN has_state AND n_present = 1 THEN
                CASE WHEN json_extract_string(j, '$.state') = 'listening' THEN 'state' ELSE 'invalid' END
             WHEN has_error AND n_present = 1 THEN 'error'
             WHEN has_results AND NOT has_state AND NOT has_error THEN
                CASE WHEN bad_field THEN 'invalid' WHEN has_labels THEN 'result_speakers' ELSE 'result' END
             WHEN has_labels AND n_present = 1 THEN 'speakers'
             ELSE 'invalid' END AS kind,
        CASE WHEN payload IS NULL THEN NULL
             WHEN j IS NULL THEN 'malformed'
             WHEN n_present = 0 THEN NULL
             WHEN has_state AND n_present = 1 THEN
                CASE WHEN json_extract_string(j, '$.state') <> 'listening' THEN 'unknown_state' END
             WHEN has_error AND n_present = 1 THEN NULL
             WHEN has_results AND NOT has_state AND NOT has_error THEN
                CASE WHEN bad_field THEN 'bad_field' END
             WHEN has_labels AND n_present = 1 THEN NULL
             ELSE 'mixed' END AS reason
    FROM n
),
res AS (
    SELECT conversation_id, seq, ts, j,
        json_extract(j, '$.results[0]') AS r0,
        json_extract(j, '$.results[0].alternatives[0]') AS a0,
        CAST(coalesce(CAST(json_extract(j, '$.result_index') AS BIGINT) + 1, 0) AS INTEGER) AS utterance_no
    FROM c WHERE kind IN ('result', 'result_speakers')
)
"""

CLASSIFY_RESPONSES_SQL = REPLY_KINDS_CTE + "SELECT conversation_id, seq, ts, kind, reason FROM c"

DECODE_UTTERANCES_SQL = REPLY_KINDS_CTE + """
SELECT conversation_id, seq, ts, utterance_no,
    json_extract_string(r0, '$.final') = 'true' AS is_final,
    coalesce(CAST(json_extract(a0, '$.confidence') AS DOUBLE), -1.0) AS confidence,
    json_extract_string(a0, '$.transcript') AS text,
    coalesce(CAST(json_extract_string(a0, '$.timestamps[0][1]') AS DOUBLE), 0.0) AS start_s,
    coalesce(CAST(json_extract_string(a0, '$.timestamps[#-1][2]') AS DOUBLE), 0.0) AS end_s
FROM res
"""

WORD_TABLE_SQL = REPLY_KINDS_CTE + """,
w AS (
    SELECT conversation_id, seq,
        json_extract_string(r0, '$.final') = 'true' AS is_final,
        json_extract(a0, '$.timestamps[*]') AS tl,
        json_extract(a0, '$.word_confidence[*]') AS cl
    FROM res
)
SELECT conversation_id, seq, CAST(i AS INTEGER) AS word_no,
    json_extract_string(tl[i + 1], '$[0]') AS word,
    CAST(json_extract_string(tl[i + 1], '$[1]') AS DOUBLE) AS start_s,
    CAST(json_extract_string(tl[i + 1], '$[2]') AS DOUBLE) AS end_s,
    CASE WHEN is_final THEN CAST(json_extract_string(cl[i + 1], '$[1]') AS DOUBLE) END AS confidence,
    is_final
FROM w, unnest(range(len(tl))) AS u(i)
"""

CONFUSION_NETWORK_SQL = REPLY_KINDS_CTE + """,
s AS (
    SELECT conversation_id, seq, json_extract(r0, '$.word_alternatives[*]') AS sl
    FROM res WHERE json_extract_string(r0, '$.final') = 'true'
),
slots AS (
    SELECT conversation_id, seq, i AS slot_no, sl[i + 1] AS slot FROM s, unnest(range(len(sl))) AS u(i)
),
cands AS (
    SELECT conversation_id, seq, slot_no, slot, json_extract(slot, '$.alternatives[*]') AS al FROM slots
)
SELECT conversation_id, seq, CAST(slot_no AS INTEGER) AS slot_no,
    CAST(json_extract(slot, '$.start_time') AS DOUBLE) AS start_s,
    CAST(json_extract(slot, '$.end_time') AS DOUBLE) AS end_s,
    CAST(k AS INTEGER) AS candidate_no,
    json_extract_string(al[k + 1], '$.word') AS word,
    CAST(json_extract(al[k + 1], '$.confidence') AS DOUBLE) AS confidence
FROM cands, unnest(range(len(al))) AS v(k)
"""

KEYWORD_HITS_SQL = REPLY_KINDS_CTE + """,
rl AS (
    SELECT conversation_id, seq, json_extract(j, '$.results[*]') AS rs FROM res
),
fr AS (
    SELECT conversation_id, seq, i AS result_no, rs[i + 1] AS x
    FROM rl, unnest(range(len(rs))) AS u(i)
    WHERE json_extract_string(rs[i + 1], '$.final') = 'true'
),
kw AS (
    SELECT conversation_id, seq, result_no, e.key AS keyword, e.value AS hits
    FROM fr, unnest(map_entries(json_transform(json_extract(x, '$.keywords_result'), '"MAP(VARCHAR, JSON)"'))) AS k(e)
    WHERE json_type(x, '$.keywords_result') = 'OBJECT'
),
kh AS (
    SELECT conversation_id, seq, result_no, keyword, json_extract(hits, '$[*]') AS hl FROM kw
)
SELECT conversation_id, seq, CAST(result_no AS INTEGER) AS result_no, keyword, CAST(i AS INTEGER) AS hit_no,
    CAST(json_extract(hl[i + 1], '$.start_time') AS DOUBLE) AS start_s,
    CAST(json_extract(hl[i + 1], '$.end_time') AS DOUBLE) AS end_s,
    CAST(json_extract(hl[i + 1], '$.confidence') AS DOUBLE) AS confidence
FROM kh, unnest(range(len(hl))) AS u(i)
WHERE keyword IN (SELECT phrase FROM watch_terms WHERE list_name = 'keyword')
"""

NBEST_SQL = REPLY_KINDS_CTE + """,
al AS (SELECT conversation_id, seq, json_extract(r0, '$.alternatives[*]') AS l FROM res)
SELECT conversation_id, seq, CAST(i + 1 AS INTEGER) AS rank, json_extract_string(l[i + 1], '$.transcript') AS transcript
FROM al, unnest(range(1, least(len(l), 3))) AS u(i)
"""

COMPLETE_TRANSCRIPTS_SQL = REPLY_KINDS_CTE + """,
rl AS (
    SELECT conversation_id, seq, utterance_no, r0, json_extract(j, '$.results[*]') AS rs FROM res
),
fl AS (
    SELECT conversation_id, seq, utterance_no, r0,
        list_filter(rs, lambda x: json_extract_string(x, '$.final') = 'true') AS fs
    FROM rl
),
wl AS (
    SELECT *, flatten(list_transform(fs, lambda x: coalesce(json_extract(x, '$.alternatives[0].timestamps[*]'), []))) AS ws
    FROM fl
)
SELECT conversation_id, seq, utterance_no,
    array_to_string(list_transform(fs, lambda x: json_extract_string(x, '$.alternatives[0].transcript')), '') AS text,
    CAST(len(ws) AS INTEGER) AS n_words,
    coalesce(CASE WHEN json_extract_string(r0, '$.final') = 'true'
             THEN CAST(json_extract_string(r0, '$.alternatives[0].timestamps[0][1]') AS DOUBLE) END, 0.0) AS start_s,
    coalesce(CAST(json_extract_string(ws[-1], '$[2]') AS DOUBLE), 0.0) AS end_s,
    0.0 AS confidence,
    true AS is_final
FROM wl
"""

#: How each final utterance was released (``pair``), the labels it was paired
#: with (``paired``) and the status rows of each conversation (``st``).
REPLY_FLOW_CTE = REPLY_KINDS_CTE + """,
nz AS (
    SELECT conversation_id, seq, ts, kind, j,
        lead(kind) OVER w AS nk, lead(seq) OVER w AS ns, lead(j) OVER w AS nj,
        lag(kind) OVER w AS pk, lag(j) OVER w AS pj,
        count(*) FILTER (WHERE kind = 'state') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_states
    FROM c WHERE kind <> 'ignored'
    WINDOW w AS (PARTITION BY conversation_id ORDER BY seq)
),
pair AS (
    SELECT conversation_id, seq, j,
        CASE WHEN kind = 'result_speakers' THEN 'own'
             WHEN nk IS NULL THEN 'end'
             WHEN nk = 'speakers' THEN 'labels'
             WHEN nk IN ('result', 'result_speakers') THEN 'result'
             WHEN nk = 'state' THEN 'completion'
             WHEN nk = 'error' THEN 'error'
             ELSE 'invalid' END AS outcome,
        CASE WHEN kind = 'result_speakers' THEN seq WHEN nk = 'speakers' THEN ns END AS label_seq,
        CASE WHEN kind <> 'result_speakers' AND nk = 'error' THEN json_extract_string(nj, '$.error') END AS error,
        CASE WHEN kind = 'result_speakers' THEN json_extract(j, '$.speaker_labels[*]')
             WHEN nk = 'speakers' THEN json_extract(nj, '$.speaker_labels[*]') END AS labels
    FROM nz
    WHERE kind IN ('result', 'result_speakers') AND json_extract_string(j, '$.results[0].final') = 'true'
),
st AS (
    SELECT conversation_id, seq, ts,
        CASE WHEN kind = 'error' THEN json_extract_string(j, '$.error') END AS error,
        kind = 'state' AS completed,
        0 AS utterance_no, -1.0 AS confidence, 0.0 AS start_s, 0.0 AS end_s, '' AS text
    FROM nz
    WHERE (kind = 'state' AND n_states > 1)
       OR (kind = 'error' AND NOT coalesce(pk = 'result'
                                  AND json_extract_string(pj, '$.results[0].final') = 'true', false))
),
fw AS (
    SELECT p.conversation_id, p.seq, p.labels, i AS word_no,
        CAST(json_extract_string(tl[i + 1], '$[1]') AS DOUBLE) AS start_s
    FROM (SELECT pair.*, json_extract(j, '$.results[0].alternatives[0].timestamps[*]') AS tl FROM pair) p,
        unnest(range(len(tl))) AS u(i)
),
wm AS (
    SELECT fw.*,
        list_position(list_transform(labels, lambda l: CAST(json_extract(l, '$.from') AS DOUBLE)), start_s) AS hit
    FROM fw
),
rl AS (
    SELECT res.conversation_id, res.seq, res.ts, res.utterance_no, true AS is_final,
        json_extract_string(res.a0, '$.transcript') AS text, pair.error, false AS completed,
        coalesce(CAST(json_extract_string(res.a0, '$.timestamps[0][1]') AS DOUBLE), 0.0) AS start_s
    FROM res JOIN pair ON res.conversation_id = pair.conversation_id AND res.seq = pair.seq
    UNION ALL
    SELECT conversation_id, seq, ts, 0, false, '', error, completed, 0.0 FROM st
),
first_reply AS (
    SELECT conversation_id, arg_min(ts, seq) AS call_start FROM d GROUP BY conversation_id
),
fu AS (
    SELECT
        CASE WHEN regexp_matches(rl.conversation_id, '^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$')
             THEN regexp_extract(rl.conversation_id, '^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$', 1) || '#'
                  || regexp_extract(rl.conversation_id, '^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$', 2)
             ELSE rl.conversation_id END AS call_id,
        CASE WHEN regexp_matches(rl.conversation_id, '^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$')
             THEN CAST(regexp_extract(rl.conversation_id, '^([^/].*)-([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INTEGER)
             ELSE 0 END AS channel,
        rl.conversation_id, rl.seq, fr.call_start, rl.ts,
        CAST(floor((epoch_us(rl.ts) - epoch_us(fr.call_start)) / 1e6) AS BIGINT) AS latency_s,
        rl.utterance_no, rl.text, rl.start_s
    FROM rl JOIN first_reply fr ON rl.conversation_id = fr.conversation_id
    WHERE rl.is_final AND NOT rl.completed AND rl.error IS NULL
)
"""

PAIR_SPEAKER_MESSAGES_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, outcome, label_seq, error FROM pair
"""

STATUS_ROWS_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, error, completed, utterance_no, confidence, start_s, end_s, text FROM st
"""

SELECT_MODE_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, utterance_no,
    json_extract_string(r0, '$.final') = 'true' AS is_final,
    json_extract_string(a0, '$.transcript') AS text, CAST(NULL AS VARCHAR) AS error, false AS completed
FROM res WHERE json_extract_string(r0, '$.final') = 'true'
UNION ALL
SELECT conversation_id, seq, utterance_no, false, text, error, completed FROM st
"""

ALIGN_SPEAKERS_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, CAST(word_no AS INTEGER) AS word_no,
    CASE WHEN labels IS NULL THEN NULL WHEN hit IS NULL THEN -1
         ELSE CAST(json_extract(labels[hit], '$.speaker') AS INTEGER) END AS speaker,
    CASE WHEN labels IS NULL THEN NULL WHEN hit IS NULL THEN -1.0
         ELSE CAST(json_extract(labels[hit], '$.confidence') AS DOUBLE) END AS speaker_confidence
FROM wm
"""

SPEAKER_UPDATES_SQL = REPLY_FLOW_CTE + """,
lb AS (
    SELECT conversation_id, seq, i AS label_no, labels[i + 1] AS l
    FROM pair, unnest(range(len(labels))) AS u(i)
    WHERE labels IS NOT NULL
)
SELECT conversation_id, seq, CAST(label_no AS INTEGER) AS label_no,
    CAST(json_extract(l, '$.from') AS DOUBLE) AS start_s,
    CAST(json_extract(l, '$.speaker') AS INTEGER) AS speaker,
    CAST(json_extract(l, '$.confidence') AS DOUBLE) AS confidence
FROM lb
WHERE NOT EXISTS (
    SELECT 1 FROM wm WHERE wm.conversation_id = lb.conversation_id AND wm.seq = lb.seq
        AND wm.hit = lb.label_no + 1)
"""

SUPPRESS_FALSE_COMPLETIONS_SQL = REPLY_FLOW_CTE + """,
rr AS (
    SELECT conversation_id, seq, false AS completed, error FROM pair
    UNION ALL
    SELECT conversation_id, seq, completed, error FROM st
),
fl AS (
    SELECT *,
        coalesce(lag(error IS NOT NULL AND NOT completed) OVER (
            PARTITION BY conversation_id ORDER BY seq, completed), false) AS prev_open_error
    FROM rr
)
SELECT conversation_id, seq, completed, error FROM fl
WHERE NOT (completed AND (error IS NOT NULL OR prev_open_error))
"""

FINAL_UTTERANCES_SQL = REPLY_FLOW_CTE + """
SELECT call_id, channel, conversation_id, seq, call_start, ts, latency_s, utterance_no, text FROM fu
"""

SPLIT_CHANNELS_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, channel, CASE WHEN channel = 1 THEN 1 ELSE 2 END AS output FROM fu
"""

DROP_CONTROL_ROWS_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, completed, error FROM rl
WHERE NOT (completed AND error IS NULL)
  AND NOT (utterance_no = 0 AND text = '' AND error IS NULL AND NOT is_final)
"""

RECEPTION_LATENCY_SQL = REPLY_FLOW_CTE + """
SELECT rl.conversation_id, rl.seq, rl.completed, rl.ts,
    CAST(floor((epoch_us(rl.ts) - epoch_us(fr.call_start)) / 1e6) AS BIGINT) AS latency_s
FROM rl JOIN first_reply fr ON rl.conversation_id = fr.conversation_id
"""

CALL_TRANSCRIPT_SQL = REPLY_FLOW_CTE + """,
t AS (
    SELECT call_id, channel, seq, start_s,
        regexp_replace(text, '^[\\s\\v\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\v\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS text
    FROM fu WHERE channel IN (1, 2)
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY start_s, channel, seq) AS turn_no,
    CASE WHEN channel = 1 THEN 'customer' ELSE 'agent' END AS party, start_s, text
FROM t WHERE length(text) > 0
"""

SPEAKER_TALK_TIME_SQL = REPLY_FLOW_CTE + """,
ww AS (
    SELECT wm.conversation_id, wm.seq, wm.word_no,
        CASE WHEN wm.labels IS NULL THEN NULL WHEN wm.hit IS NULL THEN -1
             ELSE CAST(json_extract(wm.labels[wm.hit], '$.speaker') AS INTEGER) END AS speaker,
        CAST(json_extract_string(p.tl[wm.word_no + 1], '$[1]') AS DOUBLE) AS start_s,
        CAST(json_extract_string(p.tl[wm.word_no + 1], '$[2]') AS DOUBLE) AS end_s,
        CAST(json_extract_string(p.cl[wm.word_no + 1], '$[1]') AS DOUBLE) AS confidence
    FROM wm JOIN (
        SELECT conversation_id, seq,
            json_extract(j, '$.results[0].alternatives[0].timestamps[*]') AS tl,
            json_extract(j, '$.results[0].alternatives[0].word_confidence[*]') AS cl
        FROM pair) p ON wm.conversation_id = p.conversation_id AND wm.seq = p.seq
)
SELECT conversation_id, speaker, count(*) AS words, sum(end_s - start_s) AS talk_s,
    avg(confidence) AS mean_confidence
FROM ww GROUP BY conversation_id, speaker
"""

LOW_CONFIDENCE_UTTERANCES_SQL = REPLY_KINDS_CTE + """,
u AS (
    SELECT conversation_id, seq,
        coalesce(CAST(json_extract(a0, '$.confidence') AS DOUBLE), -1.0) AS confidence,
        json_extract_string(a0, '$.transcript') AS text,
        json_extract(a0, '$.timestamps[*]') AS tl,
        json_extract(a0, '$.word_confidence[*]') AS cl
    FROM res WHERE json_extract_string(r0, '$.final') = 'true'
),
w AS (
    SELECT conversation_id, seq, i AS word_no, json_extract_string(tl[i + 1], '$[0]') AS word,
        CAST(json_extract_string(cl[i + 1], '$[1]') AS DOUBLE) AS c
    FROM u, unnest(range(len(tl))) AS x(i)
),
weakest AS (
    SELECT conversation_id, seq, word FROM w WHERE c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conversation_id, seq ORDER BY c, word_no) = 1
)
SELECT u.conversation_id, u.seq, u.confidence, u.text, weakest.word AS weakest_word
FROM u LEFT JOIN weakest ON u.conversation_id = weakest.conversation_id AND u.seq = weakest.seq
WHERE u.confidence >= 0 AND u.confidence < 0.6
"""

SPEECH_GAPS_SQL = REPLY_KINDS_CTE + """,
du AS (
    SELECT conversation_id, seq,
        coalesce(CAST(json_extract_string(a0, '$.timestamps[0][1]') AS DOUBLE), 0.0) AS start_s,
        coalesce(CAST(json_extract_string(a0, '$.timestamps[#-1][2]') AS DOUBLE), 0.0) AS end_s
    FROM res WHERE json_extract_string(r0, '$.final') = 'true'
)
SELECT conversation_id, seq, start_s,
    start_s - lag(end_s) OVER (PARTITION BY conversation_id ORDER BY start_s, seq) AS gap_s
FROM du WHERE start_s > 0 OR end_s > 0
"""

TRANSCRIPT_REPORT_SQL = REPLY_FLOW_CTE + """
SELECT conversation_id, seq, completed,
    CASE WHEN error IS NOT NULL THEN 'ERROR: ' || error
         WHEN completed THEN 'COMPLETED'
         ELSE CAST(utterance_no AS VARCHAR) || ': ' || coalesce(text, '') END AS line
FROM rl
"""

#: Result rows after dropping error-caused completions, with number, flag and text.
SUPPRESSED_RESULTS_SQL = REPLY_FLOW_CTE + """,
fl AS (
    SELECT *,
        coalesce(lag(error IS NOT NULL AND NOT completed) OVER (
            PARTITION BY conversation_id ORDER BY seq, completed), false) AS prev_open_error
    FROM rl
)
SELECT conversation_id, seq, utterance_no, is_final, text, error, completed FROM fl
WHERE NOT (completed AND (error IS NOT NULL OR prev_open_error))
"""

#: Final utterance rows written per call, as ``write_results`` reports them.
RESULT_ROWS_PER_CALL_SQL = REPLY_FLOW_CTE + """
SELECT call_id, 0 AS channel, count(*) AS rows FROM fu GROUP BY call_id
"""
