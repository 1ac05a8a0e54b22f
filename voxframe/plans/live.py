"""Jobs over live calls and the recognizer's replies to them (``gateway_frames`` and ``live_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import live as L
from ..operators.audio import wav_from_mulaw
from ..operators.results import invalid_replies
from ..runtime import cut, materialize, run_folder
from ..sinks.recordings import write_named_files
from ..sources.tables import read_table
from .gateway import GATEWAY_LEGS_CTE
from .replies import REPLY_FLOW_CTE


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "gateway_frames"), read_table(spark, folder, "live_replies")


def recognizer_replies_for_live_calls(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What the recognizer made of every live call: utterances, errors and completions with their call.

    Below ``out`` (a fresh run folder by default) it writes the ``results`` by date and
    call, the ``invalid`` replies with a reason, and the ``unmatched`` conversations
    that belong to no leg.  Returns the written results.
    """
    frames, replies = _tables(spark, folder)
    out = out or run_folder(spark, "live_results")
    legs = cut(L.leg_conversations(frames))
    results = L.match_results(L.cleaned_results(replies), legs)
    results.withColumn("date", F.to_date("call_start")).repartition("date", "call_id").write.mode("append").partitionBy("date").parquet(f"{out}/results")
    invalid_replies(replies).write.mode("append").parquet(f"{out}/invalid")
    L.unmatched_conversations(replies, legs).write.mode("append").parquet(f"{out}/unmatched")
    return spark.read.schema(results.schema).parquet(f"{out}/results").select(*L.RESULT_COLUMNS)


def talk_over_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per call: how long the customer, the agent, both and nobody speak."""
    return L.talk_over_report(*_tables(spark, folder))


def redact_call_audio(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The audio of every speaking leg with spoken numbers of three or more digits silenced.

    The redacted packets are stored below ``out`` (a fresh run folder by default), in
    ``transcribed`` or, where the transcript is missing or not whole and numbers may
    remain, in ``unchecked``.  Returns one row per leg.
    """
    frames, replies = _tables(spark, folder)
    out = out or run_folder(spark, "redacted")
    legs = cut(L.leg_conversations(frames))
    transcribed = cut(L.transcribed_conversations(replies))
    packets = materialize(L.redacted_packets(frames, replies, legs), spark, "redacted_packets")
    safe = legs.join(transcribed, "conversation_id", "left_semi").select("conn_id")
    packets.join(safe, "conn_id", "left_semi").write.mode("append").parquet(f"{out}/transcribed")
    packets.join(safe, "conn_id", "left_anti").write.mode("append").parquet(f"{out}/unchecked")
    return L.redacted_legs(packets, legs, transcribed)


def utterance_clips(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One audio clip per final utterance of a live call, so that reviewers can compare sound and text.

    Writes a WAV file per clip below ``out`` (a fresh run folder by default), and beside
    them ``silent``: the utterances without audio.  Returns the clips.
    """
    frames, replies = _tables(spark, folder)
    out = out or run_folder(spark, "clips")
    clips = materialize(L.utterance_clips(frames, replies, cut(L.leg_conversations(frames))), spark, "utterance_clips")
    heard = F.octet_length("speech") > 0
    name = F.concat(F.url_encode("conversation_id"), F.lit("-"), F.col("seq").cast("string"), F.lit(".wav"))
    files = clips.where(heard).select(F.col("conversation_id").alias("call_id"), F.lit(0).alias("channel"), name.alias("file_name"), wav_from_mulaw("speech").alias("content"))
    write_named_files(files, f"{out}/files")
    clips.where(~heard).drop("speech").write.mode("append").parquet(f"{out}/silent")
    return clips


# Reference SQL (DuckDB dialect) stating what the jobs above return.

#: Legs with their conversation (``lc``) beside the reply flow over ``live_replies``.
LIVE_CTE = GATEWAY_LEGS_CTE + "," + REPLY_FLOW_CTE.replace("WITH ", "", 1).replace("stt_replies", "live_replies") + """,
lc AS (
    SELECT *, concat_ws('-', session_id, occurrence, channel, row_number() OVER (
        PARTITION BY call_id, channel ORDER BY first_speech_at, conn_id) - 1) AS conversation_id
    FROM cc
),
sup AS (
    SELECT * FROM (
        SELECT *, coalesce(lag(error IS NOT NULL AND NOT completed) OVER (
            PARTITION BY conversation_id ORDER BY seq, completed), false) AS after_error
        FROM rl
    ) WHERE NOT (completed AND (error IS NOT NULL OR after_error))
),
lw AS (
    SELECT conversation_id, seq, i AS word_no, json_extract_string(tl[i + 1], '$[0]') AS word,
        CAST(json_extract_string(tl[i + 1], '$[1]') AS DOUBLE) AS start_s,
        CAST(json_extract_string(tl[i + 1], '$[2]') AS DOUBLE) AS end_s
    FROM (SELECT *, json_extract(a0, '$.timestamps[*]') AS tl FROM res WHERE json_extract_string(r0, '$.final') = 'true'),
        unnest(range(len(tl))) AS u(i)
)
"""

LIVE_RESULTS_SQL = LIVE_CTE + """
SELECT sup.conversation_id, sup.seq, sup.completed, lc.call_id, lc.conn_id, lc.channel, lc.is_customer, lc.call_guid,
    lc.call_start, sup.ts, CAST(floor((epoch_us(sup.ts) - epoch_us(lc.call_start)) / 1e6) AS BIGINT) AS latency_s,
    sup.utterance_no, sup.text, sup.error
FROM sup JOIN lc ON sup.conversation_id = lc.conversation_id
"""

TALK_OVER_SQL = LIVE_CTE + """,
tw AS (
    SELECT * FROM (
        SELECT lc.call_id, lc.is_customer, epoch_us(lc.first_speech_at) + CAST(round(start_s * 1e6) AS BIGINT) AS b,
            epoch_us(lc.first_speech_at) + CAST(round(end_s * 1e6) AS BIGINT) AS e
        FROM lw JOIN lc ON lw.conversation_id = lc.conversation_id
    ) WHERE e > b
),
cuts AS (SELECT DISTINCT call_id, unnest([b, e]) AS t FROM tw),
pieces AS (SELECT call_id, t, lead(t) OVER (PARTITION BY call_id ORDER BY t) AS u FROM cuts),
who AS (
    SELECT call_id, u - t AS us,
        EXISTS (SELECT 1 FROM tw WHERE tw.call_id = pieces.call_id AND tw.is_customer AND tw.b <= t AND tw.e >= u) AS customer,
        EXISTS (SELECT 1 FROM tw WHERE tw.call_id = pieces.call_id AND NOT tw.is_customer AND tw.b <= t AND tw.e >= u) AS agent
    FROM pieces WHERE u IS NOT NULL
)
SELECT call_id, coalesce(sum(us) FILTER (WHERE customer), 0) / 1e6 AS customer_s, coalesce(sum(us) FILTER (WHERE agent), 0) / 1e6 AS agent_s,
    coalesce(sum(us) FILTER (WHERE customer AND agent), 0) / 1e6 AS both_s, coalesce(sum(us) FILTER (WHERE NOT customer AND NOT agent), 0) / 1e6 AS silent_s
FROM who GROUP BY call_id
"""
