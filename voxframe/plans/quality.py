"""Jobs that look for calls, agents and words that need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..operators.live import leg_conversations
from ..runtime import cut
from ..sources.tables import read_table
from .gateway import GATEWAY_LEGS_CTE
from .live import LIVE_CTE


def reconcile_transcription(spark: SparkSession, folder: str) -> DataFrame:
    """Call legs whose audio was not, or only partly, transcribed, and replies that belong to no call."""
    frames, replies = read_table(spark, folder, "gateway_frames"), read_table(spark, folder, "live_replies")
    return Q.reconcile_transcription(frames, replies, cut(leg_conversations(frames)))


def agent_response_report(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each agent answers when the customer stops speaking, and how often the agent interrupts."""
    legs = cut(leg_conversations(read_table(spark, folder, "gateway_frames")))
    return Q.agent_response_report(legs, read_table(spark, folder, "live_replies"))


def call_audio_health(spark: SparkSession, folder: str) -> DataFrame:
    """Loudness, gaps, muted time and clipping of every leg, to find one-way, broken and distorted calls."""
    return Q.call_audio_health(read_table(spark, folder, "gateway_frames"))


def confused_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the recognizer mixes up, to decide what a customized language model must learn."""
    return Q.confused_words(read_table(spark, folder, "stt_replies"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

RECONCILE_SQL = LIVE_CTE + """,
sent AS (SELECT conn_id, sum(octet_length(speech)) / 8000 AS audio_s FROM pk GROUP BY conn_id),
ids AS (SELECT conversation_id FROM lc UNION SELECT conversation_id FROM live_replies)
SELECT conversation_id, conn_id, audio_s,
    CASE WHEN conn_id IS NULL THEN 'no_call'
         WHEN NOT EXISTS (SELECT 1 FROM live_replies r WHERE r.conversation_id = ids.conversation_id) THEN 'no_replies'
         WHEN EXISTS (SELECT 1 FROM sup WHERE sup.conversation_id = ids.conversation_id AND error IS NOT NULL) THEN 'failed'
         WHEN EXISTS (SELECT 1 FROM sup WHERE sup.conversation_id = ids.conversation_id AND completed) THEN 'completed'
         ELSE 'unfinished' END AS status,
    (SELECT count(*) FROM sup WHERE sup.conversation_id = ids.conversation_id AND is_final) AS utterances
FROM ids LEFT JOIN lc USING (conversation_id) LEFT JOIN sent USING (conn_id)
"""

AGENT_RESPONSE_SQL = LIVE_CTE + """,
tw AS (
    SELECT * FROM (
        SELECT lc.call_id, lc.conn_id, lc.is_customer, lw.seq, lw.word_no, epoch_us(lc.first_speech_at) + CAST(round(start_s * 1e6) AS BIGINT) AS b,
            epoch_us(lc.first_speech_at) + CAST(round(end_s * 1e6) AS BIGINT) AS e
        FROM lw JOIN lc ON lw.conversation_id = lc.conversation_id
    ) WHERE e > b
),
spoken AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY b, NOT is_customer, conn_id, seq, word_no) AS i FROM tw),
turns AS (
    SELECT a.conn_id, a.b - (SELECT max(e) FROM spoken c WHERE c.call_id = a.call_id AND c.is_customer AND c.i < a.i) AS delay
    FROM spoken a JOIN spoken p ON p.call_id = a.call_id AND p.i = a.i - 1 WHERE p.is_customer AND NOT a.is_customer
)
SELECT participant_uri AS agent, CAST(call_start AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT call_id) AS calls,
    count(*) FILTER (WHERE delay >= 0) AS responses, avg(delay) FILTER (WHERE delay >= 0) / 1e6 AS mean_delay_s,
    count(*) FILTER (WHERE delay < 0) AS interruptions
FROM lc LEFT JOIN turns ON lc.conn_id = turns.conn_id WHERE NOT is_customer GROUP BY ALL
"""

#: All columns but those that need decoded samples.
AUDIO_HEALTH_SQL = GATEWAY_LEGS_CTE + """,
gaps AS (SELECT conn_id, octet_length(speech) AS n, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY conn_id ORDER BY ts) AS gap FROM pk)
SELECT legs.conn_id, legs.session_id, any_value(cc.call_id) AS call_id, legs.is_customer, coalesce(sum(n), 0) / 8000 AS audio_s,
    CASE WHEN count(n) > 0 THEN coalesce(max(gap), 0) / 1e6 END AS longest_gap_s
FROM legs LEFT JOIN cc ON legs.conn_id = cc.conn_id LEFT JOIN gaps ON legs.conn_id = gaps.conn_id
GROUP BY legs.conn_id, legs.session_id, legs.is_customer
"""
