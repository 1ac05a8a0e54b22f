"""Jobs over the gateway frame log (``gateway_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import legs as L
from ..runtime import run_folder
from ..sources.tables import read_table


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gateway_frames")


def latest_frame_time(spark: SparkSession, folder: str):
    """Time of the newest frame in the log: the default 'now' of as-of reports."""
    return _frames(spark, folder).agg(F.max("ts")).first()[0]


def parse_legs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per call leg with its start metadata and lifecycle times."""
    return L.parse_legs(_frames(spark, folder))


def speech_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Speech frames of validly started legs with the leg's session and party."""
    return L.speech_packets(_frames(spark, folder))


def running_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per-leg packet number and cumulative bytes."""
    return L.running_counters(_frames(spark, folder))


def end_of_call_signals(spark: SparkSession, folder: str) -> DataFrame:
    """One end row per closed leg that carried speech."""
    return L.end_of_call_signals(_frames(spark, folder))


def split_reused_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Call id per speaking leg; reused session ids start new calls."""
    return C.split_reused_sessions(L.parse_legs(_frames(spark, folder)))


def assign_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channel 1 for the first speaking leg of a call, 2 for the rest."""
    return C.assign_channels(L.parse_legs(_frames(spark, folder)))


def unify_call_start(spark: SparkSession, folder: str) -> DataFrame:
    """One call start (first speech) stamped on every leg of a call."""
    return C.unify_call_start(L.parse_legs(_frames(spark, folder)))


def number_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Global call sequence number in order of first speech."""
    return C.number_calls(L.parse_legs(_frames(spark, folder)))


def attach_party_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Caller and agent URI of each speech packet at its time."""
    return C.attach_party_numbers(_frames(spark, folder))


def complete_calls(spark: SparkSession, folder: str, signals_needed: int = 2) -> DataFrame:
    """One row per call, closed once its end signals arrived."""
    return C.complete_calls(_frames(spark, folder), signals_needed)


def expire_stale_calls(
    spark: SparkSession, folder: str, as_of=None, max_age: float = 10_800
) -> DataFrame:
    """Forced end rows for legs of calls open longer than ``max_age`` seconds at ``as_of``.

    ``as_of`` defaults to the time of the newest frame in the log.
    """
    if as_of is None:
        as_of = latest_frame_time(spark, folder)
    return C.expire_stale_calls(_frames(spark, folder), as_of, max_age)


def build_call_packets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The gateway job: validated, de-duplicated frames to the packets table.

    Writes the packets table partitioned by UTC call date to ``out`` (a fresh
    run folder by default), and beside it ``invalid_starts``: connections whose
    start messages were all invalid.  Returns the written packets table.
    """
    frames = _frames(spark, folder)
    out = out or run_folder(spark, "call_packets")
    packets = C.build_call_packets(frames)
    from ..sinks.tables import write_packets

    write_packets(packets, f"{out}/packets")
    L.invalid_start_connections(frames).write.mode("append").parquet(f"{out}/invalid_starts")
    return spark.read.parquet(f"{out}/packets").select(*C.PACKET_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw ``gateway_frames`` table, stating
# what the jobs above return.  Tests compare each job with its statement.

#: Frames de-duplicated, the first valid start per connection, and the legs.
GATEWAY_LEGS_CTE = """
WITH f AS (
    SELECT DISTINCT ON (conn_id, seq) * FROM gateway_frames
),
j AS (
    SELECT conn_id, seq, ts, text FROM f
    WHERE kind = 'text' AND json_valid(text) AND json_type(text) = 'OBJECT'
),
s AS (
    SELECT conn_id, seq, ts,
        CASE WHEN json_type(text, '$.action') = 'VARCHAR'
             THEN json_extract_string(text, '$.action') END AS action,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwSessionID') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwSessionID'), '') END AS session_id,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwIsCaller') = 'BOOLEAN'
             THEN json_extract_string(text, '$.siprecMetadata.vgwIsCaller') = 'true' END AS is_customer,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwParticipantURI') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwParticipantURI'), '') END AS participant_uri,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwSIPCallID') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwSIPCallID'), '') END AS sip_call_id,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwTenantID') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwTenantID'), '') END AS tenant_id,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwSIPToURI') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwSIPToURI'), '') END AS sip_to_uri,
        CASE WHEN json_type(text, '$.siprecMetadata.vgwSIPCustomInviteHeaders."Cisco-Guid"') = 'VARCHAR'
             THEN nullif(json_extract_string(text, '$.siprecMetadata.vgwSIPCustomInviteHeaders."Cisco-Guid"'), '') END AS call_guid
    FROM j
),
vstart AS (
    SELECT * FROM s
    WHERE action = 'start' AND session_id IS NOT NULL AND is_customer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY seq) = 1
),
pk AS (
    SELECT f.conn_id, f.seq, f.ts, vstart.session_id, vstart.is_customer, f.payload AS speech
    FROM f JOIN vstart ON f.conn_id = vstart.conn_id
    WHERE f.kind = 'binary' AND octet_length(f.payload) > 0 AND f.seq > vstart.seq
),
life AS (
    SELECT conn_id,
        min(ts) FILTER (WHERE kind = 'open') AS opened_at,
        min(ts) FILTER (WHERE kind = 'close') AS closed_at
    FROM f GROUP BY conn_id
),
fsp AS (
    SELECT conn_id, arg_min(ts, seq) AS first_speech_at FROM pk GROUP BY conn_id
),
legs AS (
    SELECT vstart.conn_id, vstart.session_id, vstart.is_customer, vstart.participant_uri, vstart.sip_call_id,
        vstart.tenant_id, vstart.sip_to_uri, vstart.call_guid, life.opened_at, vstart.ts AS started_at,
        fsp.first_speech_at, life.closed_at
    FROM vstart LEFT JOIN life ON vstart.conn_id = life.conn_id LEFT JOIN fsp ON vstart.conn_id = fsp.conn_id
),
sl AS (
    SELECT *,
        max(coalesce(closed_at, 'infinity'::TIMESTAMPTZ)) OVER (
            PARTITION BY session_id ORDER BY first_speech_at, conn_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev_end
    FROM legs WHERE first_speech_at IS NOT NULL
),
cl AS (
    SELECT *, session_id || '#' || occurrence AS call_id FROM (
        SELECT *, CAST(sum(CASE WHEN _prev_end IS NULL OR _prev_end < first_speech_at THEN 1 ELSE 0 END)
            OVER (PARTITION BY session_id ORDER BY first_speech_at, conn_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS occurrence
        FROM sl
    )
),
cc AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY call_id ORDER BY first_speech_at, conn_id) = 1
             THEN 1 ELSE 2 END AS channel,
        min(first_speech_at) OVER (PARTITION BY call_id) AS call_start
    FROM cl
)
"""

PARSE_LEGS_SQL = GATEWAY_LEGS_CTE + """
SELECT conn_id, session_id, is_customer, participant_uri, sip_call_id, tenant_id, sip_to_uri,
    call_guid, opened_at, started_at, first_speech_at, closed_at
FROM legs
"""

SPEECH_PACKETS_SQL = GATEWAY_LEGS_CTE + "SELECT * FROM pk"

RUNNING_COUNTERS_SQL = GATEWAY_LEGS_CTE + """
SELECT conn_id, seq,
    row_number() OVER w AS fragment_no,
    sum(octet_length(speech)) OVER w AS bytes_so_far
FROM pk
WINDOW w AS (PARTITION BY conn_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

END_OF_CALL_SIGNALS_SQL = GATEWAY_LEGS_CTE + """
SELECT conn_id, session_id, is_customer, closed_at AS ts
FROM legs
WHERE closed_at IS NOT NULL AND conn_id IN (SELECT conn_id FROM pk)
"""

SPLIT_REUSED_SESSIONS_SQL = GATEWAY_LEGS_CTE + "SELECT conn_id, session_id, occurrence, call_id FROM cl"

ASSIGN_CHANNELS_SQL = GATEWAY_LEGS_CTE + "SELECT conn_id, call_id, channel FROM cc"

UNIFY_CALL_START_SQL = GATEWAY_LEGS_CTE + "SELECT conn_id, call_id, call_start FROM cc"

NUMBER_CALLS_SQL = GATEWAY_LEGS_CTE + """
SELECT call_id, call_start, row_number() OVER (ORDER BY call_start, call_id) AS call_seq
FROM (SELECT DISTINCT call_id, call_start FROM cc)
"""

ATTACH_PARTY_NUMBERS_SQL = GATEWAY_LEGS_CTE + """,
cand AS (
    SELECT p.conn_id, p.seq, o.is_customer AS cust, o.participant_uri,
        row_number() OVER (PARTITION BY p.conn_id, p.seq, o.is_customer
                           ORDER BY o.started_at DESC, o.conn_id DESC) AS rk
    FROM pk p
    JOIN cl me ON me.conn_id = p.conn_id
    JOIN cl o ON o.call_id = me.call_id
    WHERE o.started_at <= p.ts AND (o.closed_at IS NULL OR o.closed_at >= p.ts)
)
SELECT p.conn_id, p.seq,
    max(c.participant_uri) FILTER (WHERE c.cust AND c.rk = 1) AS caller_number,
    max(c.participant_uri) FILTER (WHERE NOT c.cust AND c.rk = 1) AS agent_number
FROM pk p LEFT JOIN cand c ON c.conn_id = p.conn_id AND c.seq = p.seq
GROUP BY p.conn_id, p.seq
"""

#: Packet rows and end rows of every speaking leg (``allr``) with their party numbers (``parties``).
PACKET_TABLE_CTE = GATEWAY_LEGS_CTE + """,
prow AS (
    SELECT conn_id, seq, ts, false AS end_of_call, speech,
        row_number() OVER w AS fragment_no, sum(octet_length(speech)) OVER w AS bytes_so_far
    FROM pk
    WINDOW w AS (PARTITION BY conn_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
erow AS (
    SELECT legs.conn_id, CAST(NULL AS BIGINT) AS seq, legs.closed_at AS ts, true AS end_of_call,
        ''::BLOB AS speech, t.n AS fragment_no, t.b AS bytes_so_far
    FROM legs JOIN (
        SELECT conn_id, count(*) AS n, sum(octet_length(speech)) AS b FROM pk GROUP BY conn_id
    ) t ON t.conn_id = legs.conn_id
    WHERE legs.closed_at IS NOT NULL
),
allr AS (SELECT * FROM prow UNION ALL SELECT * FROM erow),
cand AS (
    SELECT a.conn_id, a.fragment_no, a.end_of_call, o.is_customer AS cust, o.participant_uri,
        row_number() OVER (PARTITION BY a.conn_id, a.fragment_no, a.end_of_call, o.is_customer
                           ORDER BY o.started_at DESC, o.conn_id DESC) AS rk
    FROM allr a
    JOIN cl me ON me.conn_id = a.conn_id
    JOIN cl o ON o.call_id = me.call_id
    WHERE o.started_at <= a.ts AND (o.closed_at IS NULL OR o.closed_at >= a.ts)
),
parties AS (
    SELECT conn_id, fragment_no, end_of_call,
        max(participant_uri) FILTER (WHERE cust AND rk = 1) AS caller_number,
        max(participant_uri) FILTER (WHERE NOT cust AND rk = 1) AS agent_number
    FROM cand GROUP BY conn_id, fragment_no, end_of_call
)
"""

BUILD_CALL_PACKETS_SQL = PACKET_TABLE_CTE + """
SELECT cc.call_id, cc.channel, a.conn_id, cc.is_customer, a.ts, a.speech, a.end_of_call,
    a.fragment_no, CAST(a.bytes_so_far AS BIGINT) AS bytes_so_far,
    pa.caller_number, pa.agent_number, cc.call_guid, cc.call_start
FROM allr a
JOIN cc ON cc.conn_id = a.conn_id
LEFT JOIN parties pa ON pa.conn_id = a.conn_id AND pa.fragment_no = a.fragment_no
    AND pa.end_of_call = a.end_of_call
"""

#: Packet and end rows with the frame's seq (null on end rows) and the leg's session, without call columns.
PACKET_ROWS_SQL = PACKET_TABLE_CTE + """
SELECT a.conn_id, a.seq, a.ts, cc.session_id, cc.is_customer, a.speech, a.end_of_call,
    a.fragment_no, CAST(a.bytes_so_far AS BIGINT) AS bytes_so_far,
    pa.caller_number, pa.agent_number, cc.call_guid
FROM allr a
JOIN cc ON cc.conn_id = a.conn_id
LEFT JOIN parties pa ON pa.conn_id = a.conn_id AND pa.fragment_no = a.fragment_no
    AND pa.end_of_call = a.end_of_call
"""

