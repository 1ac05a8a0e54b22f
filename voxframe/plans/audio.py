"""Jobs over audio files (``audio_files``) and the raw blob feed (``blob_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audio as A
from ..sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audio_files")


def scan_audio(spark: SparkSession, folder: str, glob: str = "*.wav") -> DataFrame:
    """Matching audio files numbered in path order."""
    return A.scan_audio(_files(spark, folder), glob)


def screen_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and non-audio files marked, audio format and bytes given."""
    return A.screen_audio(_files(spark, folder))


def load_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of the audio files named by the reply log's file conversations."""
    manifest = (
        read_table(spark, folder, "stt_replies")
        .filter(F.col("conversation_id").startswith("/"))
        .select(F.col("conversation_id").alias("path"))
    )
    return A.load_audio(manifest, _files(spark, folder))


def chunk_audio(spark: SparkSession, folder: str, size: int = 512, glob: str = "*.wav") -> DataFrame:
    """Fixed-size chunks and an end marker per listed file."""
    return A.chunk_audio(_files(spark, folder), size, glob)


def segment_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations of the raw blob feed."""
    return A.segment_conversations(read_table(spark, folder, "blob_feed"))


def decode_audio(spark: SparkSession, folder: str, to: str = "int16") -> DataFrame:
    """Per-file sample summary of decodable audio."""
    return A.decode_audio(_files(spark, folder), to)


def import_stereo_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Stereo call recordings split into agent and customer mu-law legs."""
    return A.import_stereo_calls(_files(spark, folder))


# Reference SQL (DuckDB dialect) over the raw ``audio_files`` and
# ``blob_feed`` tables, stating what the jobs above return.  Tests compare each
# job with its statement.

#: Blob feed split into conversations (``segs``).
FEED_CONVERSATIONS_CTE = """
WITH b AS (
    SELECT DISTINCT ON (feed_id, seq) feed_id, seq, ts, is_marker,
        CASE WHEN is_marker THEN 'marker'
             WHEN coalesce(octet_length(speech), 0) = 0 THEN 'empty'
             ELSE 'blob' END AS role,
        coalesce(octet_length(speech), 0) AS n
    FROM blob_feed
),
g AS (
    SELECT *, coalesce(count(*) FILTER (WHERE role <> 'blob') OVER (
        PARTITION BY feed_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp
    FROM b
),
runs AS (
    SELECT feed_id, grp,
        count(*) FILTER (WHERE role = 'blob') AS n_blobs,
        coalesce(sum(n) FILTER (WHERE role = 'blob'), 0) AS n_bytes,
        min(seq) FILTER (WHERE role <> 'marker') AS first_seq,
        max(seq) FILTER (WHERE role <> 'marker') AS last_seq,
        max(role) FILTER (WHERE role <> 'blob') AS ended_by,
        min(ts) FILTER (WHERE role <> 'marker') AS first_ts
    FROM g GROUP BY feed_id, grp
),
segs AS (
    SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY grp) AS conversation_no,
        first_seq, last_seq, n_blobs, n_bytes,
        CASE ended_by WHEN 'empty' THEN 'empty_blob' WHEN 'marker' THEN 'marker' ELSE 'end_of_feed' END AS end_kind,
        first_ts
    FROM runs WHERE n_blobs > 0 OR ended_by = 'empty'
)
"""

SEGMENT_CONVERSATIONS_SQL = FEED_CONVERSATIONS_CTE + """
SELECT feed_id, conversation_no, first_seq, last_seq, n_blobs, n_bytes, end_kind FROM segs
"""

SCAN_AUDIO_SQL = """
SELECT path, row_number() OVER (ORDER BY path) AS file_no, length
FROM audio_files
WHERE regexp_extract(path, '[^/]*$') GLOB '*.wav' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
"""

LOAD_AUDIO_SQL = """
WITH m AS (SELECT DISTINCT conversation_id AS path FROM stt_replies WHERE starts_with(conversation_id, '/'))
SELECT m.path, a.content AS speech,
    CASE WHEN a.path IS NULL THEN 'file not found: ' || m.path END AS error
FROM m LEFT JOIN audio_files a ON a.path = m.path
"""

CHUNK_AUDIO_SQL = """
WITH fl AS (
    SELECT path, hex(content) AS x, CAST(ceil(octet_length(content) / 512) AS BIGINT) AS nc
    FROM audio_files
    WHERE regexp_extract(path, '[^/]*$') GLOB '*.wav' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
      AND octet_length(content) > 0
)
SELECT path, i + 1 AS chunk_no,
    CASE WHEN i < nc THEN unhex(substring(x, i * 1024 + 1, 1024)) END AS chunk,
    i = nc AS is_marker
FROM fl, unnest(range(nc + 1)) AS u(i)
"""

WATCH_FILES_SQL = """
SELECT path, 'audio' AS kind, modification_time FROM audio_files
WHERE regexp_extract(path, '[^/]*$') GLOB '*.wav' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
UNION ALL
SELECT path, 'replay', modification_time FROM recording_files
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.process-mulaw')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
"""

SCREEN_AUDIO_SQL = """
WITH RECURSIVE h AS (
    SELECT path, length, octet_length(content) AS n, hex(content) AS x,
        regexp_extract(path, '[^/]*$') AS name
    FROM audio_files
),
riff AS (
    SELECT * FROM h WHERE n >= 12 AND substr(x, 1, 8) = '52494646' AND substr(x, 17, 8) = '57415645'
),
ck(path, pos, cid, size) AS (
    SELECT path, 12, substr(x, 25, 8),
        CAST(('0x' || substr(x, 39, 2) || substr(x, 37, 2) || substr(x, 35, 2) || substr(x, 33, 2)) AS BIGINT)
    FROM riff WHERE n >= 20
    UNION ALL
    SELECT ck.path, nxt.p, substr(r.x, 2 * nxt.p + 1, 8),
        CAST(('0x' || substr(r.x, 2 * nxt.p + 15, 2) || substr(r.x, 2 * nxt.p + 13, 2)
              || substr(r.x, 2 * nxt.p + 11, 2) || substr(r.x, 2 * nxt.p + 9, 2)) AS BIGINT)
    FROM ck JOIN riff r ON r.path = ck.path,
        LATERAL (SELECT ck.pos + 8 + ck.size + (ck.size % 2) AS p) nxt
    WHERE ck.cid <> '64617461' AND nxt.p + 8 <= r.n
),
fmt AS (
    SELECT ck.path, arg_min(CAST(('0x' || substr(r.x, 2 * (ck.pos + 8) + 3, 2) || substr(r.x, 2 * (ck.pos + 8) + 1, 2)) AS INTEGER), ck.pos) AS code
    FROM ck JOIN riff r ON r.path = ck.path
    WHERE ck.cid = '666D7420' AND ck.pos + 8 + 16 <= r.n
    GROUP BY ck.path
),
dat AS (
    SELECT path, arg_min(size, pos) AS size FROM ck WHERE cid = '64617461' GROUP BY path
),
s AS (
    SELECT h.path, h.length,
        CASE WHEN h.length = 0 THEN 'empty'
             WHEN fmt.code = 7 THEN 'wav_mulaw'
             WHEN fmt.code = 1 THEN 'wav_pcm'
             WHEN fmt.code IS NOT NULL THEN 'wav_other'
             WHEN ends_with(h.name, '.ul') AND h.n > 0 THEN 'raw_mulaw'
             ELSE 'not_audio' END AS status,
        dat.size
    FROM h LEFT JOIN fmt ON fmt.path = h.path LEFT JOIN dat ON dat.path = h.path
)
SELECT path, status,
    CAST(CASE WHEN status LIKE 'wav_%' THEN coalesce(size, 0) WHEN status = 'raw_mulaw' THEN length ELSE 0 END AS BIGINT)
        AS audio_bytes
FROM s
"""
