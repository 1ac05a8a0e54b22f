"""Jobs over stored call recordings (``recording_files``) and live recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.spans import merged_spans
from ..operators import audio as A
from ..operators import calls as C
from ..operators import recordings as R
from ..runtime import materialize, run_folder
from ..sinks.recordings import stream_recordings, write_named_files
from ..sinks.recordings import write_recordings as _write
from ..sinks.tables import write_packets
from ..sources.tables import read_table, stored_table
from . import gateway

MERGED_COLUMNS = ["call_id", "channel", "fragment_no", "end_of_call", "bytes_so_far", "source"]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recording_files")


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded legs: metadata and raw mu-law bytes."""
    return R.read_recordings(_files(spark, folder))


def replayable_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Replay requests, accepted or with the files they miss."""
    return R.replayable_calls(_files(spark, folder))


def replay_packets(spark: SparkSession, folder: str, block: int = 31_457_280) -> DataFrame:
    """Accepted recordings as speech packets and end rows."""
    return R.replay_packets(_files(spark, folder), block)


def export_call_audio(spark: SparkSession, folder: str) -> DataFrame:
    """A WAV file per recorded leg."""
    return A.export_call_audio(R.read_recordings(_files(spark, folder)))


def silence_spans(spark: SparkSession, folder: str, spans=None) -> DataFrame:
    """Recorded legs with the given spans silenced.

    ``spans`` is a DataFrame or a list of ``(session_id, channel, start_s,
    end_s)``; none by default, which returns every leg unchanged.
    """
    if spans is None or isinstance(spans, list):
        spans = spark.createDataFrame(spans or [], "session_id string, channel int, start_s double, end_s double")
    return A.silence_spans(R.read_recordings(_files(spark, folder)), spans)


def silence_spans_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The spans to silence in recorded legs, from the requests: cut to the leg, merged where they overlap or touch.

    Rejected requests are stored with their reason below ``out`` (a fresh run folder by default).
    """
    spans = materialize(R.silence_request_spans(read_table(spark, folder, "silence_requests"), _files(spark, folder)), spark, "silence_requests")
    rejected = spans.where("reason is not null").select("request_id", "session_id", "channel", "reason")
    rejected.write.mode("append").parquet(f"{out or run_folder(spark, 'silence_spans')}/rejected")
    return merged_spans(spans.where("reason is null"), ["session_id", "channel"], "start_s", "end_s")


def mix_call_audio(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One WAV file per recorded call with both legs mixed.

    Writes the files below ``out`` (a fresh run folder by default), and beside them
    ``single_legs``: calls of which only one leg is readable.  Returns the files.
    """
    out = out or run_folder(spark, "mixed_calls")
    legs = R.read_recordings(_files(spark, folder))
    mixed = materialize(A.mix_call_audio(legs), spark, "mixed_calls")
    write_named_files(mixed.select(F.col("session_id").alias("call_id"), F.lit(0).alias("channel"), "file_name", F.col("wav").alias("content")), f"{out}/files")
    channels = legs.where("channel in (1, 2)").groupBy("session_id").agg(F.min("channel").alias("channel"), F.count("*").alias("n"))
    channels.where("n = 1").select("session_id", "channel").write.mode("append").parquet(f"{out}/single_legs")
    return mixed


def cancel_stuck_replays(spark: SparkSession, folder: str, max_age: float = 3600, as_of=None, out: str | None = None) -> DataFrame:
    """Replays cancelled because a leg of theirs can't be read, and the channels that this ends.

    Writes an end row for every such channel below ``out`` (a fresh run folder by default).
    """
    cancelled = materialize(R.stuck_replays(_files(spark, folder), max_age, as_of), spark, "stuck_replays")
    R.cancelled_ends(cancelled).write.mode("append").parquet(f"{out or run_folder(spark, 'cancelled_replays')}/ends")
    return cancelled


def _live_packets(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_call_packets(read_table(spark, folder, "gateway_frames"))


def _replayed(spark: SparkSession, folder: str, block: int) -> DataFrame:
    return R.replay_packets(_files(spark, folder), block).withColumn(
        "call_id", F.concat(F.col("session_id"), F.lit("#replay"))
    )


def merge_packet_feeds(live: DataFrame, replayed: DataFrame) -> DataFrame:
    """Union all of live and replayed packets, speech included, with a ``source`` column.

    Replayed packets have no connection, time or call start; those are null.
    """
    return live.select(*C.PACKET_COLUMNS, F.lit("live").alias("source")).unionByName(
        replayed.drop("session_id", "call_seq").withColumn("source", F.lit("replay")), allowMissingColumns=True
    )


def merge_feeds(spark: SparkSession, folder: str, block: int = 31_457_280) -> DataFrame:
    """Live and replayed packets in one feed."""
    return merge_packet_feeds(_live_packets(spark, folder), _replayed(spark, folder, block)).select(*MERGED_COLUMNS)


def replay_recordings(
    spark: SparkSession, folder: str, block: int = 31_457_280, out: str | None = None
) -> DataFrame:
    """The replay job: check requests, read and cut accepted recordings, merge into the feed.

    Rejected requests are written to ``<out>/rejected`` with what they miss;
    the merged feed is appended to the packet table ``<out>/packets``.  Requests
    already replayed there and packets already stored are left out, so running
    again adds only what is new.  Returns the whole packet table's feed columns.
    """
    out = out or run_folder(spark, "replay")
    rejected = R.replayable_calls(_files(spark, folder)).filter(~F.col("accepted"))
    known = stored_table(spark, f"{out}/rejected", rejected.schema)
    if known is not None:
        rejected = rejected.join(known, ["session_id", "missing"], "left_anti").select(rejected.columns)
    rejected.write.mode("append").parquet(f"{out}/rejected")

    live, replayed = _live_packets(spark, folder), _replayed(spark, folder, block)
    schema = merge_packet_feeds(live, replayed).schema
    stored = stored_table(spark, f"{out}/packets", schema)
    if stored is not None:
        packet = ["conn_id", "fragment_no", "end_of_call"]
        live = live.join(stored.filter("source = 'live'").select(packet), packet, "left_anti")
        replayed = replayed.join(stored.filter("source = 'replay'").select("call_id"), "call_id", "left_anti")
    write_packets(merge_packet_feeds(live, replayed), f"{out}/packets")
    return spark.read.schema(schema).parquet(f"{out}/packets").select(*MERGED_COLUMNS)


def _call_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Packets, speaking legs and call numbers of the live frame log."""
    parts = C.call_packets(read_table(spark, folder, "gateway_frames"))
    return parts["packets"], parts["call_legs"], C.numbered_calls(parts["call_legs"])


def assemble_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """One recording per speaking leg of the live calls."""
    return R.assemble_recordings(*_call_tables(spark, folder))


def write_recordings(
    spark: SparkSession, folder: str, out: str | None = None, layout: str = "files"
) -> DataFrame:
    """Recordings of the live calls stored as metadata JSON and raw audio per leg.

    Files are streamed, so a leg of any length can be written; the Parquet
    layout holds a leg in one value.  Returns ``file_name, length``.
    """
    out = out or run_folder(spark, "recordings")
    if layout == "files":
        return stream_recordings(*R.recorded_legs(*_call_tables(spark, folder)), out).select("file_name", "length")
    return _write(assemble_recordings(spark, folder), out, layout)


def record_calls(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The recording job: every live call leg stored as a recording; one row per leg.

    Packets stream into each leg's file in order (no leg is assembled in
    memory); the metadata files are written beside them.  Files go to ``out``
    (a fresh run folder by default); returns ``call_id, channel, n_bytes``.
    """
    written = stream_recordings(*R.recorded_legs(*_call_tables(spark, folder)), out or run_folder(spark, "recordings"))
    return written.filter(F.col("file_name").endswith("-mulaw.bin")).select(
        "call_id", "channel", F.col("length").alias("n_bytes")
    )


# Reference SQL (DuckDB dialect) over the raw ``recording_files`` (and
# ``gateway_frames``) tables, stating what the recording jobs above return.
# Tests compare each job with its statement.

#: Recorded legs (``rec``) and checked replay requests (``req``).
RECORDINGS_CTE = """
WITH rf AS (
    SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM recording_files
),
meta AS (
    SELECT regexp_extract(name, '^(.*)-([^-]+)-metadata\\.json$', 1) AS session_id,
        CAST(regexp_extract(name, '^(.*)-([^-]+)-metadata\\.json$', 2) AS INTEGER) AS channel,
        CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS j
    FROM rf
    WHERE regexp_matches(name, '^(.*)-([0-9]+)-metadata\\.json$')
),
okmeta AS (
    SELECT session_id, channel,
        CAST(json_extract(j, '$.callSequenceNumber') AS BIGINT) AS call_seq,
        json_extract_string(j, '$.isCustomerSpeechData') = 'true' AS is_customer,
        json_extract_string(j, '$.callerPhoneNumber') AS caller_number,
        json_extract_string(j, '$.agentPhoneNumber') AS agent_number,
        json_extract_string(j, '$.ciscoGuid') AS call_guid
    FROM meta
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND coalesce(json_type(j, '$.vgwSessionId'), 'NULL') <> 'NULL'
      AND coalesce(json_type(j, '$.callSequenceNumber'), 'NULL') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(j, '$.isCustomerSpeechData'), 'NULL') = 'BOOLEAN'
      AND coalesce(json_type(j, '$.vgwVoiceChannelNumber'), 'NULL') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(j, '$.callerPhoneNumber'), 'NULL') <> 'NULL'
      AND coalesce(json_type(j, '$.agentPhoneNumber'), 'NULL') <> 'NULL'
      AND coalesce(json_type(j, '$.ciscoGuid'), 'NULL') <> 'NULL'
),
bin AS (
    SELECT regexp_extract(name, '^(.*)-([^-]+)-mulaw\\.bin$', 1) AS session_id,
        CAST(regexp_extract(name, '^(.*)-([^-]+)-mulaw\\.bin$', 2) AS INTEGER) AS channel,
        content AS speech
    FROM rf
    WHERE regexp_matches(name, '^(.*)-([0-9]+)-mulaw\\.bin$')
),
rec AS (
    SELECT okmeta.*, bin.speech FROM okmeta JOIN bin USING (session_id, channel)
),
req AS (
    SELECT DISTINCT left(name, length(name) - 14) AS session_id FROM rf
    WHERE ends_with(name, '.process-mulaw') AND length(name) > 14
),
wanted AS (
    SELECT session_id, i AS pos,
        [session_id || '-1-metadata.json', session_id || '-1-mulaw.bin',
         session_id || '-2-metadata.json', session_id || '-2-mulaw.bin'][i] AS name
    FROM req, unnest(range(1, 5)) AS u(i)
),
chk AS (
    SELECT session_id,
        coalesce(list(name ORDER BY pos) FILTER (WHERE name NOT IN (SELECT name FROM rf)), []) AS missing
    FROM wanted GROUP BY session_id
)
"""

READ_RECORDINGS_SQL = RECORDINGS_CTE + """
SELECT session_id, channel, call_seq, is_customer, caller_number, agent_number, call_guid, speech FROM rec
"""

REPLAYABLE_CALLS_SQL = RECORDINGS_CTE + """
SELECT session_id, len(missing) = 0 AS accepted, missing FROM chk
"""

REPLAY_PACKETS_SQL = RECORDINGS_CTE + """,
chosen AS (
    SELECT rec.*, hex(speech) AS x, octet_length(speech) AS n,
        CAST(ceil(octet_length(speech) / 31457280) AS BIGINT) AS nb
    FROM rec
    WHERE session_id IN (SELECT session_id FROM chk WHERE len(missing) = 0)
      AND session_id IN (SELECT session_id FROM rec WHERE channel IN (1, 2)
                         GROUP BY session_id HAVING count(DISTINCT channel) = 2)
)
SELECT session_id, channel, i + 1 AS fragment_no,
    unhex(substring(x, i * 62914560 + 1, 62914560)) AS speech,
    least((i + 1) * 31457280, n) AS bytes_so_far, false AS end_of_call,
    is_customer, caller_number, agent_number, call_guid, call_seq
FROM chosen, unnest(range(nb)) AS u(i)
UNION ALL
SELECT session_id, channel, nb, ''::BLOB, n, true, is_customer, caller_number, agent_number, call_guid, call_seq
FROM chosen
"""

MERGE_FEEDS_SQL = gateway.PACKET_TABLE_CTE + """,
live AS (
    SELECT cc.call_id, cc.channel, a.fragment_no, a.end_of_call, CAST(a.bytes_so_far AS BIGINT) AS bytes_so_far
    FROM allr a JOIN cc ON cc.conn_id = a.conn_id
)""" + RECORDINGS_CTE.replace("WITH ", ",", 1) + """,
chosen AS (
    SELECT rec.*, CAST(ceil(octet_length(speech) / 31457280) AS BIGINT) AS nb, octet_length(speech) AS n
    FROM rec
    WHERE session_id IN (SELECT session_id FROM chk WHERE len(missing) = 0)
      AND session_id IN (SELECT session_id FROM rec WHERE channel IN (1, 2)
                         GROUP BY session_id HAVING count(DISTINCT channel) = 2)
)
SELECT call_id, channel, fragment_no, end_of_call, bytes_so_far, 'live' AS source FROM live
UNION ALL
SELECT session_id || '#replay', channel, i + 1, false, least((i + 1) * 31457280, n), 'replay'
FROM chosen, unnest(range(nb)) AS u(i)
UNION ALL
SELECT session_id || '#replay', channel, nb, true, n, 'replay' FROM chosen
"""

#: Live packets (``live``), global call numbers and the assembled recording of
#: each speaking leg (``recs``), the legs of a call numbered in the order they began to speak.
RECORDED_LEGS_CTE = gateway.PACKET_TABLE_CTE + """,
live AS (
    SELECT cc.call_id, n.channel, a.conn_id, cc.is_customer, a.speech, a.end_of_call, a.fragment_no,
        pa.caller_number, pa.agent_number, cc.call_guid
    FROM allr a
    JOIN cc ON cc.conn_id = a.conn_id
    JOIN (
        SELECT conn_id, CAST(row_number() OVER (PARTITION BY call_id ORDER BY first_speech_at, conn_id) AS INTEGER) AS channel
        FROM cc
    ) n ON n.conn_id = a.conn_id
    LEFT JOIN parties pa ON pa.conn_id = a.conn_id AND pa.fragment_no = a.fragment_no
        AND pa.end_of_call = a.end_of_call
),
numbers AS (
    SELECT call_id, row_number() OVER (ORDER BY call_start, call_id) AS call_seq
    FROM (SELECT DISTINCT call_id, call_start FROM cc)
),
firsts AS (
    SELECT call_id, channel, conn_id, is_customer, caller_number, agent_number, call_guid FROM live
    WHERE NOT end_of_call
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY fragment_no) = 1
),
joined AS (
    SELECT f.call_id, f.channel, unhex(string_agg(hex(l.speech), '' ORDER BY l.fragment_no)) AS speech
    FROM firsts f JOIN live l ON l.conn_id = f.conn_id AND NOT l.end_of_call
    GROUP BY f.call_id, f.channel
),
recs AS (
    SELECT f.call_id, f.channel, f.is_customer, f.caller_number, f.agent_number, f.call_guid,
        CAST(n.call_seq AS BIGINT) AS call_seq, j.speech, CAST(octet_length(j.speech) AS BIGINT) AS n_bytes
    FROM firsts f JOIN joined j USING (call_id, channel) LEFT JOIN numbers n USING (call_id)
)
"""

ASSEMBLE_RECORDINGS_SQL = RECORDED_LEGS_CTE + "SELECT * FROM recs"

#: Bytes stored per recorded leg.
RECORDED_LEG_SIZES_SQL = RECORDED_LEGS_CTE + "SELECT call_id, channel, n_bytes FROM recs"

#: The two files written per recorded leg, with their sizes.
RECORDING_FILE_SIZES_SQL = RECORDED_LEGS_CTE + """
SELECT call_id || '-' || CAST(channel AS VARCHAR) || '-metadata.json' AS file_name,
    CAST(octet_length(encode(CAST(json_object(
        'vgwSessionId', CASE WHEN regexp_matches(call_id, '^(.*)#[^#]*$')
                             THEN regexp_extract(call_id, '^(.*)#[^#]*$', 1) ELSE call_id END,
        'callSequenceNumber', coalesce(call_seq, 0),
        'isCustomerSpeechData', coalesce(is_customer, false),
        'vgwVoiceChannelNumber', channel,
        'callerPhoneNumber', coalesce(caller_number, ''),
        'agentPhoneNumber', coalesce(agent_number, ''),
        'ciscoGuid', coalesce(call_guid, '')) AS VARCHAR))) AS BIGINT) AS length
FROM recs
UNION ALL
SELECT call_id || '-' || CAST(channel AS VARCHAR) || '-mulaw.bin', n_bytes FROM recs
"""

EXPORT_CALL_AUDIO_SQL = RECORDINGS_CTE + """,
h AS (
    SELECT session_id, channel, speech, printf('%08X', octet_length(speech)) AS n_hex,
        printf('%08X', octet_length(speech) + 36) AS riff_hex
    FROM rec
)
SELECT session_id, channel, session_id || '-' || CAST(channel AS VARCHAR) || '.wav' AS file_name,
    unhex('52494646'
          || substr(riff_hex, 7, 2) || substr(riff_hex, 5, 2) || substr(riff_hex, 3, 2) || substr(riff_hex, 1, 2)
          || '57415645' || '666D7420' || '10000000' || '0700' || '0100' || '401F0000' || '401F0000'
          || '0100' || '0800' || '64617461'
          || substr(n_hex, 7, 2) || substr(n_hex, 5, 2) || substr(n_hex, 3, 2) || substr(n_hex, 1, 2)
          || hex(speech)) AS wav
FROM h
"""

#: Accepted replays with a leg that cannot be read, an hour after their request.
STUCK_REPLAYS_SQL = RECORDINGS_CTE + """,
asked AS (
    SELECT left(regexp_extract(path, '[^/]*$'), -14) AS session_id, min(modification_time) + INTERVAL 1 HOUR AS cancelled_at
    FROM recording_files WHERE ends_with(path, '.process-mulaw') GROUP BY ALL
)
SELECT chk.session_id, cancelled_at,
    coalesce((SELECT list(channel ORDER BY channel) FROM rec WHERE rec.session_id = chk.session_id AND octet_length(speech) > 0), []) AS ended_channels
FROM chk JOIN asked ON asked.session_id = chk.session_id
WHERE len(missing) = 0 AND cancelled_at <= (SELECT max(modification_time) FROM recording_files)
    AND (SELECT count(*) FROM rec WHERE rec.session_id = chk.session_id AND channel IN (1, 2)) < 2
"""
