"""Gateway frame log to call legs, speech packets and end-of-call signals.

A gateway connection carries one leg of a call.  Its first *valid* start
message names the session and the party; binary frames after it carry
8 kHz mu-law speech; a close frame ends the leg.  A ``stop`` message changes
nothing: only a close ends a leg.

Frames are keyed by ``(conn_id, seq)``; a frame delivered twice counts once.
Audio payloads are large, so every job here works on a payload-free
projection and only :func:`attach_speech` brings the bytes back, joining on
``(conn_id, seq)``, the partitioning the de-duplication already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import running_totals

#: Width of a ``seq`` range numbered as one unit; a bucket holds at most this many packets.
SEQ_BUCKET = 1 << 24

_START_FIELDS = {
    # output column: (JSON path inside the start message, variant type name, SQL type)
    "session_id": ("$.siprecMetadata.vgwSessionID", "STRING", "string"),
    "is_customer": ("$.siprecMetadata.vgwIsCaller", "BOOLEAN", "boolean"),
    "participant_uri": ("$.siprecMetadata.vgwParticipantURI", "STRING", "string"),
    "sip_call_id": ("$.siprecMetadata.vgwSIPCallID", "STRING", "string"),
    "tenant_id": ("$.siprecMetadata.vgwTenantID", "STRING", "string"),
    "sip_to_uri": ("$.siprecMetadata.vgwSIPToURI", "STRING", "string"),
    "call_guid": ("$.siprecMetadata.vgwSIPCustomInviteHeaders[\"Cisco-Guid\"]", "STRING", "string"),
}

LEG_COLUMNS = [
    "conn_id",
    "session_id",
    "is_customer",
    "participant_uri",
    "sip_call_id",
    "tenant_id",
    "sip_to_uri",
    "call_guid",
    "opened_at",
    "started_at",
    "first_speech_at",
    "closed_at",
]


def _typed(var: str, path: str, vtype: str, sqltype: str) -> Column:
    """Value at ``path`` of variant column ``var`` if its JSON type is ``vtype``, else null."""
    node = f"variant_get({var}, '{path}', 'variant')"
    return F.when(
        F.expr(f"schema_of_variant({node})") == F.lit(vtype),
        F.expr(f"variant_get({var}, '{path}', '{sqltype}')"),
    )


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per ``(conn_id, seq)``; repeated deliveries are identical copies."""
    return frames.dropDuplicates(["conn_id", "seq"])


def frame_meta(frames: DataFrame) -> DataFrame:
    """Payload-free view of a frame log: the payload is reduced to its byte length."""
    return frames.select(
        "conn_id",
        "seq",
        "ts",
        "kind",
        "text",
        F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def valid_starts(meta: DataFrame) -> DataFrame:
    """First valid start message of each connection, with its metadata.

    A valid start is a text frame whose JSON object has ``action`` exactly
    ``start``, a non-empty string session id and a boolean caller flag.  Empty
    strings in the other fields become null; values are otherwise kept as sent.
    """
    parsed = meta.filter(F.col("kind") == "text").select(
        "conn_id", "seq", "ts", F.expr("try_parse_json(text)").alias("_v")
    )
    fields = {k: _typed("_v", *spec) for k, spec in _START_FIELDS.items()}
    action = _typed("_v", "$.action", "STRING", "string")
    cand = parsed.select(
        "conn_id",
        "seq",
        "ts",
        action.alias("_action"),
        *[
            (c if k == "is_customer" else F.nullif(c, F.lit(""))).alias(k)
            for k, c in fields.items()
        ],
    ).filter(
        (F.col("_action") == "start")
        & F.col("session_id").isNotNull()
        & F.col("is_customer").isNotNull()
    )
    info = F.struct(
        F.col("seq").alias("start_seq"),
        F.col("ts").alias("started_at"),
        *[F.col(k) for k in _START_FIELDS],
    )
    first = cand.groupBy("conn_id").agg(F.min_by(info, F.col("seq")).alias("s"))
    return first.select("conn_id", "s.*")


def leg_table(meta: DataFrame) -> DataFrame:
    """Legs with their metadata and lifecycle times, plus ``start_seq``.

    ``meta`` is :func:`frame_meta` output; duplicates do not matter here since
    every figure is a minimum.
    """
    starts = valid_starts(meta)
    life = meta.groupBy("conn_id").agg(
        F.min(F.when(F.col("kind") == "open", F.col("ts"))).alias("opened_at"),
        F.min(F.when(F.col("kind") == "close", F.col("ts"))).alias("closed_at"),
    )
    speech = meta.filter((F.col("kind") == "binary") & (F.col("n_bytes") > 0)).select(
        "conn_id", "seq", "ts"
    )
    first_speech = (
        speech.join(starts.select("conn_id", "start_seq"), "conn_id")
        .filter(F.col("seq") > F.col("start_seq"))
        .groupBy("conn_id")
        .agg(F.min_by("ts", "seq").alias("first_speech_at"))
    )
    legs = starts.join(life, "conn_id", "left").join(first_speech, "conn_id", "left")
    return legs.select(*LEG_COLUMNS, "start_seq")


def parse_legs(frames: DataFrame) -> DataFrame:
    """One row per connection with a valid start: metadata and lifecycle times."""
    return leg_table(frame_meta(frames)).select(*LEG_COLUMNS)


def invalid_start_connections(frames: DataFrame) -> DataFrame:
    """Connections that tried to start (a text frame other than ``stop``) but never validly."""
    meta = frame_meta(frames)
    action = F.expr("variant_get(try_parse_json(text), '$.action', 'string')")
    tried = (
        meta.filter(F.col("kind") == "text")
        .filter(action.isNull() | (action != "stop"))
        .groupBy("conn_id")
        .agg(F.count(F.lit(1)).alias("n_start_attempts"), F.min("ts").alias("first_attempt_at"))
    )
    return tried.join(valid_starts(meta).select("conn_id"), "conn_id", "left_anti")


def packet_meta(meta: DataFrame, legs: DataFrame) -> DataFrame:
    """Payload-free speech packets: non-empty binary frames after the leg's start.

    ``meta`` must already be de-duplicated on ``(conn_id, seq)``.
    """
    return (
        meta.filter((F.col("kind") == "binary") & (F.col("n_bytes") > 0))
        .select("conn_id", "seq", "ts", "n_bytes")
        .join(legs.select("conn_id", "start_seq", "session_id", "is_customer"), "conn_id")
        .filter(F.col("seq") > F.col("start_seq"))
        .drop("start_seq")
    )


def attach_speech(rows: DataFrame, frames_deduped: DataFrame) -> DataFrame:
    """Bring the payload of each ``(conn_id, seq)`` back as ``speech``."""
    audio = frames_deduped.select("conn_id", "seq", F.col("payload").alias("speech"))
    return rows.join(audio, ["conn_id", "seq"], "inner")


def speech_packets(frames: DataFrame) -> DataFrame:
    """Speech frames of legs with a valid start, with the leg's session and party."""
    deduped = dedupe_frames(frames)
    meta = dedupe_frames(frame_meta(frames))
    legs = leg_table(frame_meta(frames))
    pk = packet_meta(meta, legs)
    return attach_speech(pk, deduped).select(
        "conn_id", "seq", "ts", "session_id", "is_customer", "speech"
    )


def with_running_counters(packets: DataFrame, length_col: str = "n_bytes") -> DataFrame:
    """Add ``fragment_no`` (from 1) and ``bytes_so_far`` (current packet included) per leg."""
    return running_totals(
        packets,
        partition_by=["conn_id"],
        order=[F.col("seq")],
        bucket=F.floor(F.col("seq") / SEQ_BUCKET),
        sums={"bytes_so_far": F.col(length_col)},
        count_as="fragment_no",
    )


def running_counters(frames: DataFrame) -> DataFrame:
    """Packet number and cumulative bytes of every speech packet, per leg in seq order."""
    meta = dedupe_frames(frame_meta(frames))
    legs = leg_table(frame_meta(frames))
    return with_running_counters(packet_meta(meta, legs)).select(
        "conn_id", "seq", "fragment_no", "bytes_so_far"
    )


def end_signals(legs: DataFrame) -> DataFrame:
    """One end row per leg that closed after sending speech."""
    return legs.filter(F.col("closed_at").isNotNull() & F.col("first_speech_at").isNotNull()).select(
        "conn_id", "session_id", "is_customer", F.col("closed_at").alias("ts")
    )


def end_of_call_signals(frames: DataFrame) -> DataFrame:
    """End-of-call rows of the frame log: closed legs that carried speech."""
    return end_signals(parse_legs(frames))
