"""Legs to calls: reused sessions, channels, call start, party numbers, completion.

A call is the set of speaking legs that share a session id while at least one
of them is open; an id seen again after all its legs closed starts a new call
(``call_id`` is ``<session>#<occurrence>``).  The first leg to speak is
channel 1 and any later leg channel 2, whoever is the customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import global_row_number
from ..functions.timecols import MICROS_PER_SECOND, add_seconds, bucket_of
from .legs import (
    attach_speech,
    dedupe_frames,
    end_signals,
    frame_meta,
    leg_table,
    packet_meta,
    with_running_counters,
)

#: Stand-in for "never closes" when comparing close times.
def _never() -> Column:
    return F.lit(_dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc)).cast("timestamp")


def call_legs(legs: DataFrame) -> DataFrame:
    """Speaking legs with ``occurrence``, ``call_id``, ``channel`` and ``call_start``.

    Windows run per session id (a call never spans two ids); the channel and
    call-start windows are partitioned by ``(session_id, call_id)`` so they
    reuse the session partitioning instead of shuffling again.
    """
    speaking = legs.filter(F.col("first_speech_at").isNotNull())
    w_sess = Window.partitionBy("session_id").orderBy("first_speech_at", "conn_id")
    before = w_sess.rowsBetween(Window.unboundedPreceding, -1)
    prev_close = F.max(F.coalesce(F.col("closed_at"), _never())).over(before)
    flagged = speaking.withColumn(
        "_new_call",
        F.when(prev_close.isNull() | (prev_close < F.col("first_speech_at")), 1).otherwise(0),
    )
    numbered = flagged.withColumn(
        "occurrence",
        F.sum("_new_call").over(w_sess.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    ).withColumn("call_id", F.concat_ws("#", F.col("session_id"), F.col("occurrence").cast("string")))
    w_call = Window.partitionBy("session_id", "call_id")
    w_call_ord = w_call.orderBy("first_speech_at", "conn_id")
    return (
        numbered.withColumn(
            "channel", F.when(F.row_number().over(w_call_ord) == 1, 1).otherwise(2).cast("int")
        )
        .withColumn("call_start", F.min("first_speech_at").over(w_call))
        .drop("_new_call")
    )


def split_reused_sessions(legs: DataFrame) -> DataFrame:
    return call_legs(legs).select("conn_id", "session_id", "occurrence", "call_id")


def assign_channels(legs: DataFrame) -> DataFrame:
    return call_legs(legs).select("conn_id", "call_id", "channel")


def unify_call_start(legs: DataFrame) -> DataFrame:
    return call_legs(legs).select("conn_id", "call_id", "call_start")


def number_calls(legs: DataFrame) -> DataFrame:
    """Global call number from 1 in order of call start, ties by call id.

    Numbered per one-second bucket of ``call_start`` plus the count of all
    earlier buckets, so no single task orders every call.
    """
    return numbered_calls(call_legs(legs))


def numbered_calls(cl: DataFrame) -> DataFrame:
    """:func:`number_calls` over already derived call legs."""
    calls = cl.groupBy("call_id").agg(F.min("call_start").alias("call_start"))
    return global_row_number(
        calls,
        order=[F.col("call_start"), F.col("call_id")],
        buckets=[bucket_of("call_start", MICROS_PER_SECOND)],
        out="call_seq",
    ).select("call_id", "call_start", "call_seq")


#: Width of the time buckets of the interval joins behind party numbers (one hour).
PARTY_BUCKET_MICROS = 3600 * MICROS_PER_SECOND


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(PARTY_BUCKET_MICROS)).cast("long")


def _bucket_span(lo: Column, hi: Column) -> Column:
    """Every time bucket from the one of ``lo`` to the one of ``hi``, both included."""
    return F.sequence(_bucket(lo), _bucket(hi))


def party_timeline(cl: DataFrame) -> DataFrame:
    """Caller and agent URI of each call for every stretch of time they are constant.

    A leg counts for its party from ``started_at`` to ``closed_at`` (both
    included, forever if it never closes); among qualifying legs the latest
    ``started_at`` wins, ties by higher ``conn_id``.  The answer can change only
    at those instants, so the time line of a call is cut into the instants
    themselves and the open gaps between them.  Each piece has
    ``lo``/``hi`` bounds and ``lo_incl``/``hi_incl`` flags.

    Each piece is decided at one probe time, and only legs open at that time
    can qualify.  Legs are joined to probes on the call and the hour bucket of
    the probe, each leg listed in the buckets it spans (up to the call's last
    instant when it never closes), so a probe meets only the legs open around
    it, never every leg of its call.
    """
    legs = cl.select(
        "call_id", "conn_id", "is_customer", "started_at", "closed_at", "participant_uri"
    )
    points = (
        legs.select("call_id", F.col("started_at").alias("t"))
        .union(legs.filter(F.col("closed_at").isNotNull()).select("call_id", F.col("closed_at").alias("t")))
        .filter(F.col("t").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("call_id").orderBy("t")
    pts = points.withColumn("t_next", F.lead("t").over(w)).withColumn("t_first", F.min("t").over(Window.partitionBy("call_id")))
    instants = pts.select(
        "call_id", F.col("t").alias("lo"), F.col("t").alias("hi"),
        F.lit(True).alias("lo_incl"), F.lit(True).alias("hi_incl"), F.col("t").alias("probe_at"), F.lit(0).alias("probe_side"),
    )
    gaps = pts.select(
        "call_id", F.col("t").alias("lo"), F.col("t_next").alias("hi"),
        F.lit(False).alias("lo_incl"), F.lit(False).alias("hi_incl"), F.col("t").alias("probe_at"), F.lit(1).alias("probe_side"),
    )
    head = pts.filter(F.col("t") == F.col("t_first")).select(
        "call_id", F.lit(None).cast("timestamp").alias("lo"), F.col("t").alias("hi"),
        F.lit(False).alias("lo_incl"), F.lit(False).alias("hi_incl"), F.col("t").alias("probe_at"), F.lit(-1).alias("probe_side"),
    )
    pieces = instants.unionByName(gaps).unionByName(head).withColumn("bucket", _bucket(F.col("probe_at")))
    last = points.groupBy("call_id").agg(F.max("t").alias("t_last"))
    spread = legs.join(last, "call_id").select(
        "*", F.explode(_bucket_span(F.col("started_at"), F.coalesce(F.col("closed_at"), F.col("t_last")))).alias("bucket")
    ).drop("t_last")
    # A leg qualifies on a piece when its closed interval covers the piece:
    # instants test the instant itself; open gaps (t, t_next) test "just after t",
    # the head (-inf, t_first) tests "just before t_first".
    j = pieces.join(spread, ["call_id", "bucket"], "left")
    s, c, p = F.col("started_at"), F.col("closed_at"), F.col("probe_at")
    side = F.col("probe_side")
    covers = (
        ((side == 0) & (s <= p) & (c.isNull() | (c >= p)))
        | ((side == 1) & (s <= p) & (c.isNull() | (c > p)))
        | ((side == -1) & (s < p) & (c.isNull() | (c >= p)))
    )
    rank = F.struct(F.col("started_at"), F.col("conn_id"))
    agg = j.groupBy("call_id", "lo", "hi", "lo_incl", "hi_incl").agg(
        F.max_by(F.col("participant_uri"), F.when(covers & F.col("is_customer"), rank)).alias("caller_number"),
        F.max_by(F.col("participant_uri"), F.when(covers & ~F.col("is_customer"), rank)).alias("agent_number"),
    )
    return agg


def attach_party_numbers_to(rows: DataFrame, cl: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``caller_number`` and ``agent_number`` as known at ``ts_col`` to rows with ``call_id``."""
    return _attach_parties(rows, party_timeline(cl), ts_col)


def attach_party_numbers(frames: DataFrame) -> DataFrame:
    """Caller and agent URIs of every speech packet as known at the packet's time."""
    g = gateway_tables(frames)
    pk = packet_meta(g["meta"], g["legs"]).join(g["call_legs"].select("conn_id", "call_id"), "conn_id")
    return _attach_parties(pk, party_timeline_of(g)).select("conn_id", "seq", "caller_number", "agent_number")


def packet_totals(pk: DataFrame) -> DataFrame:
    """Packets and payload bytes per leg (map-side combined)."""
    return pk.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("n_packets"), F.sum("n_bytes").alias("n_bytes")
    )


def calls_from(cl: DataFrame, totals: DataFrame, signals_needed: int = 2) -> DataFrame:
    """One row per call from call legs and per-leg packet totals."""
    if signals_needed not in (1, 2):
        raise ValueError("signals_needed must be 1 or 2")
    j = cl.join(totals, "conn_id", "left")
    all_closed = F.count("closed_at") == F.count(F.lit(1))
    end = (
        F.when(all_closed, F.max("closed_at"))
        if signals_needed == 2
        else F.min("closed_at")
    )
    return j.groupBy("call_id").agg(
        F.first("session_id").alias("session_id"),
        F.min("call_start").alias("call_start"),
        end.alias("call_end"),
        F.count(F.lit(1)).cast("int").alias("n_legs"),
        F.coalesce(F.sum("n_packets"), F.lit(0)).cast("long").alias("n_packets"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def complete_calls(frames: DataFrame, signals_needed: int = 2) -> DataFrame:
    """One row per call with start, end (null while open), legs, packets and bytes."""
    g = gateway_tables(frames)
    totals = packet_totals(packet_meta(g["meta"], g["legs"]))
    return calls_from(g["call_legs"], totals, signals_needed).select(
        "call_id", "session_id", "call_start", "call_end", "n_legs", "n_packets", "n_bytes"
    )


def stale_legs(cl: DataFrame, as_of, max_age: float = 10_800) -> DataFrame:
    """End rows for the open speaking legs of calls open longer than ``max_age`` at ``as_of``."""
    if not max_age or max_age <= 0:
        return cl.limit(0).select(
            "conn_id", "call_id", "is_customer",
            F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("reason"),
        )
    as_of_c = F.lit(as_of).cast("timestamp") if not hasattr(as_of, "_jc") else as_of
    open_legs = cl.filter(F.col("closed_at").isNull() | (F.col("closed_at") > as_of_c))
    old_enough = F.unix_micros(F.col("opened_at")) <= F.unix_micros(as_of_c) - F.lit(int(max_age * MICROS_PER_SECOND))
    stale = open_legs.groupBy("call_id").agg(F.max(old_enough.cast("int")).alias("_stale")).filter("_stale = 1")
    return open_legs.join(stale.select("call_id"), "call_id", "left_semi").select(
        "conn_id", "call_id", "is_customer",
        add_seconds("opened_at", F.lit(float(max_age))).alias("ts"),
        F.lit("expired").alias("reason"),
    )


def expire_stale_calls(frames: DataFrame, as_of, max_age: float = 10_800) -> DataFrame:
    return stale_legs(call_legs(leg_table(frame_meta(frames))), as_of, max_age)


PACKET_COLUMNS = [
    "call_id", "channel", "conn_id", "is_customer", "ts", "speech", "end_of_call",
    "fragment_no", "bytes_so_far", "caller_number", "agent_number", "call_guid", "call_start",
]


def gateway_tables(frames: DataFrame, persist: bool = True) -> dict[str, DataFrame]:
    """The shared pieces of every gateway job, each computed once.

    ``deduped`` frames (one shuffle, payload included, for jobs that return
    audio), the payload-free ``meta`` (payloads become lengths before repeats
    are removed, so reports never shuffle audio), the per-connection ``legs`` and the speaking ``call_legs``.
    With ``persist`` the two small tables are checkpointed, so the
    frame-level plan reads them instead of re-deriving them in every branch.
    The party time line is built only by the jobs that need it
    (:func:`party_timeline_of`).
    """
    from ..runtime import cut

    keep = cut if persist else (lambda d: d)
    deduped = dedupe_frames(frames)
    meta = dedupe_frames(frame_meta(frames))
    legs = keep(leg_table(frame_meta(frames)))
    cl = keep(call_legs(legs))
    return {"deduped": deduped, "meta": meta, "legs": legs, "call_legs": cl, "persist": persist}


def party_timeline_of(tables: dict[str, DataFrame]) -> DataFrame:
    """The party time line of :func:`gateway_tables`' calls, checkpointed when they are."""
    from ..runtime import cut

    timeline = party_timeline(tables["call_legs"])
    return cut(timeline) if tables.get("persist", True) else timeline


def _attach_parties(rows: DataFrame, timeline: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Caller and agent URI of each row from the piece of its call's time line that holds its time.

    Bounded pieces are listed in every hour bucket they span and joined on
    ``(call_id, bucket)``, so a row meets only the few pieces of its own hour;
    the two unbounded pieces of a call (before its first instant, after its
    last) are joined on the call alone.  Each row falls in exactly one piece.
    This is a range join whose candidate pairs stay proportional to the rows,
    even for a call with very many legs or packets.
    """
    t = F.col(f"r.{ts_col}")
    lo, hi = F.col("tl.lo"), F.col("tl.hi")
    in_piece = (
        (lo.isNull() | F.when(F.col("tl.lo_incl"), t >= lo).otherwise(t > lo))
        & (hi.isNull() | F.when(F.col("tl.hi_incl"), t <= hi).otherwise(t < hi))
    )
    pieces = timeline.select("call_id", "lo", "hi", "lo_incl", "hi_incl", "caller_number", "agent_number")
    bounded = pieces.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(
        "*", F.explode(_bucket_span(F.col("lo"), F.col("hi"))).alias("bucket")
    ).alias("tl")
    open_ended = pieces.filter(F.col("lo").isNull() | F.col("hi").isNull()).alias("tl")
    r = rows.withColumn("_bucket", _bucket(F.col(ts_col)))
    r = r.alias("r")
    near = r.join(
        bounded, (F.col("r.call_id") == F.col("tl.call_id")) & (F.col("r._bucket") == F.col("tl.bucket")) & in_piece, "left"
    ).select("r.*", F.col("tl.lo_incl").isNotNull().alias("_hit"),
             F.col("tl.caller_number").alias("_c1"), F.col("tl.agent_number").alias("_a1")).alias("r")
    far = near.join(open_ended, (F.col("r.call_id") == F.col("tl.call_id")) & ~F.col("r._hit") & in_piece, "left")
    out = far.select(
        "r.*",
        F.when(F.col("r._hit"), F.col("r._c1")).otherwise(F.col("tl.caller_number")).alias("caller_number"),
        F.when(F.col("r._hit"), F.col("r._a1")).otherwise(F.col("tl.agent_number")).alias("agent_number"),
    )
    return out.drop("_bucket", "_hit", "_c1", "_a1")


def call_packets(frames: DataFrame, tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The whole gateway job; returns the packets table and its by-products.

    Keys: ``packets`` (speech rows plus one end row per closed speaking leg),
    ``legs``, ``call_legs`` and ``totals``.  The payload moves through one
    shuffle (the de-duplication); counters, calls and party numbers are
    computed on byte lengths and the payload is joined back on
    ``(conn_id, seq)`` at the end.
    """
    g = tables or gateway_tables(frames)
    legs, cl = g["legs"], g["call_legs"]
    pk = with_running_counters(packet_meta(g["meta"], legs))
    leg_cols = cl.select("conn_id", "call_id", "channel", "call_start", "call_guid")
    speech_rows = pk.join(leg_cols, "conn_id").select(
        "call_id", "channel", "conn_id", "is_customer", "ts", "seq",
        F.lit(False).alias("end_of_call"), "fragment_no", "bytes_so_far", "call_guid", "call_start",
    )
    totals = packet_totals(packet_meta(g["meta"], legs))
    ends = (
        end_signals(legs)
        .join(leg_cols, "conn_id")
        .join(totals, "conn_id")
        .select(
            "call_id", "channel", "conn_id", "is_customer", "ts",
            F.lit(None).cast("long").alias("seq"), F.lit(True).alias("end_of_call"),
            F.col("n_packets").cast("long").alias("fragment_no"),
            F.col("n_bytes").cast("long").alias("bytes_so_far"), "call_guid", "call_start",
        )
    )
    timeline = party_timeline_of(g)
    speech_part = attach_speech(_attach_parties(speech_rows, timeline), g["deduped"])
    end_part = _attach_parties(ends, timeline).withColumn("speech", F.lit(b"").cast("binary"))
    packets = speech_part.select(*PACKET_COLUMNS).unionByName(end_part.select(*PACKET_COLUMNS))
    return {"packets": packets, "legs": legs, "call_legs": cl, "totals": totals}


def build_call_packets(frames: DataFrame) -> DataFrame:
    """Packets table: speech rows and end rows with call, channel, counters and parties."""
    return call_packets(frames)["packets"]
