"""Call recordings: assemble live legs, read and check stored ones, replay them as packets.

Stored layout per leg: ``<id>-<ch>-metadata.json`` and ``<id>-<ch>-mulaw.bin``;
a file ``<id>.process-mulaw`` asks for a replay.  Session ids contain
hyphens, so names are parsed from the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import file_name
from ..functions.timecols import add_seconds

_META_RE = r"^(.*)-([^-]+)-metadata\.json$"
_BIN_RE = r"^(.*)-([^-]+)-mulaw\.bin$"
_REQ_SUFFIX = ".process-mulaw"

METADATA_SCHEMA = (
    "vgwSessionId string, callSequenceNumber bigint, isCustomerSpeechData boolean, "
    "vgwVoiceChannelNumber int, callerPhoneNumber string, agentPhoneNumber string, ciscoGuid string"
)
_META_FIELDS = [
    "vgwSessionId", "callSequenceNumber", "isCustomerSpeechData", "vgwVoiceChannelNumber",
    "callerPhoneNumber", "agentPhoneNumber", "ciscoGuid",
]

LEG_COLUMNS = ["session_id", "channel", "call_seq", "is_customer", "caller_number", "agent_number", "call_guid", "speech"]


def read_recordings(files: DataFrame) -> DataFrame:
    """Recorded legs with their metadata and raw mu-law bytes; bad metadata gives no leg.

    The metadata side (small JSON files) is joined to the audio side on
    ``(session_id, channel)``; adaptive execution broadcasts whichever side
    it measures as small.
    """
    name = file_name("path")
    meta = files.filter(name.rlike(_META_RE)).select(
        F.regexp_extract(name, _META_RE, 1).alias("session_id"),
        F.regexp_extract(name, _META_RE, 2).alias("_ch"),
        F.from_json(F.col("content").cast("string"), METADATA_SCHEMA).alias("m"),
        F.expr("schema_of_variant(try_parse_json(cast(content as string)))").alias("_shape"),
    )
    ok = F.col("_shape").startswith("OBJECT")
    for f in _META_FIELDS:
        ok = ok & F.col(f"m.{f}").isNotNull()
    meta = meta.filter(ok & F.col("_ch").rlike("^[0-9]+$")).select(
        "session_id", F.col("_ch").try_cast("int").alias("channel"),
        F.col("m.callSequenceNumber").alias("call_seq"), F.col("m.isCustomerSpeechData").alias("is_customer"),
        F.col("m.callerPhoneNumber").alias("caller_number"), F.col("m.agentPhoneNumber").alias("agent_number"),
        F.col("m.ciscoGuid").alias("call_guid"),
    )
    audio = files.filter(name.rlike(_BIN_RE)).select(
        F.regexp_extract(name, _BIN_RE, 1).alias("session_id"),
        F.regexp_extract(name, _BIN_RE, 2).alias("_ch"),
        F.col("content").alias("speech"),
    ).filter(F.col("_ch").rlike("^[0-9]+$")).select(
        "session_id", F.col("_ch").try_cast("int").alias("channel"), "speech"
    )
    legs = meta.dropDuplicates(["session_id", "channel"]).join(audio, ["session_id", "channel"], "inner")
    return legs.select(*LEG_COLUMNS)


def replayable_calls(files: DataFrame) -> DataFrame:
    """Each replay request once: accepted when all four files exist, else the missing names in order."""
    name = file_name("path")
    requests = files.filter(name.endswith(_REQ_SUFFIX) & (F.length(name) > len(_REQ_SUFFIX))).select(
        F.expr(f"substring({_name_sql()}, 1, length({_name_sql()}) - {len(_REQ_SUFFIX)})").alias("session_id")
    ).distinct()
    wanted = requests.select(
        "session_id",
        F.posexplode(F.array(
            F.concat("session_id", F.lit("-1-metadata.json")), F.concat("session_id", F.lit("-1-mulaw.bin")),
            F.concat("session_id", F.lit("-2-metadata.json")), F.concat("session_id", F.lit("-2-mulaw.bin")),
        )).alias("pos", "name"),
    )
    present = files.select(name.alias("name")).distinct()
    flagged = wanted.join(present.withColumn("_here", F.lit(True)), "name", "left")
    out = flagged.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_here").isNull(), F.struct("pos", "name")))).alias("_m")
    )
    return out.select(
        "session_id",
        (F.size("_m") == 0).alias("accepted"),
        F.transform("_m", lambda x: x["name"]).alias("missing"),
    )


def _name_sql() -> str:
    return "regexp_extract(path, '[^/]*$', 0)"


def replay_packets(files: DataFrame, block: int = 31_457_280) -> DataFrame:
    """Accepted recordings cut back into speech packets with counters, then an end row per leg.

    Only sessions whose request is accepted and whose two legs are both
    readable are replayed.  Blocks are cut with ``substring`` in the JVM.
    """
    if block <= 0:
        raise ValueError("block must be positive")
    legs = read_recordings(files)
    accepted = replayable_calls(files).filter("accepted").select("session_id")
    both = (
        legs.filter(F.col("channel").isin(1, 2))
        .groupBy("session_id")
        .agg(F.countDistinct("channel").alias("_c"))
        .filter(F.col("_c") == 2)
        .select("session_id")
    )
    chosen = legs.join(accepted, "session_id", "left_semi").join(both, "session_id", "left_semi")
    n = F.octet_length("speech").cast("long")
    nblk = F.ceil(n / F.lit(block)).cast("int")
    meta_cols = ["is_customer", "caller_number", "agent_number", "call_guid", "call_seq"]
    chosen = chosen.withColumn("_len", n).withColumn("_nb", nblk)
    data = chosen.filter(F.col("_nb") > 0).select(
        "session_id", "channel", "speech", "_len", *meta_cols,
        F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("fragment_no"),
    ).select(
        "session_id", "channel", F.col("fragment_no").cast("long"),
        F.substring("speech", (F.col("fragment_no") - 1) * block + 1, block).alias("speech"),
        F.least(F.col("fragment_no").cast("long") * block, F.col("_len")).alias("bytes_so_far"),
        F.lit(False).alias("end_of_call"), *meta_cols,
    )
    ends = chosen.select(
        "session_id", "channel", F.col("_nb").cast("long").alias("fragment_no"),
        F.lit(b"").cast("binary").alias("speech"), F.col("_len").alias("bytes_so_far"),
        F.lit(True).alias("end_of_call"), *meta_cols,
    )
    return data.unionByName(ends)


def recorded_legs(packets: DataFrame, call_legs: DataFrame, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The legs to record and their packets, without assembling any bytes.

    Returns ``(legs, audio)``: one row per speaking leg with the metadata of
    its first packet (``call_seq`` from ``numbers``), and the leg's speech
    packets (``call_id, channel, fragment_no, speech``).  ``channel`` numbers
    the legs of a call from 1 in the order they began to speak, so a third leg
    has a recording of its own and no recording mixes two legs.
    """
    in_call = Window.partitionBy("call_id").orderBy("first_speech_at", "conn_id")
    channels = call_legs.select("conn_id", F.row_number().over(in_call).alias("channel"))
    data = packets.filter(~F.col("end_of_call")).drop("channel").join(channels, "conn_id")
    first = F.struct("is_customer", "caller_number", "agent_number", "call_guid")
    heads = data.groupBy("call_id", "channel").agg(F.min_by(first, "fragment_no").alias("m"))
    legs = heads.join(numbers.select("call_id", "call_seq"), "call_id", "left").select(
        "call_id", "channel", "m.is_customer", "m.caller_number", "m.agent_number", "m.call_guid",
        F.col("call_seq").cast("long"),
    )
    return legs, data.select("call_id", "channel", "fragment_no", "speech")


def assemble_recordings(packets: DataFrame, call_legs: DataFrame, numbers: DataFrame) -> DataFrame:
    """One recording per speaking leg: the metadata and bytes of :func:`recorded_legs` as one row.

    The bytes of a leg are concatenated with an ordered ``listagg``, so a leg
    must fit in one value; jobs that store recordings as files stream them
    instead (see :func:`voxframe.sinks.recordings.stream_recordings`).
    """
    legs, audio = recorded_legs(packets, call_legs, numbers)
    joined = audio.groupBy("call_id", "channel").agg(
        F.expr("listagg(speech) within group (order by fragment_no)").alias("speech")
    )
    return legs.join(joined, ["call_id", "channel"]).select(
        "call_id", "channel", "is_customer", "caller_number", "agent_number", "call_guid",
        "call_seq", "speech", F.octet_length("speech").cast("long").alias("n_bytes"),
    )


def recording_files(recordings: DataFrame) -> DataFrame:
    """The two stored files of each assembled leg: ``file_name`` and ``content``.

    The file id is the ``call_id``; the metadata carries the session part as
    ``vgwSessionId`` and empty strings for nulls.
    """
    session = F.regexp_extract(F.col("call_id"), r"^(.*)#[^#]*$", 1)
    session = F.when(session == "", F.col("call_id")).otherwise(session)
    meta = F.to_json(F.struct(
        session.alias("vgwSessionId"),
        F.coalesce(F.col("call_seq"), F.lit(0)).alias("callSequenceNumber"),
        F.coalesce(F.col("is_customer"), F.lit(False)).alias("isCustomerSpeechData"),
        F.col("channel").alias("vgwVoiceChannelNumber"),
        F.coalesce(F.col("caller_number"), F.lit("")).alias("callerPhoneNumber"),
        F.coalesce(F.col("agent_number"), F.lit("")).alias("agentPhoneNumber"),
        F.coalesce(F.col("call_guid"), F.lit("")).alias("ciscoGuid"),
    ))
    base = F.concat(F.col("call_id"), F.lit("-"), F.col("channel").cast("string"))
    return recordings.select(
        "call_id", "channel",
        F.inline(F.array(
            F.struct(F.concat(base, F.lit("-metadata.json")).alias("file_name"), F.encode(meta, "UTF-8").alias("content")),
            F.struct(F.concat(base, F.lit("-mulaw.bin")).alias("file_name"), F.col("speech").alias("content")),
        )),
    )


def silence_request_spans(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request to silence a part of a call with the recorded legs it names, its times cut to the leg.

    ``reason`` says why a leg's part is rejected (``no_recording``, ``not_a_number``,
    ``reversed`` or ``outside``); it is null on accepted ones.
    """
    legs = read_recordings(files).select("session_id", "channel", (F.octet_length("speech") / 8000.0).alias("lasts"))
    asked = requests.select("request_id", "session_id", F.col("channel").alias("asked"), "start_s", "end_s")
    found = asked.join(legs, (asked["session_id"] == legs["session_id"]) & F.coalesce(asked["asked"] == legs["channel"], F.lit(True)), "left").drop(legs["session_id"])
    start, end = F.coalesce("start_s", F.lit(0.0)), F.coalesce("end_s", "lasts")
    low, high = F.greatest(start, F.lit(0.0)), F.least(end, F.col("lasts"))
    reason = (
        F.when(F.col("lasts").isNull(), "no_recording")
        .when(F.isnan(start) | F.isnan(end), "not_a_number")
        .when(start >= end, F.when(F.col("start_s").isNotNull() & F.col("end_s").isNotNull(), "reversed").otherwise("outside"))
        .when(low >= high, "outside")
    )
    return found.select("request_id", "session_id", F.coalesce("channel", "asked").alias("channel"), low.alias("start_s"), high.alias("end_s"), reason.alias("reason"))


def stuck_replays(files: DataFrame, max_age: float = 3600, as_of=None) -> DataFrame:
    """Accepted replays that wait for a leg nobody can read, once they are ``max_age`` seconds old at ``as_of``.

    ``ended_channels`` are the readable legs with audio: these were sent, and need an
    end signal.  ``as_of`` is the time of the newest file by default.
    """
    name = file_name("path")
    accepted = replayable_calls(files).where("accepted").select("session_id")
    asked = files.where(name.endswith(_REQ_SUFFIX)).select(F.expr(f"left({_name_sql()}, length({_name_sql()}) - {len(_REQ_SUFFIX)})").alias("session_id"), "modification_time")
    started = asked.groupBy("session_id").agg(F.min("modification_time").alias("started_at"))
    legs = read_recordings(files).select("session_id", "channel", (F.octet_length("speech") > 0).alias("sent"))
    readable = legs.groupBy("session_id").agg(
        F.count_distinct(F.when(F.col("channel").isin(1, 2), F.col("channel"))).alias("n_readable"),
        F.array_sort(F.collect_set(F.when(F.col("sent"), F.col("channel")))).alias("ended_channels"),
    )
    waiting = accepted.join(started, "session_id").join(readable, "session_id", "left").where(F.coalesce("n_readable", F.lit(0)) < 2)
    if as_of is None:
        as_of = files.agg(F.max("modification_time")).first()[0]
    due = waiting.select("session_id", add_seconds("started_at", float(max_age)).alias("cancelled_at"), F.coalesce("ended_channels", F.array().cast("array<int>")).alias("ended_channels"))
    return due.where(F.col("cancelled_at") <= F.lit(as_of).cast("timestamp"))


def cancelled_ends(cancelled: DataFrame) -> DataFrame:
    """The end row of every channel that a cancelled replay has already sent."""
    return cancelled.select("session_id", F.explode("ended_channels").alias("channel"), F.col("cancelled_at").alias("ts"), F.lit(True).alias("end_of_call"))
