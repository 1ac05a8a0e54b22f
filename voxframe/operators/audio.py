"""Audio files and raw feeds: listing, screening, loading, chunking, segmenting, decoding.

Audio bytes stay in the JVM except in the decoding jobs, which hand fixed
1 KiB slices (cut with ``substring``) to vectorized NumPy helpers and
aggregate the per-slice figures back per file with ordinary Spark aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.audio import (
    WAV_MULAW,
    WAV_PCM,
    le_bytes,
    mix_slices,
    slice_summary,
    slices,
    split_stereo_slice,
    wav_header,
)
from ..functions.ordering import global_row_number, running_totals
from ..functions.paths import file_name, glob_regex

#: Samples of one slice of a call that is brought to 8 kHz.
SLICE_SAMPLES = 2048

def matching_files(files: DataFrame, glob: str = "*.wav") -> DataFrame:
    """Files whose name matches ``glob`` (case-sensitive); names starting with '.' never match."""
    name = file_name("path")
    return files.filter(name.rlike(glob_regex(glob)) & ~name.startswith("."))


def _bucket_prefix_length(listing: DataFrame) -> int:
    """Characters of the path that split a listing into ordered buckets.

    The longest common prefix of the smallest and the largest path is shared
    by every path, so the buckets start two characters after it; only those
    two strings reach the driver.
    """
    lo, hi = listing.agg(F.min("path"), F.max("path")).first()
    if lo is None:
        return 1
    n = 0
    for a, b in zip(lo, hi):
        if a != b:
            break
        n += 1
    return n + 2


def scan_audio(files: DataFrame, glob: str = "*.wav") -> DataFrame:
    """Matching files numbered from 1 in byte order of path.

    Numbering runs per bucket of paths sharing a prefix (see
    :func:`voxframe.functions.ordering.global_row_number`), so no single task
    orders the whole listing.
    """
    listing = matching_files(files, glob).select("path", "length")
    width = _bucket_prefix_length(listing)
    return global_row_number(
        listing,
        order=[F.col("path")],
        buckets=[F.substring("path", 1, width)],
        out="file_no",
    ).select("path", "file_no", "length")


def screened(files: DataFrame) -> DataFrame:
    """Files with ``status``, ``audio_bytes`` and the parsed WAV header ``wav``."""
    df = files.withColumn("wav", F.when(F.col("length") > 0, wav_header(F.col("content"))))
    fmt = F.col("wav.format_code")
    status = (
        F.when(F.col("length") == 0, "empty")
        .when(F.col("wav").isNotNull() & (fmt == WAV_MULAW), "wav_mulaw")
        .when(F.col("wav").isNotNull() & (fmt == WAV_PCM), "wav_pcm")
        .when(F.col("wav").isNotNull() & fmt.isNotNull(), "wav_other")
        .when(file_name("path").endswith(".ul") & (F.length("content") > 0), "raw_mulaw")
        .otherwise("not_audio")
    )
    audio_bytes = (
        F.when(status.startswith("wav_"), F.coalesce(F.col("wav.data_size"), F.lit(0)))
        .when(status == "raw_mulaw", F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    return df.withColumn("status", status).withColumn("audio_bytes", audio_bytes)


def screen_audio(files: DataFrame) -> DataFrame:
    """Status (empty, wav_mulaw, wav_pcm, wav_other, raw_mulaw, not_audio) and audio bytes per file."""
    return screened(files).select("path", "status", "audio_bytes")


def load_audio(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Bytes of each manifest path (column ``path``); a missing file gives an error.

    Found files come from an inner join that adaptive execution can run as a
    broadcast of the (small) manifest over the file scan; missing paths come
    from an anti-join on paths alone, so no audio moves for them.
    """
    m = manifest.select("path").distinct()
    found = files.select("path", F.col("content").alias("speech")).join(m, "path", "inner")
    missing = m.join(files.select("path"), "path", "left_anti")
    return found.select("path", "speech", F.lit(None).cast("string").alias("error")).unionByName(
        missing.select(
            "path", F.lit(None).cast("binary").alias("speech"),
            F.concat(F.lit("file not found: "), F.col("path")).alias("error"),
        )
    )


def chunk_content(files: DataFrame, size: int = 512, key: str = "path") -> DataFrame:
    """Fixed-size chunks of ``content`` then one end marker per non-empty file."""
    if size < 0:
        return files.limit(0).select(
            key, F.lit(None).cast("long").alias("chunk_no"),
            F.lit(None).cast("binary").alias("chunk"), F.lit(None).cast("boolean").alias("is_marker"),
        )
    n_bytes = F.length("content")
    width = n_bytes if size == 0 else F.lit(size)
    n = F.when(n_bytes == 0, 0).otherwise(F.ceil(n_bytes / width)).cast("int")
    df = files.filter(F.length("content") > 0).select(key, "content", n.alias("_n"), width.alias("_w"))
    ex = df.select(key, "content", "_n", "_w", F.explode(F.sequence(F.lit(1), F.col("_n") + 1)).alias("chunk_no"))
    is_marker = F.col("chunk_no") == F.col("_n") + 1
    return ex.select(
        key,
        F.col("chunk_no").cast("long"),
        F.when(~is_marker, F.substring("content", (F.col("chunk_no") - 1) * F.col("_w") + 1, F.col("_w"))).alias("chunk"),
        is_marker.alias("is_marker"),
    )


def chunk_audio(files: DataFrame, size: int = 512, glob: str = "*.wav") -> DataFrame:
    """Chunks and end markers of the files :func:`scan_audio` lists."""
    return chunk_content(matching_files(files, glob), size)


# ---- raw blob feed ---------------------------------------------------------------

#: Width of a ``seq`` range counted as one unit when numbering a feed.
FEED_SEQ_BUCKET = 1 << 24


def blob_rows(feed: DataFrame) -> DataFrame:
    """De-duplicated feed with ``is_end`` (marker or empty blob) and its conversation group.

    ``grp`` counts the ends strictly before a row, so the blobs of a
    conversation and the end that closes it share one group.
    """
    d = feed.dropDuplicates(["feed_id", "seq"]).select(
        "feed_id", "seq", "ts", "is_marker", F.coalesce(F.octet_length("speech"), F.lit(0)).cast("long").alias("n_bytes")
    )
    d = d.withColumn("is_empty", ~F.col("is_marker") & (F.col("n_bytes") == 0))
    d = d.withColumn("_end", (F.col("is_marker") | F.col("is_empty")).cast("long"))
    d = running_totals(
        d, ["feed_id"], [F.col("seq")], F.floor(F.col("seq") / FEED_SEQ_BUCKET), {"_ends": F.col("_end")}
    )
    return d.withColumn("grp", F.col("_ends") - F.col("_end")).drop("_ends")


def conversations_of_feed(feed: DataFrame) -> DataFrame:
    """Conversations of a blob feed, numbered per feed, plus their group key ``grp``."""
    rows = blob_rows(feed)
    blob = ~F.col("is_marker") & ~F.col("is_empty")
    g = rows.groupBy("feed_id", "grp").agg(
        F.sum(blob.cast("long")).alias("n_blobs"),
        F.sum(F.when(blob, F.col("n_bytes")).otherwise(0)).cast("long").alias("n_bytes"),
        F.min(F.when(~F.col("is_marker"), F.col("seq"))).alias("first_seq"),
        F.max(F.when(~F.col("is_marker"), F.col("seq"))).alias("last_seq"),
        F.max(F.when(F.col("is_marker"), 1).otherwise(0)).alias("_marker"),
        F.max(F.col("is_empty").cast("int")).alias("_empty"),
        F.min_by(F.col("ts"), F.when(~F.col("is_marker"), F.col("seq"))).alias("first_ts"),
    )
    kept = g.filter((F.col("n_blobs") > 0) | (F.col("_empty") == 1))
    kept = kept.withColumn(
        "end_kind",
        F.when(F.col("_empty") == 1, "empty_blob").when(F.col("_marker") == 1, "marker").otherwise("end_of_feed"),
    )
    w = Window.partitionBy("feed_id").orderBy("grp")
    return kept.withColumn("conversation_no", F.row_number().over(w).cast("long")).drop("_marker", "_empty")


def segment_conversations(feed: DataFrame) -> DataFrame:
    """Conversations of a raw audio feed ended by markers or empty blobs."""
    return conversations_of_feed(feed).select(
        "feed_id", "conversation_no", "first_seq", "last_seq", "n_blobs", "n_bytes", "end_kind"
    )


def feed_inputs(feed: DataFrame) -> DataFrame:
    """Blob rows (markers excluded) with the ``conversation_id`` ``<feed_id>-<conversation_no>``."""
    rows = blob_rows(feed).filter(~F.col("is_marker"))
    convs = conversations_of_feed(feed).select("feed_id", "grp", "conversation_no")
    return rows.join(convs, ["feed_id", "grp"]).select(
        F.concat_ws("-", F.col("feed_id").cast("string"), F.col("conversation_no").cast("string")).alias("conversation_id"),
        F.col("seq").alias("feed_seq"),
        F.col("ts").alias("input_ts"),
    )


# ---- decoding --------------------------------------------------------------------

def _data_region(sc: DataFrame) -> DataFrame:
    """Codec, 0-based data offset and data length of decodable files."""
    codec = F.when(F.col("status") == "wav_pcm", "pcm16").otherwise("mulaw")
    off = F.when(F.col("status") == "raw_mulaw", F.lit(0)).otherwise(F.coalesce(F.col("wav.data_offset"), F.lit(0)))
    declared = F.when(F.col("status") == "raw_mulaw", F.col("length")).otherwise(F.coalesce(F.col("wav.data_size"), F.lit(0)))
    avail = F.greatest(F.length("content") - off, F.lit(0))
    return sc.filter(F.col("status").isin("wav_mulaw", "wav_pcm", "raw_mulaw")).select(
        "path", "content", codec.alias("codec"), off.cast("long").alias("data_off"),
        F.least(declared, avail).cast("long").alias("data_len"), "wav",
    )


def decode_audio(files: DataFrame, to: str = "int16") -> DataFrame:
    """Per decodable file: sample count, sum, min and max as 16-bit values or floats."""
    if to not in ("int16", "float"):
        raise ValueError("to must be 'int16' or 'float'")
    region = _data_region(screened(files))
    parts = region.select(
        "path", "codec", F.explode_outer(slices(F.col("content"), F.col("data_off"), F.col("data_len"))).alias("s")
    )
    parts = parts.withColumn("m", F.when(F.col("s").isNotNull(), slice_summary(F.col("s.chunk"), F.col("codec"))))
    agg = parts.groupBy("path").agg(
        F.coalesce(F.sum("m.n"), F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce(F.sum("m.total"), F.lit(0.0)).alias("sample_sum"),
        F.coalesce(F.min("m.lo"), F.lit(0.0)).alias("min_sample"),
        F.coalesce(F.max("m.hi"), F.lit(0.0)).alias("max_sample"),
    )
    scale = 1.0 if to == "int16" else 1.0 / 32768.0
    return agg.select(
        "path", "n_samples",
        (F.col("sample_sum") * scale).alias("sample_sum"),
        (F.col("min_sample") * scale).alias("min_sample"),
        (F.col("max_sample") * scale).alias("max_sample"),
    )


def import_stereo_calls(files: DataFrame) -> DataFrame:
    """Stereo WAV calls split into two 8 kHz mu-law legs: track 1 is the agent, track 2 the customer.

    Accepts mu-law and PCM with 8, 16, 24 or 32 bits at any sample rate.
    Returns ``path, channel, is_customer, speech, n_bytes, error``.  A usable
    file gives two rows; any other gives one without audio, whose ``error``
    says what is wrong with it.
    """
    checked = screened(files).withColumn("_error", _stereo_error())
    rate, width = F.col("wav.sample_rate").cast("long"), (F.col("wav.bits") / 8).cast("int")
    region = _data_region(checked.filter("_error is null")).select("*", rate.alias("_rate"), width.alias("_width"))
    region = region.withColumn("_frames", F.floor(F.col("data_len") / (2 * F.col("_width"))))
    region = region.withColumn("_samples", F.ceil(F.col("_frames") * 8000 / F.col("_rate")))

    last = F.greatest(F.ceil(F.col("_samples") / SLICE_SAMPLES) - 1, F.lit(0))
    margin = F.ceil(8 * F.greatest(F.col("_rate"), F.lit(8000)) / 8000) + 1
    parts = region.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("slice_no"))
    parts = parts.withColumn("_first", F.col("slice_no") * SLICE_SAMPLES)
    parts = parts.withColumn("_n", F.least(F.lit(SLICE_SAMPLES), F.col("_samples") - F.col("_first")))
    parts = parts.withColumn("_from", F.greatest(F.floor(F.col("_first") * F.col("_rate") / 8000) - margin, F.lit(0)))
    parts = parts.withColumn("_to", F.least(F.ceil((F.col("_first") + F.col("_n")) * F.col("_rate") / 8000) + margin, F.col("_frames")))
    frame = 2 * F.col("_width")
    chunk = F.substring("content", (F.col("data_off") + F.col("_from") * frame + 1).cast("int"), ((F.col("_to") - F.col("_from")) * frame).cast("int"))
    parts = parts.select("path", "slice_no", "codec", "_width", "_rate", "_from", "_first", "_n", chunk.alias("chunk"))
    parts = parts.withColumn("m", split_stereo_slice("chunk", "codec", "_width", "_rate", "_from", "_first", "_n"))
    legs = parts.select("path", "slice_no",
                        F.inline(F.array(
                            F.struct(F.lit(1).alias("channel"), F.col("m.left").alias("b")),
                            F.struct(F.lit(2).alias("channel"), F.col("m.right").alias("b")),
                        )))
    joined = legs.groupBy("path", "channel").agg(
        F.expr("listagg(b) within group (order by slice_no)").alias("speech")
    )
    found = joined.select(
        "path", F.col("channel").cast("int"), (F.col("channel") == 2).alias("is_customer"),
        "speech", F.octet_length("speech").cast("long").alias("n_bytes"), F.lit(None).cast("string").alias("error"),
    )
    unusable = checked.filter("_error is not null").select("path", F.col("_error").alias("error"))
    return found.unionByName(unusable, allowMissingColumns=True)


def _stereo_error() -> F.Column:
    """Why a screened file cannot be split into two legs; null for files that can."""
    bits, status = F.col("wav.bits"), F.col("status")
    return (
        F.when(~status.isin("wav_mulaw", "wav_pcm"), F.concat(F.lit("no mu-law or PCM WAV file: "), status))
        .when(F.col("wav.data_offset").isNull(), "no audio data")
        .when(F.col("wav.channels") != 2, "not stereo")
        .when(F.when(status == "wav_pcm", ~bits.isin(8, 16, 24, 32)).otherwise(bits != 8), F.concat(F.lit("unsupported sample size: "), bits.cast("string")))
        .when(F.col("wav.sample_rate") <= 0, "no sample rate")
    )


def wav_from_mulaw(speech) -> F.Column:
    """A 44-byte mu-law WAV header (8 kHz, mono, 8 bits) followed by the bytes."""
    s = F.col(speech) if isinstance(speech, str) else speech
    n = F.octet_length(s)
    return F.concat(
        F.lit(b"RIFF"), le_bytes(n + 36, 4), F.lit(b"WAVE"),
        F.lit(b"fmt "), le_bytes(F.lit(16), 4), le_bytes(F.lit(WAV_MULAW), 2), le_bytes(F.lit(1), 2),
        le_bytes(F.lit(8000), 4), le_bytes(F.lit(8000), 4), le_bytes(F.lit(1), 2), le_bytes(F.lit(8), 2),
        F.lit(b"data"), le_bytes(n, 4), s,
    )


def export_call_audio(legs: DataFrame) -> DataFrame:
    """A playable WAV file per recorded leg."""
    return legs.select(
        "session_id", "channel",
        F.concat(F.col("session_id"), F.lit("-"), F.col("channel").cast("string"), F.lit(".wav")).alias("file_name"),
        wav_from_mulaw("speech").alias("wav"),
    )


def span_bounds(start, end, n):
    """0-based [lo, hi) byte positions with ``start <= i/8000 < end``, clipped to [0, n]."""
    def first_at_or_after(t):
        c = F.ceil(t * 8000).cast("long")
        c = F.when((c - 1) / 8000.0 >= t, c - 1).otherwise(c)
        return F.when(c / 8000.0 < t, c + 1).otherwise(c)

    lo = F.least(F.greatest(first_at_or_after(start), F.lit(0)), n)
    hi = F.least(F.greatest(first_at_or_after(end), F.lit(0)), n)
    return lo, hi


def silence_spans(legs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace byte spans ``start_s <= i/8000 < end_s`` of each leg with 0xFF (mu-law silence).

    ``spans`` has ``session_id, channel, start_s, end_s``.  Every leg is
    returned, changed or not; ``n_silenced`` counts positions inside the spans.
    """
    per_leg = spans.groupBy("session_id", "channel").agg(
        F.array_sort(F.collect_list(F.struct("start_s", "end_s"))).alias("spans")
    )
    j = legs.join(per_leg, ["session_id", "channel"], "left")
    n = F.octet_length("speech").cast("long")
    bounds = F.transform(
        F.coalesce(F.col("spans"), F.array().cast("array<struct<start_s:double,end_s:double>>")),
        lambda s: F.struct(*[c.alias(a) for c, a in zip(span_bounds(s["start_s"], s["end_s"], n), ("lo", "hi"))]),
    )
    j = j.withColumn("_b", F.array_sort(F.filter(bounds, lambda b: b["hi"] > b["lo"])))
    silenced = F.aggregate(
        F.col("_b"), F.col("speech"),
        lambda acc, b: F.concat(
            F.substring(acc, 1, b["lo"].cast("int")),
            F.unhex(F.repeat(F.lit("FF"), (b["hi"] - b["lo"]).cast("int"))),
            F.substring(acc, (b["hi"] + 1).cast("int"), F.lit(2147483647)),
        ),
    )
    covered = F.aggregate(
        F.col("_b"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("top")),
        lambda acc, b: F.struct(
            (acc["n"] + F.greatest(b["hi"] - F.greatest(b["lo"], acc["top"]), F.lit(0))).alias("n"),
            F.greatest(acc["top"], b["hi"]).alias("top"),
        ),
    )
    return j.select(
        "session_id", "channel", silenced.alias("speech"), covered["n"].cast("long").alias("n_silenced")
    )


#: Samples of both legs that are added at once.
MIX_SLICE = 80_000


def mix_call_audio(legs: DataFrame) -> DataFrame:
    """One playable WAV file per session that has both channel 1 and channel 2, with the two legs mixed."""
    one, two = (legs.where(F.col("channel") == c).select("session_id", F.col("speech").alias(f"leg_{c}")) for c in (1, 2))
    length = F.greatest(F.octet_length("leg_1"), F.octet_length("leg_2"))
    slices = one.join(two, "session_id").select("*", F.explode(F.sequence(F.lit(0), F.floor(length / MIX_SLICE).cast("int"))).alias("slice"))
    pieces = slices.select("session_id", "slice", *(F.substring(F.col(leg), F.col("slice") * MIX_SLICE + 1, F.lit(MIX_SLICE)).alias(leg) for leg in ("leg_1", "leg_2")))
    mixed = pieces.select("session_id", "slice", mix_slices("leg_1", "leg_2").alias("samples"))
    whole = mixed.groupBy("session_id").agg(F.expr("listagg(samples) within group (order by slice)").alias("samples"))
    n = F.octet_length("samples")
    header = F.concat(
        F.lit(b"RIFF"), le_bytes(n + 36, 4), F.lit(b"WAVE"), F.lit(b"fmt "), le_bytes(F.lit(16), 4), le_bytes(F.lit(WAV_PCM), 2), le_bytes(F.lit(1), 2),
        le_bytes(F.lit(8000), 4), le_bytes(F.lit(16000), 4), le_bytes(F.lit(2), 2), le_bytes(F.lit(16), 2), F.lit(b"data"), le_bytes(n, 4),
    )
    return whole.select("session_id", F.concat("session_id", F.lit(".wav")).alias("file_name"), F.concat(header, "samples").alias("wav"))
