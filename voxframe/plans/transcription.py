"""Whole transcription jobs: audio folders and live calls through a recognizer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import word_edits
from ..operators import audio as A
from ..operators import calls as C
from ..operators import results as S
from ..operators.live import with_conversation
from ..operators.transcribe import ByteCountRecognizer, RecognizerOptions, transcribe
from ..runtime import run_folder
from ..sinks.results import write_results
from ..sources.tables import read_table


def transcribe_audio_folder(
    spark: SparkSession,
    folder: str,
    recognizer: Callable = ByteCountRecognizer,
    options: RecognizerOptions | None = None,
    glob: str = "*.wav",
    size: int = 512,
    out: str | None = None,
) -> DataFrame:
    """List audio files, screen them, chunk the playable ones, transcribe, keep the replies.

    Files that screening rejects (empty, not audio) get an error reply
    instead of a recognizer call.  Replies are appended to ``out`` (a fresh
    run folder by default) and returned as written.
    """
    files = A.matching_files(read_table(spark, folder, "audio_files"), glob)
    sc = A.screened(files)
    playable = sc.filter(F.col("status").isin("wav_mulaw", "wav_pcm", "raw_mulaw")).select(
        "path", "content", "modification_time"
    )
    chunks = A.chunk_content(playable, size).join(
        playable.select("path", F.col("modification_time").alias("ts")), "path"
    ).withColumnRenamed("path", "conversation_id")
    replies = transcribe(chunks, recognizer, options, ts_col="ts")
    rejected = sc.filter(~F.col("status").isin("wav_mulaw", "wav_pcm", "raw_mulaw")).select(
        F.col("path").alias("conversation_id"), F.lit(0).cast("long").alias("seq"),
        F.col("modification_time").alias("ts"),
        F.to_json(F.struct(F.concat(F.lit("unusable audio: "), F.col("status")).alias("error"))).alias("payload"),
        F.lit(None).cast("string").alias("diagnostic"),
    )
    target = out or run_folder(spark, "audio_replies")
    replies.unionByName(rejected).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def _transcripts(replies: DataFrame, side: str) -> DataFrame:
    """Words of the final utterances of each conversation in order, and its first error."""
    rows = S.decode_reply_log(replies)
    said = F.array_sort(F.collect_list(F.struct("seq", F.transform("words", lambda w: w["word"]).alias("words"))))
    whole = rows.groupBy("conversation_id").agg(F.flatten(F.transform(said, lambda x: x["words"])).alias(f"words_{side}"), F.min_by("error", F.when(F.col("error").isNotNull(), F.col("seq"))).alias(f"error_{side}"))
    return whole


def compare_recognizer_options(
    spark: SparkSession,
    folder: str,
    recognizer: Callable = ByteCountRecognizer,
    before: RecognizerOptions | None = None,
    after: RecognizerOptions | None = None,
    glob: str = "*.wav",
    out: str | None = None,
) -> DataFrame:
    """Transcribe the audio files of a folder under two sets of options and compare the words.

    Use it to see what another model version or a customization changes before it goes
    live.  One row per file: ``path``, the number of words under either set, how many
    words were ``inserted``, ``dropped`` and ``changed`` between them, the first error
    under either set, and ``changed_share`` (edits by words of the first set, null without
    words).  Replies are kept below ``out`` in ``before`` and ``after``.
    """
    out = out or run_folder(spark, "compared_options")
    first, second = (
        _transcripts(transcribe_audio_folder(spark, folder, recognizer, options, glob, out=f"{out}/{side}"), side) for side, options in (("before", before), ("after", after))
    )
    both = first.join(second, "conversation_id", "full").withColumn("edits", word_edits(*(F.coalesce(f"words_{side}", F.array().cast("array<string>")) for side in ("before", "after"))))
    n_edits = F.col("edits.inserted") + F.col("edits.dropped") + F.col("edits.changed")
    n_before = F.coalesce(F.size("words_before"), F.lit(0)).cast("long")
    return both.select(
        F.col("conversation_id").alias("path"), n_before.alias("n_before"), F.coalesce(F.size("words_after"), F.lit(0)).cast("long").alias("n_after"),
        "edits.*", "error_before", "error_after", (n_edits / F.nullif(n_before, F.lit(0))).alias("changed_share"),
    )


def transcribe_live_calls(
    spark: SparkSession,
    folder: str,
    recognizer: Callable = ByteCountRecognizer,
    options: RecognizerOptions | None = None,
    out: str | None = None,
) -> DataFrame:
    """Frames to packets, each leg's audio to the recognizer, final utterances written per call.

    Every leg has a conversation of its own (see :mod:`voxframe.operators.live`).
    Replies and per-call results are appended below ``out`` (a fresh run folder by
    default); returns the final utterances as written.
    """
    target = out or run_folder(spark, "live_calls")
    tables = C.gateway_tables(read_table(spark, folder, "gateway_frames"))
    conversations = with_conversation(tables["call_legs"]).select("conn_id", "conversation_id")
    packets = C.call_packets(None, tables)["packets"].join(conversations, "conn_id")
    chunks = packets.select(
        "conversation_id",
        (F.col("fragment_no") * 2 + F.col("end_of_call").cast("int")).alias("chunk_no"),
        F.when(~F.col("end_of_call"), F.col("speech")).alias("chunk"),
        "ts",
    )
    replies = transcribe(chunks, recognizer, options, ts_col="ts")
    replies.write.mode("append").parquet(f"{target}/replies")
    finals = S.final_utterances(spark.read.parquet(f"{target}/replies"))
    write_results(finals, f"{target}/results", fmt="json", by="call")
    return finals
