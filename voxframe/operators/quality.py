"""Reports that find call legs, agents and words that need attention."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.audio import MULAW_DECODE
from ..functions.text import fold_text
from ..functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, bucket_of, utc_day
from .calls import call_legs
from .legs import dedupe_frames, frame_meta, leg_table, packet_meta
from .live import cleaned_results, timed_words
from .replies import confusion_network

#: Bytes, and so samples, of one second of speech.
BYTES_PER_SECOND = 8000


def reconcile_transcription(frames: DataFrame, replies: DataFrame, legs: DataFrame) -> DataFrame:
    """How far each conversation was transcribed, and which replies belong to no call.

    ``legs`` are the speaking legs with their conversations.  One row per conversation
    of a leg or of the reply log, with the seconds of audio sent, the number of final
    utterances and a ``status``: ``no_call``, ``no_replies``, ``failed``, ``completed``
    or ``unfinished`` where the log just stops.
    """
    sent = packet_meta(dedupe_frames(frame_meta(frames)), leg_table(frame_meta(frames))).groupBy("conn_id").agg(F.sum("n_bytes").alias("n_bytes"))
    known = legs.select("conversation_id", "conn_id").join(sent, "conn_id")
    judged = cleaned_results(replies).groupBy("conversation_id").agg(
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.max("completed").alias("completed"),
        F.count_if(F.col("is_final")).alias("utterances"),
    )
    heard = replies.select("conversation_id").distinct().withColumn("replied", F.lit(True)).join(judged, "conversation_id", "left")
    status = (
        F.when(F.col("conn_id").isNull(), "no_call")
        .when(F.col("replied").isNull(), "no_replies")
        .when(F.col("failed"), "failed")
        .when(F.col("completed"), "completed")
        .otherwise("unfinished")
    )
    return known.join(heard, "conversation_id", "full").select(
        "conversation_id", "conn_id", (F.col("n_bytes") / BYTES_PER_SECOND).alias("audio_s"),
        status.alias("status"), F.coalesce("utterances", F.lit(0)).cast("long").alias("utterances"),
    )


def agent_response_report(legs: DataFrame, replies: DataFrame) -> DataFrame:
    """Per agent and UTC day: calls, answers to the customer with their mean delay, and interruptions.

    An agent's word right after a customer's word is an answer if it starts once every
    earlier word of the customer has ended, and an interruption otherwise.
    """
    order = Window.partitionBy("call_id").orderBy("start", F.desc("is_customer"), "conn_id", "seq", "word_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    words = timed_words(legs, replies).select(
        "conn_id", "is_customer", F.lag("is_customer").over(order).alias("after_customer"),
        (F.col("start") - F.max(F.when(F.col("is_customer"), F.col("end"))).over(before)).alias("delay"),
    )
    delay = F.col("delay")
    turns = words.where("not is_customer and after_customer").groupBy("conn_id").agg(
        F.count_if(delay >= 0).alias("responses"), F.sum(F.when(delay >= 0, delay)).alias("delay"), F.count_if(delay < 0).alias("interruptions")
    )
    agents = legs.where("not is_customer").select("conn_id", "call_id", F.col("participant_uri").alias("agent"), utc_day("call_start").alias("day"))
    return agents.join(turns, "conn_id", "left").groupBy("agent", "day").agg(
        F.count_distinct("call_id").alias("calls"),
        F.coalesce(F.sum("responses"), F.lit(0)).alias("responses"),
        (F.sum("delay") / F.nullif(F.sum("responses"), F.lit(0)) / MICROS_PER_SECOND).alias("mean_delay_s"),
        F.coalesce(F.sum("interruptions"), F.lit(0)).alias("interruptions"),
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("energy", "muted", "clipped")]))
def speech_levels(speech: pd.Series) -> pd.DataFrame:
    """Sum of squares, silent samples and samples at full scale of each mu-law packet."""
    loudest = int(MULAW_DECODE.max())
    rows = []
    for packet in speech:
        samples = MULAW_DECODE[np.frombuffer(packet or b"", dtype=np.uint8)].astype(np.int64)
        rows.append((int(samples @ samples), int((samples == 0).sum()), int((np.abs(samples) == loudest).sum())))
    return pd.DataFrame(rows, columns=["energy", "muted", "clipped"], dtype="int64")


def call_audio_health(frames: DataFrame) -> DataFrame:
    """Audio received per leg, its longest gap, loudness, muted time and clipped samples.

    Packets are measured where they are read, so no audio is shuffled.  Gaps are
    searched per leg and hour and then between the hours, so a leg that stays open
    for weeks is spread over many tasks.
    """
    legs = leg_table(frame_meta(frames))
    audio = frames.where("kind = 'binary' and octet_length(payload) > 0")
    measured = audio.select("conn_id", "seq", "ts", F.octet_length("payload").cast("long").alias("n_bytes"), speech_levels("payload").alias("level"))
    starts = legs.select("conn_id", "start_seq")
    packets = dedupe_frames(measured).join(starts, "conn_id").where("seq > start_seq").withColumn("hour", bucket_of("ts", MICROS_PER_HOUR))
    packets = packets.select("conn_id", "hour", F.unix_micros("ts").alias("at"), "n_bytes", "level.*")

    inside = Window.partitionBy("conn_id", "hour").orderBy("at")
    hours = packets.withColumn("gap", F.col("at") - F.lag("at").over(inside)).groupBy("conn_id", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"),
        *(F.sum(c).alias(c) for c in ("n_bytes", "muted", "clipped")), F.sum(F.col("energy").cast("decimal(38,0)")).alias("energy"),
    )
    across = Window.partitionBy("conn_id").orderBy("hour")
    hours = hours.withColumn("gap", F.greatest("gap", F.col("first") - F.lag("last").over(across), F.lit(0)))
    totals = hours.groupBy("conn_id").agg(*(F.sum(c).alias(c) for c in ("n_bytes", "muted", "clipped", "energy")), F.max("gap").alias("gap"))

    def seconds(column: str):
        return F.coalesce(F.col(column), F.lit(0)) / BYTES_PER_SECOND

    calls = call_legs(legs).select("conn_id", "call_id")
    return legs.select("conn_id", "session_id", "is_customer").join(calls, "conn_id", "left").join(totals, "conn_id", "left").select(
        "conn_id", "session_id", "call_id", "is_customer", seconds("n_bytes").alias("audio_s"), (F.col("gap") / MICROS_PER_SECOND).alias("longest_gap_s"),
        F.sqrt(F.col("energy").cast("double") / F.col("n_bytes")).alias("level"), seconds("muted").alias("muted_s"),
        F.coalesce("clipped", F.lit(0)).alias("clipped"),
    )


def confused_words(replies: DataFrame) -> DataFrame:
    """How often the recognizer weighed another word against the one it chose.

    One row per chosen word and rival, without regard to case: the slots and
    conversations with both, their ``share`` of all slots in which the word was
    chosen, and the mean confidence of either word.
    """
    slot = ["conversation_id", "seq", "slot_no"]
    named = confusion_network(replies).where("word is not null and confidence is not null").select(*slot, "candidate_no", fold_text("word").alias("word"), "confidence")
    candidates = named.groupBy(*slot, "word").agg(F.max("confidence").alias("confidence"), F.max(F.struct("confidence", -F.col("candidate_no"))).alias("place"))
    best = F.max(F.struct("place", "word")).over(Window.partitionBy(*slot))
    slots = candidates.withColumn("chosen", best)
    picked = slots.select(*slot, F.col("chosen.word").alias("word"), F.col("chosen.place.confidence").alias("confidence"), F.col("word").alias("rival"), F.col("confidence").alias("rival_confidence"))
    chosen = picked.where("word = rival").groupBy("word").agg(F.count("*").alias("n_chosen"))
    pairs = picked.where("word <> rival").groupBy("word", "rival").agg(
        F.count("*").alias("slots"), F.count_distinct("conversation_id").alias("conversations"),
        F.avg("confidence").alias("mean_confidence"), F.avg("rival_confidence").alias("rival_confidence"),
    )
    return pairs.join(chosen, "word").select("word", "rival", "slots", "conversations", (F.col("slots") / F.col("n_chosen")).alias("share"), "mean_confidence", "rival_confidence")
