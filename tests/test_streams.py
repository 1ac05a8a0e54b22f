"""Each streaming job against its batch form over the sample tables.

At the default watermark delays no sample row is late, so every stream must
give exactly the rows of the batch job it mirrors.
"""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from voxframe.operators.calls import build_call_packets, complete_calls
from voxframe.operators.results import decode_reply_log, suppress_false_completions_rows
from voxframe.plans import gateway, replies, streams


def _same(a, b):
    cols = sorted(b.columns)
    a, b = (Counter(map(tuple, df.select(*cols).collect())) for df in (a, b))
    assert a - b == Counter()
    assert b - a == Counter()


def test_stream_packets_equal_batch_packets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    live = streams.stream_packets(spark, folder)
    batch = gateway.build_call_packets(spark, folder).drop("call_id", "channel", "call_start")
    _same(live.drop("seq"), batch)


def test_stream_calls_equal_completed_calls(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _same(streams.stream_calls(spark, folder), gateway.complete_calls(spark, folder))


def test_stream_utterances_equal_suppressed_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    batch = replies.suppress_false_completions(spark, folder)
    _same(streams.stream_utterances(spark, folder).select(*batch.columns), batch)


@pytest.mark.parametrize("job", [
    "stream_arrival_rate",
    "stream_call_results",
    "stream_calls",
    "stream_packets",
    "stream_utterances",
    "transcribe_live_stream",
    "watch_files",
])
def test_tables_of_several_files_give_the_same_rows(spark, data_dir, scratch_dir, job):
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "sf0.001")
    for name in ("gateway_frames", "stt_replies", "live_replies", "audio_files", "recording_files"):
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        half = table.num_rows // 2
        os.makedirs(os.path.join(scratch_dir, f"{name}.parquet"))
        for number, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, os.path.join(scratch_dir, f"{name}.parquet", f"part-{number}.parquet"))
    expected = getattr(streams, job)(spark, folder)
    assert expected.count()
    _same(getattr(streams, job)(spark, scratch_dir), expected)


def test_stream_packets_restart_from_checkpoint(spark, data_dir, scratch_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(folder, "gateway_frames.parquet"))
    half = table.num_rows // 2
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "packets")
    os.makedirs(os.path.join(landing, "a"))
    pq.write_table(table.slice(0, half), os.path.join(landing, "a", "gateway_frames.parquet"))
    first = streams.stream_packets(spark, landing, out=out).count()
    os.makedirs(os.path.join(landing, "b"))
    pq.write_table(table.slice(half), os.path.join(landing, "b", "gateway_frames.parquet"))
    resumed = streams.stream_packets(spark, landing, out=out)
    batch = gateway.build_call_packets(spark, folder).drop("call_id", "channel", "call_start")
    assert 0 < first < batch.count()
    _same(resumed.drop("seq"), batch)
    # A run with nothing new adds nothing.
    again = streams.stream_packets(spark, landing, out=out)
    _same(again.drop("seq"), batch)


def test_stream_utterances_restart_from_checkpoint(spark, data_dir, scratch_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(folder, "stt_replies.parquet"))
    half = table.num_rows // 2
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "utterances")
    os.makedirs(os.path.join(landing, "a"))
    pq.write_table(table.slice(0, half), os.path.join(landing, "a", "stt_replies.parquet"))
    streams.stream_utterances(spark, landing, out=out).count()
    os.makedirs(os.path.join(landing, "b"))
    pq.write_table(table.slice(half), os.path.join(landing, "b", "stt_replies.parquet"))
    resumed = streams.stream_utterances(spark, landing, out=out)
    # Replies of the second half that were behind the watermark when they landed are dropped; nothing else is missing.
    first, second = (spark.read.parquet(os.path.join(landing, part, "stt_replies.parquet")) for part in "ab")
    watermark = first.agg({"ts": "max"}).first()[0] - timedelta(minutes=1)
    watermark -= timedelta(microseconds=watermark.microsecond % 1000)
    on_time = first.union(second.where(second["ts"] > watermark))
    _same(resumed, suppress_false_completions_rows(decode_reply_log(on_time)).select(*resumed.columns))


# ---- made-up frames and replies that land in several batches ---------------------------

START = datetime(2026, 1, 5, 9, 0, tzinfo=timezone.utc)


def _land(spark, landing, name, rows, schema, number):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"{number}", f"{name}.parquet.d"))
    (part,) = [f for f in os.listdir(os.path.join(landing, f"{number}", f"{name}.parquet.d")) if f.startswith("part-")]
    os.makedirs(os.path.join(landing, "tables", f"{number}"))
    shutil.copy(os.path.join(landing, f"{number}", f"{name}.parquet.d", part), os.path.join(landing, "tables", f"{number}", f"{name}.parquet"))
    return os.path.join(landing, "tables")


def _frame(conn, seq, minute, kind, session="s", customer=True):
    text = None
    if kind == "text":
        text = json.dumps({"action": "start", "siprecMetadata": {"vgwSessionID": session, "vgwIsCaller": customer}})
    return (conn, seq, START + timedelta(minutes=minute, milliseconds=seq), kind, text, bytearray(b"ab" * seq) if kind == "binary" else None)


def test_idle_reused_and_disordered_legs_give_the_batch_rows(spark, scratch_dir):
    """Made-up calls: a leg silent for 40 minutes, a reused session id, packets that land in the wrong order."""
    batches = [
        [_frame(1, 1, 0, "open"), _frame(1, 2, 0, "text"), _frame(1, 4, 1, "binary"), _frame(2, 1, 0, "open"), _frame(2, 2, 0, "text", "s", False), _frame(2, 3, 1, "binary")],
        [_frame(1, 3, 1, "binary"), _frame(1, 4, 1, "binary"), _frame(2, 4, 2, "close"), _frame(3, 1, 20, "open"), _frame(3, 2, 20, "text", "other"), _frame(3, 3, 21, "binary")],
        [_frame(1, 5, 41, "binary"), _frame(1, 6, 42, "close"), _frame(3, 4, 43, "binary")],
        [_frame(4, 1, 80, "open"), _frame(4, 2, 80, "text"), _frame(4, 3, 81, "binary"), _frame(4, 4, 82, "close"), _frame(3, 5, 83, "binary")],
        [_frame(5, 1, 300, "open"), _frame(5, 2, 300, "text"), _frame(5, 3, 301, "binary"), _frame(3, 6, 302, "close")],
    ]
    schema = "conn_id long, seq long, ts timestamp, kind string, text string, payload binary"
    frames = spark.createDataFrame([row for batch in batches for row in batch], schema)
    outs = [os.path.join(scratch_dir, name) for name in ("packets", "calls")]
    for number, batch in enumerate(batches):
        landed = _land(spark, scratch_dir, "gateway_frames", batch, schema, number)
        packets = streams.stream_packets(spark, landed, out=outs[0])
        found = streams.stream_calls(spark, landed, out=outs[1])
    _same(packets.drop("seq"), build_call_packets(frames).drop("call_id", "channel", "call_start"))
    _same(found, complete_calls(frames))
    assert {row.call_id for row in found.collect()} == {"s#1", "s#2", "s#3", "other#1"}
    written = spark.read.parquet(os.path.join(outs[1], "calls"))
    assert written.count() == written.select("call_id").distinct().count()


def test_replies_after_pauses_give_the_batch_rows(spark, scratch_dir):
    """Made-up replies: a long pause before the completion, a late-landing label, an utterance held at the end."""

    def reply(conversation, seq, minute, **content):
        return (conversation, seq, START + timedelta(minutes=minute, milliseconds=seq), json.dumps(content), None)

    def final(text):
        return [{"final": True, "alternatives": [{"transcript": text}]}]

    labels = [{"from": 0.0, "to": 1.0, "speaker": 1, "confidence": 0.5, "final": True}]
    batches = [
        [reply("a", 1, 0, state="listening"), reply("a", 2, 0, results=final("one"), result_index=0), reply("b", 1, 0, state="listening")],
        [reply("b", 3, 5, error="lost"), reply("b", 2, 5, results=final("two"), result_index=0)],
        [reply("a", 3, 30, speaker_labels=labels), reply("a", 4, 31, state="listening")],
        [reply("b", 4, 60, state="listening"), reply("b", 5, 61, results=final("three"), result_index=1)],
    ]
    schema = "conversation_id string, seq long, ts timestamp, payload string, diagnostic string"
    log = spark.createDataFrame([row for batch in batches for row in batch], schema)
    for number, batch in enumerate(batches):
        landed = _land(spark, scratch_dir, "stt_replies", batch, schema, number)
        found = streams.stream_utterances(spark, landed, out=os.path.join(scratch_dir, "utterances"))
    expected = suppress_false_completions_rows(decode_reply_log(log)).select(*found.columns)
    assert expected.count() == 4  # the completion after an error is a false one
    _same(found, expected)
