"""Live calls with their replies, silenced audio and recorded calls, against plain Python over the sample tables."""

import collections
import io
import os
import random
import wave

import numpy as np
import pytest

from voxframe.functions.audio import MULAW_DECODE
from voxframe.functions.spans import merged_spans
from voxframe.operators import recordings as R
from voxframe.operators import replies, results
from voxframe.operators.legs import speech_packets
from voxframe.plans import recordings
from voxframe.plans.replies import complete_reply_log

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_complete_mode(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    log = spark.read.parquet(os.path.join(folder, "stt_replies.parquet"))
    found = {(r.conversation_id, r.seq): r for r in complete_reply_log(spark, folder).collect()}
    joined = {(r.conversation_id, r.seq): r for r in replies.complete_transcripts(log).collect()}
    plain = {(r.conversation_id, r.seq): r for r in results.status_rows(log).collect()}
    for key, row in joined.items():
        same = ("utterance_no", "text", "start_s", "end_s", "confidence")
        assert [found[key][c] for c in same] == [row[c] for c in same] and len(found[key].words) == row.n_words
    status = {key: row for key, row in found.items() if key not in joined}
    assert set(status) <= set(plain) and all(not row.words and row.utterance_no == 0 for row in status.values())
    landed = {key for key in plain if key not in status}  # errors that an utterance took over, since interim ones wait here too
    assert len(landed) <= sum(row.error is not None for key, row in found.items() if key in joined)


def test_replies_with_interim_results_wait_for_their_labels(spark):
    # Made up for the test: a reply without a final result, then its labels.
    payloads = [
        '{"state": "listening"}',
        '{"result_index": 0, "results": [{"final": false, "alternatives": [{"transcript": "hel", "timestamps": [["hel", 0.5, 0.9]]}]}]}',
        '{"speaker_labels": [{"from": 0.5, "speaker": 1, "confidence": 0.5}]}',
        '{"result_index": 1, "results": [{"final": false, "alternatives": [{"transcript": "x"}]}, {"final": true, "alternatives": [{"transcript": "hello ", "timestamps": [["hello", 1.5, 1.9]], "word_confidence": [["hello", 0.7]]}]}]}',
        '{"error": "lost"}',
        '{"state": "listening"}',
    ]
    rows = [("c", i, None, p, None) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, "conversation_id string, seq long, ts timestamp, payload string, diagnostic string")
    empty, hello, done = results.complete_reply_log(log).orderBy("seq").collect()
    assert (empty.seq, empty.text, empty.words, empty.error) == (1, "", [], None)
    assert (hello.text, hello.start_s, hello.end_s, hello.error, hello.utterance_no) == ("hello ", 0.0, 1.9, "lost", 2)
    assert hello.words[0].confidence == 0.7 and hello.words[0].speaker is None
    assert done.completed and done.seq == 5
    assert [r.text for r in results.decode_reply_log(log, "complete").orderBy("seq").collect()] == ["", "hello ", ""]


def covered(spans, at):
    return any(low <= at < high for low, high in spans)


def test_merged_spans_cover_the_same_moments(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), low, low + draw.randint(1, 6)) for low in (draw.randint(0, 60) for _ in range(40))]
    merged = collections.defaultdict(list)
    for row in merged_spans(spark.createDataFrame(rows, "k string, low long, high long"), ["k"]).collect():
        merged[row.k].append((row.low, row.high))
    for key in "ab":
        given = [(low, high) for k, low, high in rows if k == key]
        assert all(covered(given, at) == covered(merged[key], at) for at in range(70))
        spans = sorted(merged[key])
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_requests_to_silence(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.01", "recording_files.parquet"))
    session, lasts = R.read_recordings(files).where("channel = 1").selectExpr("session_id", "octet_length(speech) / 8000d").first()
    asked = [(session, 1, 0.5, 1.0), (session, 1, 1.0, 1.25), (session, None, None, 0.25), (session, 1, 2.0, 1.0), (session, 1, float("nan"), 1.0),
             (session, 1, lasts + 5, None), (session, 1, -3.0, -1.0), ("nobody", None, None, None), (session, 9, 0.0, 1.0), (session, 1, lasts - 0.125, lasts + 9)]
    requests = spark.createDataFrame([(i, *row) for i, row in enumerate(asked)], "request_id long, session_id string, channel int, start_s double, end_s double")
    spans = R.silence_request_spans(requests, files)
    reasons = {row.request_id: row.reason for row in spans.where("channel = 1 or channel is null or channel = 9").collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "reversed", 4: "not_a_number", 5: "outside", 6: "outside", 7: "no_recording", 8: "no_recording", 9: None}
    merged = merged_spans(spans.where("reason is null and channel = 1"), ["session_id", "channel"], "start_s", "end_s").orderBy("start_s").collect()
    assert [(row.start_s, row.end_s) for row in merged] == [(0.0, 0.25), (0.5, 1.25), (lasts - 0.125, lasts)]


def test_both_legs_in_one_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    legs = {(r.session_id, r.channel): MULAW_DECODE[np.frombuffer(r.speech, np.uint8)].astype(int) for r in recordings.read_recordings(spark, folder).collect()}
    found = {row.session_id: row for row in recordings.mix_call_audio(spark, folder).collect()}
    assert set(found) == {s for s, c in legs if c == 1 and (s, 2) in legs} and found
    for session, row in found.items():
        with wave.open(io.BytesIO(row.wav)) as file:
            assert (file.getnchannels(), file.getframerate(), file.getsampwidth()) == (1, 8000, 2)
            samples = np.frombuffer(file.readframes(file.getnframes()), "<i2")
        both = np.zeros(max(len(legs[session, 1]), len(legs[session, 2])), int)
        for channel in (1, 2):
            both[: len(legs[session, channel])] += legs[session, channel]
        assert (samples * 2 == both).all() and len(samples) == len(both)


def test_a_replay_is_cancelled_at_its_deadline(spark):
    meta = b'{"vgwSessionId": "s", "callSequenceNumber": 1, "isCustomerSpeechData": true, "vgwVoiceChannelNumber": 1, "callerPhoneNumber": "", "agentPhoneNumber": "", "ciscoGuid": ""}'
    files = [("s-1-metadata.json", meta), ("s-1-mulaw.bin", b"xx"), ("s-2-metadata.json", b"{"), ("s-2-mulaw.bin", b"xx"), ("s.process-mulaw", b"")]
    table = spark.createDataFrame(files, "path string, content binary").selectExpr("path", "timestamp_seconds(1000) modification_time", "content")
    for as_of, n in ((4599, 0), (4600, 1), (9999, 1)):
        found = R.stuck_replays(table, 3600, spark.sql(f"select timestamp_seconds({as_of})").first()[0]).collect()
        assert len(found) == n and all(row.ended_channels == [1] for row in found)
    assert R.stuck_replays(table).count() == 0
