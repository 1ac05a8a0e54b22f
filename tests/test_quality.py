"""Call quality reports against SQL and plain Python over the sample tables."""

import collections
import os
import statistics

import numpy as np
import pytest
from sqlcheck import assert_same_rows

from voxframe.functions.audio import MULAW_DECODE
from voxframe.functions.text import fold
from voxframe.operators.legs import speech_packets
from voxframe.operators.quality import call_audio_health
from voxframe.operators.replies import confusion_network
from voxframe.plans import quality

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(("job", "sql"), [("reconcile_transcription", "RECONCILE_SQL"), ("agent_response_report", "AGENT_RESPONSE_SQL")])
def test_reports_match_sql(spark, data_dir, folder, job, sql):
    folder = os.path.join(data_dir, folder)
    assert assert_same_rows(getattr(quality, job)(spark, folder), folder, getattr(quality, sql)) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_audio_health(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    found = quality.call_audio_health(spark, folder)
    assert_same_rows(found.drop("level", "muted_s", "clipped"), folder, quality.AUDIO_HEALTH_SQL)
    frames = spark.read.parquet(os.path.join(folder, "gateway_frames.parquet"))
    audio = collections.defaultdict(list)
    for row in speech_packets(frames).collect():
        audio[row.conn_id].append(bytes(row.speech))
    for row in found.collect():
        samples = MULAW_DECODE[np.frombuffer(b"".join(audio[row.conn_id]), np.uint8)].astype(float)
        assert (row.muted_s, row.clipped) == ((samples == 0).sum() / 8000, (abs(samples) == 32124).sum())
        assert row.level == pytest.approx(np.sqrt((samples**2).mean())) if len(samples) else row.level is None


def test_gaps_across_hours(spark):
    # Made up for the test: packets on both sides of a full hour, one of them delivered twice.
    start = '{"action": "start", "siprecMetadata": {"vgwSessionID": "s", "vgwIsCaller": true}}'
    times = ["09:59:58", "09:59:59", "12:00:01", "12:00:02", "12:00:02"]
    rows = [(1, 0, "text", start, None, "09:59:57")] + [(1, min(i, 4), "binary", None, b"\xff\x80", at) for i, at in enumerate(times, 1)]
    frames = spark.createDataFrame(rows, "conn_id long, seq long, kind string, text string, payload binary, at string").selectExpr("*", "timestamp('2026-03-02 ' || at) as ts")
    row = call_audio_health(frames).first()
    assert (row.longest_gap_s, row.audio_s, row.clipped) == (7202.0, 8 / 8000, 4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_confused_words(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    slots = collections.defaultdict(list)
    for row in confusion_network(spark.read.parquet(os.path.join(folder, "stt_replies.parquet"))).collect():
        if row.word is not None and row.confidence is not None:
            slots[row.conversation_id, row.seq, row.slot_no].append((-row.confidence, row.candidate_no, fold(row.word)))
    chosen, pairs = collections.Counter(), collections.defaultdict(list)
    for (conversation, *_), candidates in slots.items():
        first, _, word = min(candidates)
        chosen[word] += 1
        for rival in {w for *_, w in candidates} - {word}:
            pairs[word, rival].append((conversation, -first, max(-c for c, _, w in candidates if w == rival)))
    found = {(r.word, r.rival): r for r in quality.confused_words(spark, folder).collect()}
    assert found.keys() == pairs.keys() and found
    for (word, rival), seen in pairs.items():
        row = found[word, rival]
        assert (row.slots, row.conversations, row.share) == (len(seen), len({c for c, *_ in seen}), len(seen) / chosen[word])
        assert row.mean_confidence == pytest.approx(statistics.fmean(c for _, c, _ in seen))
        assert row.rival_confidence == pytest.approx(statistics.fmean(c for *_, c in seen))
