"""The recognizer plug-in and result delivery, with made-up recognizers and senders (no network)."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from voxframe.operators import audio as A
from voxframe.operators.replies import classify_responses
from voxframe.operators.transcribe import RecognizerOptions, transcribe
from voxframe.sinks.results import deliver_results


def test_chunks_reach_the_recognizer_in_order_and_failures_become_errors(spark):
    class EchoRecognizer:
        """Made up for the test: replies with a hex digest of the audio it got, and fails on one file."""

        def __init__(self, options):
            self.options = options

        def transcribe(self, conversation_id, chunks):
            data = b"".join(chunks)
            if conversation_id.endswith("broken.wav"):
                raise RuntimeError("recognizer went away")
            yield json.dumps({"state": "listening"})
            yield json.dumps({"result_index": 0, "results": [{"final": True, "alternatives": [
                {"transcript": data.hex(), "confidence": 1.0}]}]})
            yield json.dumps({"state": "listening"})

    files = spark.createDataFrame(
        [("/in/a.wav", bytes(range(256)) * 9), ("/in/b.wav", b"\x01\x02\x03"), ("/in/broken.wav", b"xyz" * 300)],
        "path string, content binary",
    )
    chunks = A.chunk_content(files, 100).withColumnRenamed("path", "conversation_id")
    replies = transcribe(chunks, EchoRecognizer, RecognizerOptions(), partitions=3).cache()
    kinds = {(r.conversation_id, r.seq): r.kind for r in classify_responses(replies).collect()}
    assert kinds[("/in/broken.wav", 0)] == "error"
    text = {r.conversation_id: json.loads(r.payload) for r in replies.filter(F.col("seq") == 1).collect()}
    for path, content in [("/in/a.wav", bytes(range(256)) * 9), ("/in/b.wav", b"\x01\x02\x03")]:
        assert text[path]["results"][0]["alternatives"][0]["transcript"] == content.hex()


def test_reading_receipts_sends_nothing_again(spark, scratch_dir):
    def noted(batch):
        # Made-up receiver: leaves a file for each call.
        open(os.path.join(scratch_dir, uuid.uuid4().hex), "w").close()
        return [(200, None) for _ in batch]

    rows = spark.createDataFrame([("c1", 1, False)], "conversation_id string, seq bigint, completed boolean")
    receipts = deliver_results(rows, noted)
    assert receipts.count() == receipts.count() == 1
    assert len(os.listdir(scratch_dir)) == 1


def test_delivery_survives_failures(spark):
    def flaky(batch):
        # Made-up receiver: accepts every document but one, which it always refuses.
        out = []
        for doc in batch:
            d = json.loads(doc)
            if d["seq"] == 3:
                out.append((503, "unavailable"))
            else:
                out.append((200, None))
        return out

    rows = spark.createDataFrame(
        [("c1", i, False, f"text {i}") for i in range(6)],
        "conversation_id string, seq bigint, completed boolean, text string",
    )
    receipts = {r.seq: r for r in deliver_results(rows, flaky, max_attempts=2, max_delay_s=1).collect()}
    assert len(receipts) == 6
    assert receipts[3].status == "failed" and receipts[3].attempts == 2 and receipts[3].http_status == 503
    for seq in (0, 1, 2, 4, 5):
        assert receipts[seq].status == "delivered" and receipts[seq].acked_at is not None
