"""Transcription of live legs from a stream, and of a folder under two sets of options."""

import collections
import hashlib
import json
import os
import random

from voxframe.functions.text import count_edits
from voxframe.operators.legs import speech_packets
from voxframe.operators.transcribe import RecognizerOptions
from voxframe.plans import transcription


def test_edits_between_word_lists():
    def brute_force(a, b):
        """(edits, changed) by dynamic programming over all prefixes."""
        best = {(0, 0): (0, 0)}
        for i in range(len(a) + 1):
            for j in range(len(b) + 1):
                ways = []
                if i:
                    ways.append((best[i - 1, j][0] + 1, best[i - 1, j][1]))
                if j:
                    ways.append((best[i, j - 1][0] + 1, best[i, j - 1][1]))
                if i and j:
                    differ = a[i - 1] != b[j - 1]
                    ways.append((best[i - 1, j - 1][0] + differ, best[i - 1, j - 1][1] + differ))
                if ways:
                    best[i, j] = min(ways)
        return best[len(a), len(b)]

    draw = random.Random(1)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randint(0, 9)) for _ in range(2))
        inserted, dropped, changed = count_edits(a, b)
        assert (inserted + dropped + changed, changed) == brute_force(a, b) and inserted - dropped == len(b) - len(a) and min(inserted, dropped) >= 0


def test_two_sets_of_options(spark, data_dir):
    class Sayer:
        """Made up for the test: says other words once a customization is set."""

        def __init__(self, options):
            self.words = ["good", "day", "sir"] if options.language_customization else ["good", "bay"]

        def transcribe(self, conversation_id, chunks):
            list(chunks)
            spoken = [[word, i, i + 1] for i, word in enumerate(self.words)]
            yield json.dumps({"state": "listening"})
            yield json.dumps({"result_index": 0, "results": [{"final": True, "alternatives": [{"transcript": " ".join(self.words), "timestamps": spoken}]}]})
            yield json.dumps({"state": "listening"})

    folder = os.path.join(data_dir, "sf0.1")
    rows = transcription.compare_recognizer_options(spark, folder, Sayer, None, RecognizerOptions(language_customization="bank")).collect()
    good = [row for row in rows if row.error_before is None]
    assert good and len(good) < len(rows)
    assert {(r.n_before, r.n_after, r.inserted, r.dropped, r.changed, r.changed_share) for r in good} == {(2, 3, 1, 0, 1, 1.0)}
    assert all((r.n_before, r.n_after) == (0, 0) and r.error_after for r in rows if r not in good)
