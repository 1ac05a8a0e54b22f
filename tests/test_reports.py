"""Ordering helpers and reports checked against brute force."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from voxframe.functions.ordering import global_row_number, running_sum_and_peak, running_totals
from voxframe.operators import text as X

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_global_row_number_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 30), rng.choice("abcdefg") + str(rng.randint(0, 99))) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, w string")
    got = global_row_number(df, [F.col("k").desc(), F.col("w")], [-F.col("k"), F.substring("w", 1, 1)], "n")
    got = sorted((r.n, r.k, r.w) for r in got.collect())
    want = sorted(rows, key=lambda x: (-x[0], x[1]))
    assert [(k, w) for _, k, w in got] == want
    assert [n for n, _, _ in got] == list(range(1, 501))


def test_running_totals_per_key(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), s * 1_000_003, rng.randint(0, 9)) for s in range(300)]
    df = spark.createDataFrame(rows, "key int, seq bigint, v bigint")
    got = running_totals(df, ["key"], [F.col("seq")], F.floor(F.col("seq") / 50_000_000), {"acc": F.col("v")}, "n")
    got = {(r.key, r.seq): (r.acc, r.n) for r in got.collect()}
    for key in (1, 2, 3):
        acc = n = 0
        for k, s, v in sorted(rows, key=lambda x: x[1]):
            if k == key:
                acc += v
                n += 1
                assert got[(k, s)] == (acc, n)


def test_running_peak_across_buckets(spark):
    rows = [(T0 + dt.timedelta(hours=h), d) for h, d in [(0, 3), (1, -2), (2, 5), (3, -6), (4, 1)]]
    df = spark.createDataFrame(rows, "ts timestamp, delta bigint")
    got = running_sum_and_peak(df, [], "ts", F.floor(F.unix_micros("ts") / 3_600_000_000), "delta", "lvl", "pk")
    assert [(r.lvl, r.pk) for r in got.orderBy("ts").collect()] == [(3, 3), (1, 3), (6, 6), (0, 6), (1, 6)]


def test_word_frequency_and_spotting(spark):
    import json
    # Made-up replies and watch terms for the test.
    words = [("Straße", 0.9), ("STRASSE", 0.8), ("late", 0.2), ("fee", 0.7), ("late", 0.5), ("fee", 0.6)]
    msg = {"result_index": 0, "results": [{"final": True, "alternatives": [{
        "transcript": " ".join(w for w, _ in words), "confidence": 0.8,
        "timestamps": [[w, float(i), i + 0.5] for i, (w, _) in enumerate(words)],
        "word_confidence": [[w, c] for w, c in words]}]}]}
    replies = spark.createDataFrame([("c", 1, T0, json.dumps(msg), None)],
                                    "conversation_id string, seq bigint, ts timestamp, payload string, diagnostic string")
    freq = {r.word: (r.occurrences, r.rank) for r in X.word_frequency(replies).collect()}
    assert freq == {"fee": (2, 1), "late": (2, 2), "strasse": (2, 3)}
    terms = spark.createDataFrame(
        [(1, "  Late FEE ", "keyword", T0), (2, "late fee", "keyword", T0), (3, "strasse", "keyword", T0),
         (4, "damn", "profanity", T0)], "term_id bigint, phrase string, list_name string, added_at timestamp")
    hits = sorted((r.term_id, r.start_word_no, r.score) for r in X.spot_keywords(replies, terms, 0.3).collect())
    assert hits == [(1, 4, 0.5), (2, 4, 0.5), (3, 0, 0.9), (3, 1, 0.8)]


def test_mask_text(spark):
    df = spark.createDataFrame([("call 12 or 5551234, damn it", ), ("Damnation DAMN 123",), (None,)], "text string")
    got = [tuple(r) for r in X.mask_text(df, ["damn", "oh my"]).collect()]
    assert got == [("call 12 or XXXXXXX, **** it", 1), ("Damnation **** XXX", 1), (None, 0)]


def test_mask_transcripts_takes_a_list_of_any_length(spark):
    """The replies and phrases are made up for the test."""
    import json

    said = "oh my DARN 1234 darned word99999 !?x"
    reply = json.dumps({"result_index": 0, "results": [{"final": True, "alternatives": [{"transcript": said, "confidence": 0.9}]}]})
    replies = spark.sql("select 'c' as conversation_id, 1L as seq, timestamp'2026-03-02' as ts, cast(null as string) as diagnostic").withColumn("payload", F.lit(reply))
    terms = spark.range(150_000).selectExpr("id as term_id", "'profanity' as list_name", "concat('word', id) as phrase").unionByName(
        spark.createDataFrame([(-1, "profanity", " oh my "), (-2, "profanity", "darn"), (-3, "keyword", "darned"), (-4, "profanity", "!?")],
                              "term_id bigint, list_name string, phrase string"))
    assert [(r.text, r.masked_words) for r in X.mask_transcripts(replies, terms).collect()] == [
        ("***** **** 1234 darned ********* !?x".replace("1234", "XXXX"), 3)]
