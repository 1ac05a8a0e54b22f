"""Reply classification, decoding, speaker pairing and status rows on a hand-built reply log.

All replies below are made up for the test.
"""

import datetime as dt
import json

from voxframe.operators import replies as R
from voxframe.operators import results as S

T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "conversation_id string, seq bigint, ts timestamp, payload string, diagnostic string"


def res(final, words, confs=None, idx=None, transcript=None, labels=None, extra_alts=(), keywords=None):
    alt = {"transcript": transcript if transcript is not None else "".join(w + " " for w, _, _ in words),
           "timestamps": [[w, s, e] for w, s, e in words]}
    if confs is not None:
        alt["confidence"] = 0.9
        alt["word_confidence"] = [[w, c] for (w, _, _), c in zip(words, confs)]
    r = {"final": final, "alternatives": [alt] + [{"transcript": t} for t in extra_alts]}
    if keywords:
        r["keywords_result"] = keywords
    msg = {"results": [r]}
    if idx is not None:
        msg["result_index"] = idx
    if labels is not None:
        msg["speaker_labels"] = labels
    return json.dumps(msg)


def lab(frm, spk, conf):
    return {"from": frm, "to": frm + 0.1, "speaker": spk, "confidence": conf, "final": False}


LISTEN = json.dumps({"state": "listening"})

ROWS = [
    ("c1", 0, LISTEN),
    ("c1", 1, res(False, [("hel", 0.5, 0.7)], idx=0)),
    ("c1", 2, res(True, [("hello", 0.5, 0.9), ("world", 1.0, 1.4)], [0.8, 0.6], idx=0, extra_alts=("Hello", "HELLO"))),
    ("c1", 3, json.dumps({"speaker_labels": [lab(0.5, 1, 0.8), lab(0.5, 2, 0.7), lab(9.9, 3, 0.5)]})),
    ("c1", 4, res(True, [("a", 2.0, 2.2)], [0.7], idx=1, labels=[lab(2.0, 0, 0.9)])),
    ("c1", 5, res(True, [("b", 3.0, 3.2)], [0.5], idx=2)),
    ("c1", 6, json.dumps({"error": "boom"})),
    ("c1", 7, LISTEN),
    ("c1", 8, None),
    ("c2", 0, LISTEN),
    ("c2", 1, json.dumps({"state": "listening", "error": "x"})),
    ("c2", 2, json.dumps({"state": "closing"})),
    ("c2", 3, '{"results": [{"final": tru'),
    ("c2", 4, json.dumps({"results": []})),
    ("c2", 5, json.dumps({"results": [{"final": True, "alternatives": [{"transcript": "q", "timestamps": [["q", 1.0]]}]}]})),
    ("c2", 6, res(True, [("z", 4.0, 4.5)])),
    ("c2", 7, json.dumps({"error": "e2"})),
    ("c3", 0, LISTEN),
    ("c3", 1, json.dumps({"error": "lost"})),
    ("c3", 2, LISTEN),
    ("c4", 0, LISTEN),
    ("c4", 1, json.dumps({"result_index": 0, "results": [
        {"final": True, "alternatives": [{"transcript": "x ", "timestamps": [["x", 0.1, 0.2]]}],
         "keywords_result": {"foo": [{"normalized_text": "foo", "start_time": 0.1, "end_time": 0.2, "confidence": 0.9}]}},
        {"final": True, "alternatives": [{"transcript": "y ", "timestamps": [["y", 0.3, 0.4]]}],
         "keywords_result": {"foo": [{"normalized_text": "foo", "start_time": 0.3, "end_time": 0.4, "confidence": 0.8}]}},
    ]})),
]


def replies_df(spark):
    rows = [(c, s, T0 + dt.timedelta(seconds=10 * i), p, None if p else "diag") for i, (c, s, p) in enumerate(ROWS)]
    rows.append(rows[2])  # delivered twice
    return spark.createDataFrame(rows, SCHEMA)


def by_key(rows, *cols):
    return {tuple(getattr(r, c) for c in cols): r for r in rows}


def test_classification(spark):
    got = {(r.conversation_id, r.seq): (r.kind, r.reason) for r in R.classify_responses(replies_df(spark)).collect()}
    assert len(got) == len(ROWS)
    assert got[("c1", 0)] == ("state", None)
    assert got[("c1", 3)] == ("speakers", None)
    assert got[("c1", 4)] == ("result_speakers", None)
    assert got[("c1", 8)] == ("ignored", None)
    assert got[("c2", 1)] == ("invalid", "mixed")
    assert got[("c2", 2)] == ("invalid", "unknown_state")
    assert got[("c2", 3)] == ("invalid", "malformed")
    assert got[("c2", 4)] == ("ignored", None)
    assert got[("c2", 5)] == ("invalid", "bad_field")


def test_word_lists_of_the_wrong_shape_are_bad_fields(spark):
    lists = [
        ({"timestamps": ["x"]}, "invalid"), ({"timestamps": "x"}, "invalid"), ({"timestamps": [["x", 1]]}, "invalid"), ({"timestamps": [None]}, "invalid"),
        ({"word_confidence": ["x"]}, "invalid"), ({"timestamps": None}, "result"), ({"timestamps": []}, "result"), ({"timestamps": [["x", 0.1, 0.5]]}, "result"),
    ]
    rows = [("c", i, T0, json.dumps({"results": [{"final": True, "alternatives": [{"transcript": "x", **words}]}]}), None) for i, (words, _) in enumerate(lists)]
    got = {r.seq: (r.kind, r.reason) for r in R.classify_responses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (kind, "bad_field" if kind == "invalid" else None) for i, (_, kind) in enumerate(lists)}


def test_utterances_and_words(spark):
    df = replies_df(spark)
    u = by_key(R.decode_utterances(df).collect(), "conversation_id", "seq")
    assert (u[("c1", 2)].utterance_no, u[("c1", 2)].confidence, u[("c1", 2)].start_s, u[("c1", 2)].end_s) == (1, 0.9, 0.5, 1.4)
    assert (u[("c2", 6)].utterance_no, u[("c2", 6)].confidence) == (0, -1.0)
    w = by_key(R.word_table(df).collect(), "conversation_id", "seq", "word_no")
    assert w[("c1", 2, 1)].word == "world" and w[("c1", 2, 1)].confidence == 0.6
    assert w[("c1", 1, 0)].confidence is None  # interim words carry no confidence
    nb = sorted((r.seq, r.rank, r.transcript) for r in R.nbest(df, 3).collect() if r.conversation_id == "c1")
    assert nb == [(2, 2, "Hello"), (2, 3, "HELLO")]
    ct = by_key(R.complete_transcripts(df).collect(), "conversation_id", "seq")[("c4", 1)]
    assert (ct.text, ct.n_words, ct.start_s, ct.end_s) == ("x y ", 2, 0.1, 0.4)
    kw = spark.createDataFrame([("foo",)], "keyword string")
    hits = sorted((r.result_no, r.hit_no, r.start_s) for r in R.keyword_hits(df, kw).collect())
    assert hits == [(0, 0, 0.1), (1, 0, 0.3)]


def test_pairing_alignment_and_updates(spark):
    df = replies_df(spark)
    p = by_key(S.pair_speaker_messages(df).collect(), "conversation_id", "seq")
    assert (p[("c1", 2)].outcome, p[("c1", 2)].label_seq) == ("labels", 3)
    assert (p[("c1", 4)].outcome, p[("c1", 4)].label_seq) == ("own", 4)
    assert (p[("c1", 5)].outcome, p[("c1", 5)].error) == ("error", "boom")
    assert (p[("c2", 6)].outcome, p[("c2", 6)].error) == ("error", "e2")
    assert p[("c4", 1)].outcome == "end"
    a = by_key(S.align_speakers(df).collect(), "conversation_id", "seq", "word_no")
    assert (a[("c1", 2, 0)].speaker, a[("c1", 2, 0)].speaker_confidence) == (1, 0.8)
    assert (a[("c1", 2, 1)].speaker, a[("c1", 2, 1)].speaker_confidence) == (-1, -1.0)
    assert a[("c1", 5, 0)].speaker is None
    up = sorted((r.seq, r.label_no, r.speaker) for r in S.speaker_updates(df).collect())
    assert up == [(2, 1, 2), (2, 2, 3)]


def test_status_rows_and_suppression(spark):
    df = replies_df(spark)
    st = sorted((r.conversation_id, r.seq, r.error, r.completed) for r in S.status_rows(df).collect())
    assert st == [("c1", 7, None, True), ("c3", 1, "lost", False), ("c3", 2, None, True)]
    kept = {(r.conversation_id, r.seq, r.completed) for r in S.suppress_false_completions(df).collect()}
    assert ("c3", 2, True) not in kept and ("c3", 1, False) in kept
    assert ("c1", 7, True) not in kept  # the error landed on the utterance just before
    res_rows = by_key(S.decode_reply_log(df, "final").collect(), "conversation_id", "seq", "completed")
    assert res_rows[("c1", 5, False)].error == "boom"
    assert ("c1", 1, False) not in res_rows  # interim dropped in final mode
    assert ("c1", 1, False) in by_key(S.decode_reply_log(df, "partial").collect(), "conversation_id", "seq", "completed")
    kw = res_rows[("c4", 1, False)].keywords
    assert [h.start_s for h in kw["foo"]] == [0.1, 0.3]
    words = res_rows[("c1", 2, False)].words
    assert [(w.word, w.speaker) for w in words] == [("hello", 1), ("world", -1)]


def test_final_utterances_call_columns(spark):
    rows = [("sess-a-b-2-1-0", 0, T0, LISTEN, None),
            ("sess-a-b-2-1-0", 1, T0 + dt.timedelta(seconds=5.5), res(True, [("hi", 0.1, 0.2)], [0.9], idx=0), None),
            ("/x/y-1-2-3.wav", 0, T0, LISTEN, None),
            ("/x/y-1-2-3.wav", 1, T0 + dt.timedelta(seconds=2), res(True, [("yo", 0.1, 0.2)], [0.9], idx=0), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    f = by_key(S.final_utterances(df).collect(), "conversation_id")
    assert (f[("sess-a-b-2-1-0",)].call_id, f[("sess-a-b-2-1-0",)].channel, f[("sess-a-b-2-1-0",)].latency_s) == ("sess-a-b#2", 1, 5)
    assert (f[("/x/y-1-2-3.wav",)].call_id, f[("/x/y-1-2-3.wav",)].channel) == ("/x/y-1-2-3.wav", 0)


def test_masked_words_next_to_digits(spark):
    from voxframe.operators.text import mask_text

    row = mask_text(spark.createDataFrame([("call 123darn 4567 darned",)], "text string"), ["darn"]).first()
    assert (row.text, row.masked_words) == ("call XXX**** XXXX darned", 1)


def test_complete_mode_joins_the_final_results_of_a_reply(spark):
    parts = [json.loads(x)["results"][0] for x in (
        res(True, [("good", 0.5, 0.7), ("day", 0.8, 1.0)], [0.9, 0.8], extra_alts=("Good day",), keywords={"day": [{"start_time": 0.8, "end_time": 1.0, "confidence": 0.8}]}),
        res(False, [("no", 1.1, 1.2)]),
        res(True, [("sir", 1.5, 1.9)], keywords={"sir": [{"start_time": 1.5, "end_time": 1.9, "confidence": 0.7}]}),
    )]
    log = [LISTEN, res(False, [("goo", 0.5, 0.6)], idx=0), json.dumps({"result_index": 0, "results": parts}), json.dumps({"speaker_labels": [lab(0.5, 0, 0.9), lab(1.5, 1, 0.6)]}), LISTEN]
    table = spark.createDataFrame([("c", i, T0, payload, None) for i, payload in enumerate(log)], SCHEMA)
    interim, utterance, done = S.decode_reply_log(table, "complete").orderBy("seq").collect()
    assert (interim.seq, interim.text, interim.words, interim.is_final) == (1, "", [], True)
    assert (utterance.seq, utterance.utterance_no, utterance.is_final, utterance.text) == (2, 1, True, "good day sir ")
    assert (utterance.confidence, utterance.start_s, utterance.end_s, utterance.alternatives) == (0.0, 0.5, 1.9, [])
    assert [(w.word, w.confidence, w.speaker) for w in utterance.words] == [("good", 0.9, 0), ("day", 0.8, -1), ("sir", None, 1)]
    assert set(utterance.keywords) == {"day", "sir"}
    assert (done.seq, done.completed) == (4, True)
