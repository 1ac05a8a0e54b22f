"""The full results table agrees with the jobs it is assembled from, over the sample tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from voxframe.operators import replies as R
from voxframe.operators import results as S


@pytest.fixture(scope="module")
def reply_log(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "stt_replies.parquet"))


def test_nested_columns_match_their_jobs(spark, reply_log):
    table = {(r.conversation_id, r.seq): r for r in S.decode_reply_log(reply_log, "final").collect() if not r.completed}
    words = defaultdict(list)
    for w in R.word_table(reply_log).collect():
        words[(w.conversation_id, w.seq)].append(w)
    speakers = {(a.conversation_id, a.seq, a.word_no): a for a in S.align_speakers(reply_log).collect()}
    updates = defaultdict(list)
    for u in S.speaker_updates(reply_log).collect():
        updates[(u.conversation_id, u.seq)].append(u)
    alts = defaultdict(list)
    for a in R.nbest(reply_log, 3).collect():
        alts[(a.conversation_id, a.seq)].append(a)
    from voxframe.operators.replies import keyword_hit_rows, result_replies

    hits = defaultdict(lambda: defaultdict(list))
    for h in keyword_hit_rows(result_replies(reply_log)).collect():
        hits[(h.conversation_id, h.seq)][h.keyword].append(((h.result_no, h.hit_no), (h.start_s, h.end_s, h.confidence)))

    assert table
    for key, row in table.items():
        if row.error is not None and not row.is_final:
            continue  # an error row
        ws = sorted(words[key], key=lambda w: w.word_no)
        assert [w.word for w in row.words] == [w.word for w in ws]
        assert [(w.start_s, w.end_s, w.confidence) for w in row.words] == [(w.start_s, w.end_s, w.confidence) for w in ws]
        assert [(w.speaker, w.speaker_confidence) for w in row.words] == [
            ((speakers[key + (w.word_no,)].speaker, speakers[key + (w.word_no,)].speaker_confidence)
             if key + (w.word_no,) in speakers else (None, None))
            for w in ws
        ]
        assert [(u.start_s, u.speaker, u.confidence) for u in row.speaker_updates] == [
            (u.start_s, u.speaker, u.confidence) for u in sorted(updates[key], key=lambda u: u.label_no)
        ]
        assert list(row.alternatives) == [a.transcript for a in sorted(alts[key], key=lambda a: a.rank)]
        want_kw = {k: [v for _, v in sorted(lst)] for k, lst in hits[key].items()}
        got_kw = {k: [(h.start_s, h.end_s, h.confidence) for h in v] for k, v in (row.keywords or {}).items()}
        assert got_kw == want_kw


def test_partial_mode_keeps_interim_rows_without_speakers(spark, reply_log):
    final = S.decode_reply_log(reply_log, "final")
    partial = S.decode_reply_log(reply_log, "partial").collect()
    interim = [r for r in partial if not r.is_final and not r.completed and r.error is None]
    assert interim
    assert all(w.speaker is None for r in interim for w in r.words)
    assert len(partial) == final.count() + len(interim)
