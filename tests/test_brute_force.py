"""Jobs without an SQL statement, checked over the sample tables against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from voxframe.plans import audio, replies, text

FOLDERS = ["sf0.01", "sf0.1"]

# G.711 mu-law expansion, computed from its definition for the check.
_MU = np.array(
    [(-1 if (~b & 0xFF) & 0x80 else 1) * ((((((~b & 0xFF) & 0x0F) << 3) + 0x84) << (((~b & 0xFF) & 0x70) >> 4)) - 0x84)
     for b in range(256)],
    dtype=np.int64,
)


def _chunks(content: bytes):
    """RIFF chunks of a WAV file as (id, body offset, declared size)."""
    off = 12
    while off + 8 <= len(content):
        cid = content[off:off + 4]
        size = int.from_bytes(content[off + 4:off + 8], "little")
        yield cid, off + 8, size
        off += 8 + size + (size & 1)


def _screen(name: str, content: bytes):
    if len(content) == 0:
        return "empty", 0, None
    if content[:4] == b"RIFF" and content[8:12] == b"WAVE":
        fmt = data = None
        for cid, body, size in _chunks(content):
            if cid == b"fmt " and fmt is None:
                fmt = int.from_bytes(content[body:body + 2], "little")
            if cid == b"data":
                data = (body, size)
                break
        if fmt is not None:
            status = {7: "wav_mulaw", 1: "wav_pcm"}.get(fmt, "wav_other")
            return status, data[1] if data else 0, data
    if name.endswith(".ul"):
        return "raw_mulaw", len(content), (0, len(content))
    return "not_audio", 0, None


def _files(spark, data_dir, folder):
    return spark.read.parquet(os.path.join(data_dir, folder, "audio_files.parquet")).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_screen_and_decode_match_plain_python(spark, data_dir, folder):
    files = _files(spark, data_dir, folder)
    screened = {r.path: (r.status, r.audio_bytes) for r in audio.screen_audio(spark, os.path.join(data_dir, folder)).collect()}
    decoded = {r.path: r for r in audio.decode_audio(spark, os.path.join(data_dir, folder)).collect()}
    for f in files:
        content = bytes(f.content)
        status, n_audio, region = _screen(f.path.rsplit("/", 1)[-1], content)
        assert screened[f.path] == (status, n_audio), f.path
        if status not in ("wav_mulaw", "wav_pcm", "raw_mulaw"):
            assert f.path not in decoded
            continue
        off, size = region
        raw = np.frombuffer(content[off:off + size], dtype=np.uint8)
        if status == "wav_pcm":
            s = raw[: len(raw) // 2 * 2].view("<i2").astype(np.int64)
        else:
            s = _MU[raw]
        got = decoded[f.path]
        assert got.n_samples == len(s)
        assert got.sample_sum == float(s.sum())
        assert (got.min_sample, got.max_sample) == ((float(s.min()), float(s.max())) if len(s) else (0.0, 0.0))


def _final_words(spark, data_dir, folder):
    """Folded final words per reply, from the decoded word table."""
    from voxframe.operators.replies import word_table

    rows = spark.read.parquet(os.path.join(data_dir, folder, "stt_replies.parquet"))
    return [r for r in word_table(rows).collect() if r.is_final]


def _fold(w: str) -> str:
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", w).casefold())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_words_within_bounds(spark, data_dir, folder):
    exact = Counter(_fold(r.word) for r in _final_words(spark, data_dir, folder))
    total = sum(exact.values())
    k = 50
    got = [(r.word, r.occurrences) for r in text.approx_top_words(spark, os.path.join(data_dir, folder)).collect()]
    assert len(got) <= k
    assert [c for _, c in got] == sorted((c for _, c in got), reverse=True)
    for w, c in got:
        assert abs(c - exact[w]) <= 0.01 * total
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    returned = {w for w, _ in got}
    for w, c in exact.items():
        if c > kth + 0.01 * total:
            assert w in returned


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_confidence_quantiles_within_rank_bounds(spark, data_dir, folder):
    from voxframe.operators.replies import result_replies

    per_day = defaultdict(list)

    rows = spark.read.parquet(os.path.join(data_dir, folder, "stt_replies.parquet"))
    ts = {(r.conversation_id, r.seq): r.ts for r in result_replies(rows).select("conversation_id", "seq", "ts").collect()}
    for r in _final_words(spark, data_dir, folder):
        if r.confidence is not None:
            per_day[ts[(r.conversation_id, r.seq)].date()].append(r.confidence)
    got = {r.day: r for r in text.approx_confidence_quantiles(spark, os.path.join(data_dir, folder)).collect()}
    assert set(got) == set(per_day)
    for day, vals in per_day.items():
        vals.sort()
        n = len(vals)
        assert got[day].n == n
        for q, v in ((0.25, got[day].q25), (0.5, got[day].q50), (0.75, got[day].q75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            want = q * n
            assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1


def _mask(text_in: str, phrases: list[str]) -> tuple[str, int]:
    """Digits in runs of three or more become X, listed phrases become stars, scanning left to right."""
    out = list(text_in)
    i = 0
    while i < len(out):
        if out[i] in "0123456789":
            j = i
            while j < len(out) and out[j] in "0123456789":
                j += 1
            if j - i >= 3:
                out[i:j] = "X" * (j - i)
            i = j
        else:
            i += 1
    s = "".join(out)
    low = s.lower()
    words = sorted({" ".join(p.split()).lower() for p in phrases if p.split()}, key=lambda x: (-len(x), x))
    res = list(s)
    n = 0
    i = 0
    while i < len(s):
        hit = None
        if i == 0 or not s[i - 1].isalpha():
            for w in words:
                end = i + len(w)
                if low[i:end] == w and (end == len(s) or not s[end].isalpha()):
                    hit = end
                    break
        if hit is not None:
            res[i:hit] = "*" * (hit - i)
            n += 1
            i = hit
        else:
            i += 1
    return "".join(res), n


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_transcripts_match_plain_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    terms = spark.read.parquet(os.path.join(path, "watch_terms.parquet")).collect()
    phrases = [t.phrase.strip() for t in terms if t.list_name == "profanity"]
    utt = {(r.conversation_id, r.seq): r.text for r in replies.decode_utterances(spark, path).collect()}
    got = {(r.conversation_id, r.seq): (r.text, r.masked_words) for r in text.mask_transcripts(spark, path).collect()}
    assert set(got) == set(utt)
    masked = 0
    for key, t in utt.items():
        want = _mask(t, phrases) if t is not None else (None, 0)
        assert got[key] == want, key
        masked += want[1]
    assert masked >= 0
