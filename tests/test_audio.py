"""Audio jobs: chunking round trip, mu-law decoding, screening, WAV export, silencing, feed segmentation.

Audio bytes here are made up for the test.
"""

import datetime as dt
import io
import random
import struct

import numpy as np
from pyspark.sql import functions as F

from voxframe.functions.audio import MULAW_DECODE, SLICE_BYTES, mulaw_encode, wav_header
from voxframe.operators import audio as A

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FILES = "path string, modification_time timestamp, length bigint, content binary"

def wav_bytes(fmt, data, channels=1, rate=8000, bits=8, extra_chunk=False):
    block = channels * bits // 8
    fmt_body = struct.pack("<HHIIHH", fmt, channels, rate, rate * block, block, bits)
    chunks = b"fmt " + struct.pack("<I", len(fmt_body)) + fmt_body
    if extra_chunk:
        chunks += b"LIST" + struct.pack("<I", 3) + b"abc\x00"  # odd size, padded
    chunks += b"data" + struct.pack("<I", len(data)) + data
    return b"RIFF" + struct.pack("<I", 4 + len(chunks)) + b"WAVE" + chunks

def files_df(spark, items):
    return spark.createDataFrame([(p, T0, len(c), c) for p, c in items], FILES)

def test_mulaw_table_known_values():
    assert MULAW_DECODE[0xFF] == 0 and MULAW_DECODE[0x7F] == 0
    assert MULAW_DECODE[0x00] == -32124 and MULAW_DECODE[0x80] == 32124
    samples = MULAW_DECODE.astype(np.int16)
    assert np.array_equal(MULAW_DECODE[mulaw_encode(samples)], samples)

def test_chunk_round_trip_and_edges(spark):
    all_bytes = bytes(range(256)) * 5
    items = [("/a/all.wav", all_bytes), ("/a/exact.wav", b"x" * 1024), ("/a/empty.wav", b""),
             ("/a/.hidden.wav", b"abc"), ("/a/notes.txt", b"abc")]
    files = files_df(spark, items)
    for size in (512, 100, 0):
        rows = A.chunk_audio(files, size).collect()
        by = {}
        for r in rows:
            by.setdefault(r.path, []).append(r)
        assert set(by) == {"/a/all.wav", "/a/exact.wav"}
        for path, content in items[:2]:
            rs = sorted(by[path], key=lambda r: r.chunk_no)
            assert [r.chunk_no for r in rs] == list(range(1, len(rs) + 1))
            assert rs[-1].is_marker and rs[-1].chunk is None
            assert b"".join(bytes(r.chunk) for r in rs[:-1]) == content
            if size:
                assert len(rs) - 1 == -(-len(content) // size)
    assert A.chunk_audio(files, -1).count() == 0

def test_scan_and_screen(spark):
    pcm = np.array([0, 1000, -1000, 32767, -32768], dtype="<i2").tobytes()
    items = [("/b/2.wav", wav_bytes(7, b"\xff\x00\x80", extra_chunk=True)), ("/b/1.wav", wav_bytes(1, pcm, bits=16)),
             ("/b/0.wav", b""), ("/b/t.wav", b"just text"), ("/b/r.ul", b"\x01\x02"), ("/b/.p.wav", b"RIFF")]
    files = files_df(spark, items)
    scan = [(r.path, r.file_no) for r in A.scan_audio(files).orderBy("file_no").collect()]
    assert scan == [("/b/0.wav", 1), ("/b/1.wav", 2), ("/b/2.wav", 3), ("/b/t.wav", 4)]
    st = {r.path: (r.status, r.audio_bytes) for r in A.screen_audio(files).collect()}
    assert st == {"/b/2.wav": ("wav_mulaw", 3), "/b/1.wav": ("wav_pcm", 10), "/b/0.wav": ("empty", 0),
                  "/b/t.wav": ("not_audio", 0), "/b/r.ul": ("raw_mulaw", 2), "/b/.p.wav": ("not_audio", 0)}
    dec = {r.path: r for r in A.decode_audio(files).collect()}
    p = dec["/b/1.wav"]
    assert (p.n_samples, p.sample_sum, p.min_sample, p.max_sample) == (5, -1.0, -32768.0, 32767.0)
    m = dec["/b/2.wav"]
    assert (m.n_samples, m.sample_sum) == (3, float(MULAW_DECODE[[0xFF, 0x00, 0x80]].sum()))
    f = {r.path: r for r in A.decode_audio(files, "float").collect()}
    assert f["/b/1.wav"].min_sample == -1.0

def test_decode_matches_numpy_on_long_file(spark):
    rng = np.random.default_rng(7)
    data = rng.integers(0, 256, 50_001, dtype=np.uint8).tobytes()
    files = files_df(spark, [("/c/long.ul", data)])
    r = A.decode_audio(files).collect()[0]
    want = MULAW_DECODE[np.frombuffer(data, dtype=np.uint8)].astype(np.int64)
    assert (r.n_samples, r.sample_sum, r.min_sample, r.max_sample) == (len(want), float(want.sum()), float(want.min()), float(want.max()))

def test_export_wav_is_playable(spark):
    legs = spark.createDataFrame([("s-1", 1, bytes(range(200)))], "session_id string, channel int, speech binary")
    r = A.export_call_audio(legs).collect()[0]
    assert r.file_name == "s-1-1.wav"
    raw = bytes(r.wav)
    assert len(raw) == 244 and raw[20:22] == b"\x07\x00" and raw[40:44] == struct.pack("<I", 200)
    assert struct.unpack("<I", raw[4:8])[0] == len(raw) - 8
    assert raw[44:] == bytes(range(200))
    with io.BytesIO(raw) as fh:
        assert fh.read(4) == b"RIFF"

def test_silence_spans_brute_force(spark):
    speech = bytes(range(256)) * 40  # 10240 bytes
    legs = spark.createDataFrame([("s", 1, speech), ("s", 2, speech)], "session_id string, channel int, speech binary")
    spans = [("s", 1, 0.1, 0.2), ("s", 1, 0.15, 0.25), ("s", 1, 1.2, 9.0)]
    sp = spark.createDataFrame(spans, "session_id string, channel int, start_s double, end_s double")
    got = {r.channel: r for r in A.silence_spans(legs, sp).collect()}
    want = bytearray(speech)
    n = 0
    for i in range(len(want)):
        if any(a <= i / 8000 < b for _, _, a, b in spans):
            want[i] = 0xFF
            n += 1
    assert bytes(got[1].speech) == bytes(want) and got[1].n_silenced == n
    assert bytes(got[2].speech) == speech and got[2].n_silenced == 0

def test_segment_feed(spark):
    def blob(n):
        return b"\x01" * n

    rows = [(1, 0, blob(512), False), (1, 1, blob(10), False), (1, 2, None, True), (1, 3, None, True),
            (1, 4, b"", False), (1, 5, blob(512), False), (1, 6, b"", False), (1, 7, blob(3), False),
            (2, 0, None, True), (2, 1, blob(4), False)]
    rows.append(rows[1])
    feed = spark.createDataFrame([(f, s, T0, b, m) for f, s, b, m in rows],
                                 "feed_id bigint, seq bigint, ts timestamp, speech binary, is_marker boolean")
    got = sorted(tuple(r) for r in A.segment_conversations(feed).collect())
    assert got == [
        (1, 1, 0, 1, 2, 522, "marker"),
        (1, 2, 4, 4, 0, 0, "empty_blob"),
        (1, 3, 5, 6, 1, 512, "empty_blob"),
        (1, 4, 7, 7, 1, 3, "end_of_feed"),
        (2, 1, 1, 1, 1, 4, "end_of_feed"),
    ]


def test_wav_header_of_any_length(spark):
    from voxframe.functions.audio import WAV_MULAW
    from voxframe.operators.audio import screen_audio

    def chunk(name, body):
        return name + len(body).to_bytes(4, "little") + body

    fmt = WAV_MULAW.to_bytes(2, "little") + (1).to_bytes(2, "little") + (8000).to_bytes(4, "little") * 2 + (1).to_bytes(2, "little") + (8).to_bytes(2, "little")
    rows = []
    for size in (10, 6000, 20000):
        wav = b"RIFF\0\0\0\0WAVE" + chunk(b"LIST", b"x" * size) + chunk(b"fmt ", fmt) + chunk(b"data", b"\xff" * 800)
        rows.append((f"/in/{size}.wav", len(wav), bytearray(wav)))
    got = screen_audio(spark.createDataFrame(rows, "path string, length long, content binary")).collect()
    assert [(r.status, r.audio_bytes) for r in got] == [("wav_mulaw", 800)] * 3

def test_stereo_calls_of_any_rate_and_sample_size(spark):
    """A 440 Hz and a 1 kHz tone come out as such at 8 kHz; a 6 kHz tone, which 8 kHz audio cannot carry, is removed."""
    def tones(rate, high=0):
        t = np.arange(rate) / rate
        return np.stack([9000 * np.sin(2 * np.pi * 440 * t) + high * np.sin(2 * np.pi * 6000 * t), 9000 * np.sin(2 * np.pi * 1000 * t)], axis=1)

    def pcm(samples, bits):
        if bits == 8:
            return (np.rint(samples / 256) + 128).astype(np.uint8).tobytes()
        wide = (np.rint(samples).astype("<i4") << 16).reshape(-1, 1).view(np.uint8)
        return wide[:, 4 - bits // 8 :].tobytes()

    items = [(f"/a/{rate}.wav", wav_bytes(1, pcm(tones(rate, 9000 if rate > 12000 else 0), 16), 2, rate, 16)) for rate in (8000, 11025, 24000, 44100, 48000)]
    items += [(f"/a/bits{bits}.wav", wav_bytes(1, pcm(tones(16000), bits), 2, 16000, bits)) for bits in (8, 24, 32)]
    items += [("/a/none.wav", wav_bytes(7, b"", 2)), ("/a/mono.wav", wav_bytes(7, b"ab")), ("/a/float.wav", wav_bytes(3, b"abcdefgh", 2, bits=32)),
              ("/a/bits12.wav", wav_bytes(1, b"abcdef", 2, bits=12)), ("/a/text.wav", b"hello"), ("/a/nothing.wav", b"")]
    rows = A.import_stereo_calls(files_df(spark, items)).collect()
    want = tones(8000)
    legs = {(r.path, r.channel): r for r in rows if r.error is None}
    for path, _ in items[:8]:
        for channel in (1, 2):
            row = legs.pop((path, channel))
            got = MULAW_DECODE[np.frombuffer(row.speech, np.uint8)].astype(float)
            assert row.n_bytes == len(got) == 8000 and row.is_customer == (channel == 2)
            off = np.abs(got - want[:, channel - 1])[50:-50]
            assert off.max() < 600, (path, channel, off.max())
    assert {key: bytes(r.speech) for key, r in legs.items()} == {("/a/none.wav", 1): b"", ("/a/none.wav", 2): b""}
    assert {r.path: r.error for r in rows if r.error} == {
        "/a/mono.wav": "not stereo", "/a/float.wav": "no mu-law or PCM WAV file: wav_other", "/a/bits12.wav": "unsupported sample size: 12",
        "/a/text.wav": "no mu-law or PCM WAV file: not_audio", "/a/nothing.wav": "no mu-law or PCM WAV file: empty"}


def wav_info(head: bytes | None) -> dict | None:
    """A plain walk over the RIFF chunks of a WAV header."""
    if head is None or len(head) < 12 or head[:4] != b"RIFF" or head[8:12] != b"WAVE":
        return None
    info = {"format_code": None, "channels": None, "sample_rate": None, "bits": None,
            "block_align": None, "data_offset": None, "data_size": None}
    off = 12
    while off + 8 <= len(head):
        cid = head[off:off + 4]
        size = int.from_bytes(head[off + 4:off + 8], "little")
        body = off + 8
        if cid == b"fmt " and body + 16 <= len(head):
            info["format_code"] = int.from_bytes(head[body:body + 2], "little")
            info["channels"] = int.from_bytes(head[body + 2:body + 4], "little")
            info["sample_rate"] = int.from_bytes(head[body + 4:body + 8], "little")
            info["block_align"] = int.from_bytes(head[body + 12:body + 14], "little")
            info["bits"] = int.from_bytes(head[body + 14:body + 16], "little")
        elif cid == b"data":
            info["data_offset"] = body
            info["data_size"] = size
            break
        off = body + size + (size & 1)
    return info


def test_wav_headers_match_a_plain_walk(spark):
    draw = random.Random(2)
    heads = [None, b"", b"RIFF", b"RIFF\0\0\0\0WAVE", b"RIFF\0\0\0\0WAVEdata\xff\xff\xff\xffabc"]
    for n in [*range(4), 15, 16, 17, 40] * 6:
        chunks = [(draw.choice([b"LIST", b"fmt ", b"junk"]), draw.randbytes(draw.choice([0, 1, 16, 18, 5000]))) for _ in range(n)]
        whole = b"RIFF\0\0\0\0WAVE" + b"".join(kind + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2) for kind, body in chunks)
        whole += draw.choice([b"", b"data\x05\0\0\0hello"])
        heads.append(whole[: draw.choice([len(whole), draw.randrange(len(whole) + 1)])])
    rows = spark.createDataFrame(list(enumerate(heads)), "id int, content binary").select("id", wav_header(F.col("content")).alias("wav"))
    for row in rows.collect():
        expected = wav_info(heads[row.id])
        for name in ("channels", "sample_rate", "bits", "format_code", "block_align"):
            if expected and (expected[name] or 0) >= 2**31:
                expected[name] = None
        assert (row.wav and row.wav.asDict()) == expected, heads[row.id][:80]


def test_a_batch_of_slices_takes_little_memory(spark):
    rows_at_once = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert rows_at_once * SLICE_BYTES <= 16_000_000
