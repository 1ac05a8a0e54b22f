"""Audio helpers: G.711 mu-law by rule, WAV header walking, slice-level NumPy UDFs.

Audio cells can be tens of megabytes, so jobs never hand a whole file to
Python: they cut it into fixed slices with ``substring`` on the JVM side,
run these vectorized helpers over the slices and aggregate per file in Spark.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes per slice handed to Python (even, so 16-bit samples never straddle).  Spark
#: hands over 10,000 rows at once, so this bounds the memory of a Python worker.
SLICE_BYTES = 1024

#: WAV format codes.
WAV_PCM = 1
WAV_MULAW = 7

_MULAW_BIAS = 0x84
_MULAW_CLIP = 32635


def _mulaw_decode_table() -> np.ndarray:
    """All 256 mu-law bytes decoded to 16-bit linear values (ITU-T G.711 rule)."""
    u = (~np.arange(256, dtype=np.int32)) & 0xFF
    sign = u & 0x80
    exponent = (u >> 4) & 0x07
    mantissa = u & 0x0F
    magnitude = (((mantissa << 3) + _MULAW_BIAS) << exponent) - _MULAW_BIAS
    return np.where(sign != 0, -magnitude, magnitude).astype(np.int16)


MULAW_DECODE = _mulaw_decode_table()


def mulaw_encode(samples: np.ndarray) -> np.ndarray:
    """16-bit linear samples to mu-law bytes (ITU-T G.711 rule)."""
    x = samples.astype(np.int32)
    sign = np.where(x < 0, 0x80, 0)
    mag = np.minimum(np.abs(x), _MULAW_CLIP) + _MULAW_BIAS
    exponent = np.floor(np.log2(mag)).astype(np.int32) - 7
    exponent = np.clip(exponent, 0, 7)
    mantissa = (mag >> (exponent + 3)) & 0x0F
    return (~(sign | (exponent << 4) | mantissa) & 0xFF).astype(np.uint8)


def _unsigned(content: Column, offset: Column, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes at a 0-based offset of a binary column."""
    parts = [F.substring(content, (offset + i + 1).cast("int"), F.lit(1)) for i in reversed(range(width))]
    return F.conv(F.hex(F.concat(*parts)), 16, 10).cast("long")


WAV_INFO_TYPE = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("format_code", "channels", "sample_rate", "bits", "block_align")]
    + [T.StructField(n, T.LongType()) for n in ("data_offset", "data_size")]
)


@F.pandas_udf(WAV_INFO_TYPE)
def _unpacked(parts: pd.DataFrame) -> pd.DataFrame:
    """The numbers in the 16 bytes of a format chunk, beside the place of the audio."""
    unpacked = [struct.unpack("<HHIIHH", part) if part is not None else (None,) * 6 for part in parts["format"]]
    out = pd.DataFrame(unpacked, columns=["format_code", "channels", "sample_rate", "byte_rate", "block_align", "bits"], dtype="Int64")
    out["sample_rate"] = out["sample_rate"].where(out["sample_rate"] < 2**31)
    return out.assign(data_offset=parts["data_offset"].astype("Int64"), data_size=parts["data_size"].astype("Int64"))[WAV_INFO_TYPE.fieldNames()]


#: Chunks before the audio that nearly every WAV file has at most.
USUAL_CHUNKS = 16


def wav_header(content: Column) -> Column:
    """What the RIFF chunks of a WAV file say, read without moving more than 32 bytes of it to Python.

    Gives format code, channels, sample rate, bits per sample, block align and the
    offset and declared size of the data chunk (null where missing), or null when
    the bytes are not RIFF/WAVE.
    """
    length = F.length(content).cast("long")

    def step(found: Column, _: Column) -> Column:
        at = found["next"]
        here = at.isNotNull() & (at + 8 <= length)
        kind, size = F.substring(content, (at + 1).cast("int"), F.lit(4)), _unsigned(content, at + 4, 4)
        is_data = here & (kind == F.lit(b"data"))
        is_format = here & (kind == F.lit(b"fmt ")) & (at + 24 <= length)
        return F.struct(
            F.when(here & ~is_data, F.least(at + 8 + size + size % 2, length)).alias("next"),
            F.when(is_format, at + 8).otherwise(found["format"]).alias("format"),
            F.when(is_data, at + 8).otherwise(found["data"]).alias("data"),
        )

    def walk(n_chunks: Column) -> Column:
        none = F.lit(None).cast("long")
        start = F.struct(F.lit(12).cast("long").alias("next"), none.alias("format"), none.alias("data"))
        return F.aggregate(F.sequence(F.lit(1), n_chunks), start, step)

    def parts(found: Column) -> Column:
        size = F.when(found["data"].isNotNull(), _unsigned(content, found["data"] - 4, 4))
        return F.struct(F.substring(content, (found["format"] + 1).cast("int"), F.lit(16)).alias("format"), found["data"].alias("data_offset"), size.alias("data_size"))

    usual = F.transform(F.array(walk(F.lit(USUAL_CHUNKS))), lambda found: F.when(found["next"].isNull(), found).otherwise(walk((length / 8 + 1).cast("int"))))
    is_wav = (F.substring(content, F.lit(1), F.lit(4)) == F.lit(b"RIFF")) & (F.substring(content, F.lit(9), F.lit(4)) == F.lit(b"WAVE"))
    return F.when(is_wav, _unpacked(F.when(is_wav, F.transform(usual, parts)[0])))


SUMMARY_TYPE = T.StructType(
    [T.StructField("n", T.LongType())] + [T.StructField(n, T.DoubleType()) for n in ("total", "lo", "hi")]
)


@F.pandas_udf(SUMMARY_TYPE)
def slice_summary(chunk: pd.Series, codec: pd.Series) -> pd.DataFrame:
    """Sample count, sum, min and max of one audio slice (``mulaw`` or ``pcm16``)."""
    n, tot, lo, hi = [], [], [], []
    for b, c in zip(chunk, codec):
        raw = np.frombuffer(bytes(b) if b is not None else b"", dtype=np.uint8)
        if c == "pcm16":
            raw = raw[: len(raw) - (len(raw) % 2)]
            s = raw.view("<i2").astype(np.int64)
        else:
            s = MULAW_DECODE[raw].astype(np.int64)
        n.append(int(s.size))
        tot.append(float(s.sum()) if s.size else 0.0)
        lo.append(float(s.min()) if s.size else None)
        hi.append(float(s.max()) if s.size else None)
    return pd.DataFrame({"n": n, "total": tot, "lo": lo, "hi": hi})


def linear_frames(raw: bytes, codec: str, width: int) -> np.ndarray:
    """Stereo frames as 16-bit values, one column per track; ``width`` is the bytes of one sample.

    Of PCM samples with more than 16 bits the highest 16 are kept.
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    data = data[: len(data) - len(data) % (2 * width)].reshape(-1, 2, width)
    if codec == "mulaw":
        return MULAW_DECODE[data[:, :, 0]]
    if width == 1:
        return (data[:, :, 0].astype(np.int16) - 128) * 256
    return np.ascontiguousarray(data[:, :, -2:]).view("<i2")[:, :, 0]


def filter_reach(rate: int) -> int:
    """Input frames on either side that one 8 kHz sample is computed from."""
    return -(-8 * max(rate, 8000) // 8000)


def resample_frames(frames: np.ndarray, rate: int, first_frame: int, first_sample: int, n: int) -> np.ndarray:
    """``n`` samples at 8 kHz, from ``first_sample`` on, of audio whose ``first_frame`` is the first row given.

    A windowed-sinc low-pass filter removes what 8 kHz audio cannot carry.
    Beyond the given rows the audio counts as silent.
    """
    if rate == 8000:
        at = first_sample - first_frame
        return frames[at : at + n]
    reach, cutoff = filter_reach(rate), min(1.0, 8000 / rate)
    at = np.arange(first_sample, first_sample + n) * rate
    place = at // 8000 - first_frame
    taps = np.arange(1 - reach, reach + 1)
    away = taps - (at % 8000 / 8000)[:, None]
    weights = np.sinc(cutoff * away) * np.cos(np.pi / 2 * np.clip(away / reach, -1, 1)) ** 2
    weights /= weights.sum(axis=1, keepdims=True)
    rows = place[:, None] + taps
    inside = (rows >= 0) & (rows < len(frames))
    near = frames[np.where(inside, rows, 0)]
    out = np.einsum("st,stc->sc", np.where(inside, weights, 0.0), near)
    return np.clip(np.rint(out), -32768, 32767).astype(np.int16)


@F.pandas_udf(T.StructType([T.StructField("left", T.BinaryType()), T.StructField("right", T.BinaryType())]))
def split_stereo_slice(
    chunk: pd.Series, codec: pd.Series, width: pd.Series, rate: pd.Series, first_frame: pd.Series, first_sample: pd.Series, n: pd.Series
) -> pd.DataFrame:
    """The two tracks of a stereo slice as 8 kHz mu-law bytes (see :func:`resample_frames`)."""
    left, right = [], []
    for b, c, w, *place in zip(chunk, codec, width, rate, first_frame, first_sample, n):
        samples = resample_frames(linear_frames(bytes(b), c, int(w)), *map(int, place))
        left.append(mulaw_encode(samples[:, 0]).tobytes())
        right.append(mulaw_encode(samples[:, 1]).tobytes())
    return pd.DataFrame({"left": left, "right": right})


def le_bytes(value: Column, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes as binary."""
    h = F.lpad(F.hex(value.cast("long")), width * 2, "0")
    parts = [F.substring(h, width * 2 - 2 * i - 1, 2) for i in range(width)]
    return F.unhex(F.concat(*parts))


def slices(content: Column, start: Column, length: Column, size: int = SLICE_BYTES) -> Column:
    """Array of ``(slice_no, bytes)`` covering ``length`` bytes of ``content`` from 0-based ``start``."""
    n = F.ceil(length / F.lit(size)).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        idx,
        lambda i: F.struct(
            i.alias("slice_no"),
            F.substring(content, start + 1 + i * size, F.least(F.lit(size), length - i * size)).alias("chunk"),
        ),
    )


@F.pandas_udf(T.BinaryType())
def mix_slices(first: pd.Series, second: pd.Series) -> pd.Series:
    """Half the sum of two mu-law slices as 16-bit samples; the shorter one goes on silently."""

    def mix(a: bytes, b: bytes) -> bytes:
        total = np.zeros(max(len(a), len(b)), dtype=np.int32)
        for leg in (a, b):
            total[: len(leg)] += MULAW_DECODE[np.frombuffer(leg, dtype=np.uint8)]
        return (total // 2).astype("<i2").tobytes()

    return pd.Series([mix(a, b) for a, b in zip(first, second, strict=True)])
