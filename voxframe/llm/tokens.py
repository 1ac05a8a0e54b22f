"""Hashes of the tokens of many texts at once, computed on Arrow buffers with NumPy.

The text operators need word n-grams of whole corpora.  Building Python
strings for them costs more than everything else, so tokens are cut and hashed
on the raw UTF-8 bytes of an Arrow column: no token ever becomes an object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: One random 64-bit value per byte value; fixed, so that hashes agree between tasks and runs.
BYTE_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE_BYTES = b" \t\n\v\f\r"
DIGITS_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x41, 0x5B)) + bytes(range(0x80, 0x100))


def byte_classes(*groups: bytes) -> np.ndarray:
    """Class of each byte value: the number of its group from 1, or 0 (a separator)."""
    classes = np.zeros(256, dtype=np.uint8)
    for number, group in enumerate(groups, start=1):
        classes[list(group)] = number
    return classes


#: Tokens are runs of anything but ASCII white space.
BLANK_SEPARATED = byte_classes(bytes(sorted(set(range(256)) - set(SPACE_BYTES))))
#: Tokens are runs of letters, digits and non-ASCII characters.
WORDS = byte_classes(DIGITS_LETTERS)
#: Tokens are runs of letters and digits, or runs of other visible characters.
WORDS_AND_MARKS = byte_classes(DIGITS_LETTERS, bytes(sorted(set(range(0x21, 0x7F)) - set(DIGITS_LETTERS))))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset :] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


class Tokens:
    """Token hashes of a column of texts.

    ``hashes`` holds the tokens of all texts in order; text ``i`` owns
    ``hashes[first[i]:first[i + 1]]``.  ``prefixes[n]`` are hashes of the first
    ``n`` bytes of each token (the whole token if it is shorter).
    """

    def __init__(self, texts: pa.Array, classes: np.ndarray, lower: bool = True, prefixes: tuple[int, ...] = ()):
        raw, bounds = text_bytes(texts)
        kind = classes[raw]
        starts = np.empty(len(raw), dtype=bool)
        starts[:1] = True
        np.not_equal(kind[1:], kind[:-1], out=starts[1:])
        starts[bounds[:-1][bounds[:-1] < len(raw)]] = True
        starts &= kind != 0
        inside = np.flatnonzero(kind)
        start_at = np.flatnonzero(starts)
        self.first = np.searchsorted(start_at, bounds)
        self.prefixes: dict[int, np.ndarray] = {}
        if not len(start_at):
            self.hashes = np.zeros(0, dtype=np.uint64)
            self.prefixes = {n: self.hashes for n in prefixes}
            return
        head = np.searchsorted(inside, start_at)
        position = np.arange(len(inside)) - np.repeat(head, np.diff(np.append(head, len(inside))))
        values = BYTE_VALUES.copy()
        if lower:
            values[0x41:0x5B] = values[0x61:0x7B]
        parts = values[raw[inside]] * powers(STEP, int(position.max()) + 1)[position]
        self.hashes = mix(np.add.reduceat(parts, head))
        for n in prefixes:
            self.prefixes[n] = mix(np.add.reduceat(np.where(position < n, parts, np.uint64(0)), head) + np.uint64(n))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` tokens inside a text, and where each text's runs start.

        A text with fewer tokens, but not none, has its whole sequence as its one run.
        """
        counts = np.diff(self.first)
        n_runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(n_runs)])
        factors = mix(np.arange(1, n + 1, dtype=np.uint64) * STEP) | np.uint64(1)
        at = np.arange(first[-1]) - np.repeat(first[:-1], n_runs) + np.repeat(self.first[:-1], n_runs)
        total = np.zeros(len(at), dtype=np.uint64)
        last = np.repeat(self.first[1:], n_runs)
        padded = np.concatenate([self.hashes, np.zeros(n, dtype=np.uint64)])
        for k in range(n):
            total += np.where(at + k < last, padded[at + k] * factors[k], np.uint64(0))
        return mix(total + np.repeat(np.minimum(counts, n), n_runs).astype(np.uint64)), first


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose texts hold about ``max_bytes`` at most (a longer text stands alone)."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths + 64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
