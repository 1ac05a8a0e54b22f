"""Byte-level BPE ids of whole texts, with the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute

from .memo import forget, learn, worker_table
from .tokens import byte_classes, text_bytes

#: White space that takes one byte, and the last two bytes of wider white space (some other characters share them).
SPACE = byte_classes(b"\t\n\v\f\r ").astype(bool)
WIDE_SPACE = np.zeros((256, 256), dtype=bool)
for _space in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000":
    WIDE_SPACE[tuple(_space.encode()[-2:])] = True
#: Last two bytes of a letter, for those of ASCII and Latin-1.
LETTER = np.zeros((256, 256), dtype=bool)
LETTER[:, list(ascii_letters.encode())] = True
LETTER[0xC3, 0x80:0xC0] = True
LETTER[0xC3, [0x97, 0xB7]] = False  # the signs for times and divided by
#: First bytes of characters that are no white space.
VISIBLE = ~SPACE
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

#: New words that go to the tokenizer as one text.
JOINED_WORDS = 500


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def units(texts: pa.Array, marks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before white space, after single line ends and between a letter and a mark.

    The tokenizer's own split never joins characters across such a cut, so the
    ids of the parts are the ids of the text.  ``marks`` tells for each byte whether it is
    such a mark.  Returns the parts of all texts in order, and where each text's begin.
    """
    raw, bounds = text_bytes(texts)
    starts = np.zeros(len(raw) + 1, dtype=bool)
    starts[bounds] = True
    spaces = np.flatnonzero(SPACE[raw])
    spaces = spaces[~(SPACE[raw[spaces - 1]] | WIDE_SPACE[raw[spaces - 2], raw[spaces - 1]]) | starts[spaces]]
    starts[spaces] = True
    line_ends = spaces[(raw[spaces] != 0x20) & (spaces + 1 < len(raw))] + 1
    starts[line_ends[VISIBLE[raw[line_ends]]]] = True
    ends = np.flatnonzero(marks[raw])
    starts[ends[LETTER[raw[ends - 2], raw[ends - 1]]]] = True
    starts[-1] = True
    at = np.flatnonzero(starts)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw))
    return parts, np.searchsorted(at, bounds)


class Encoder:
    """Encodes texts; each distinct word is given to the tokenizer once as long as the worker remembers it.

    A call costs more than the encoding of a word, so new words go to the
    tokenizer many at a time, as one text.  Every token stands for a known number
    of bytes, which tells where the ids of each word end.  With ``plain``, the
    strings of special tokens are ordinary text; otherwise they get their own ids.
    """

    def __init__(self, tokenizer_file: str, plain: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known = worker_table(f"{tokenizer_file} {plain}")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        whole = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())  # never cut these
        self.marks = byte_classes(bytes(set(punctuation.encode()) - set(whole.encode()))).astype(bool)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids, in any order."""
        plain, other = [], []
        for part in parts:
            word = part[1:]
            (plain if word and part[0] == " " and word == word.strip() else other).append(part)
        for at in range(0, len(other), 10_000):
            here = other[at : at + 10_000]
            yield from zip(here, (ids.astype("<u2").tobytes() for ids in self._texts(here)), strict=True)
        groups = [plain[at : at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        for group in groups:
            (ids,) = self._texts(["".join(group)])
            word_ends = np.cumsum(pa.compute.binary_length(pa.array(group)).to_numpy())
            ends = (np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends) * 2 + 2).tolist()
            codes = ids.astype("<u2").tobytes()
            yield from zip(group, map(codes.__getitem__, map(slice, [0, *ends], ends)), strict=True)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 16-bit integers; none for null."""
        parts, first = units(texts, self.marks)
        parts = parts.dictionary_encode()
        words, at = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()
        passing = learn(self.known, words, self._ids)
        found = list(map(self.known.__getitem__, words))
        forget(self.known, passing)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        begin = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        source = np.arange(ends[-1]) + np.repeat(begin[at] - ends[:-1], sizes[at])
        ids = np.frombuffer(b"".join(found), dtype="<u2")[source].tobytes()
        bounds = (ends[first] * 2).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
