"""SentencePiece ids of whole texts by a streaming Viterbi search, and back."""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memo import forget, learn, worker_table
from .tokens import slices

BLANK = "▁"
#: Blanks with the characters after them, up to the next blank.
UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words and pairs of pieces that a worker remembers at most.  It holds them while it works for other jobs, too.
MAX_WORDS, MAX_PAIRS = 200_000, 400_000


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model.

    A merge vocabulary has one right segmentation of every text.  It is the path
    on which each two neighbouring pieces are stable: merging their joined text
    by rank gives the same two pieces again.  Every position has exactly one
    piece that ends there on such a path, so the search keeps one backpointer
    for each position.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {texts[i]: i for i in plain}
        blanks = [i for i in plain if set(texts[i]) == {BLANK}]
        ordered = sorted(set(plain) - set(blanks), key=lambda i: (-model.get_score(i), i))
        self.rank = {texts[i]: at for at, i in enumerate(ordered)} | {texts[i]: len(ordered) for i in blanks}
        self.bytes = {int(texts[i][1:-1], 16): i for i in range(n) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids))
        self.sizes = self._sizes()
        self.spelled = {i: texts[i].replace(BLANK, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.stable = worker_table(f"{model_file} stable pairs")
        self.known = worker_table(f"{model_file} words")

    def _sizes(self) -> dict[str, tuple[int, ...]]:
        """Lengths that a piece with the given last three characters can have, longest first."""
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        return {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-ranked neighbours, leftmost first, until none is left."""
        parts, rank, never = list(text), self.rank, len(self.rank) + 1
        ranks = [rank.get(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) != never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank.get(parts[at] + parts[at + 1], never)
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged."""
        pair = (left, right)
        found = self.stable.get(pair)
        if found is None:
            if len(self.stable) >= MAX_PAIRS:
                self.stable.clear()
            found = self.merge(left + right) == [left, right]
            self.stable[sys.intern(left), sys.intern(right)] = found  # all pairs share the strings of their pieces
        return found

    def _extend(self, text: str, last: list) -> None:
        """Go on with the search to the end of a text; ``last`` holds the piece that ends at each position so far."""
        ids, sizes, stable, follows = self.ids, self.sizes, self.stable, self.follows
        for end in range(len(last), len(text) + 1):
            for size in sizes.get(text[end - 3 : end], (2, 1)):
                piece = text[end - size : end]
                if size <= end and (piece in ids or size == 1):
                    before = last[end - size]
                    if before is None or stable.get((before, piece)) or follows(before, piece):
                        last.append(piece)
                        break

    def search(self, text: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of a stream of strings.

        Only the last positions, as many as the longest piece has characters, can
        still be where a later piece begins.  Whenever the paths back from all of
        them meet in one position, the pieces before it are final: they are given
        out and forgotten.
        """
        window, last, done = "", [None], 0  # characters after the last final position; the piece that ends at each
        for more in text:
            window += more
            self._extend(window, last)
            end = len(window)
            if end >= done + 4 * self.longest:
                live = set(range(max(0, end + 1 - self.longest), end + 1))
                while len(live) > 1:
                    late = max(live)
                    live.remove(late)
                    live.add(late - len(last[late]) if late else 0)
                (meet,) = live
                if meet:
                    yield from self._path(last, meet)
                    window, last = window[meet:], last[meet:]
                done = len(window)
        yield from self._path(last, len(window))

    @staticmethod
    def _path(last: list, end: int) -> list[str]:
        """The pieces from the last final position to ``end``."""
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _ids(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each unit with its ids.  In alphabetical order, a word goes on where it first differs from the one before."""
        word, last, longest = "", [None], 4 * self.longest
        for unit in sorted(units):
            if len(unit) > longest:
                pieces = list(self.search(unit[at : at + longest] for at in range(0, len(unit), longest)))
            else:
                same = min(len(word), len(unit))
                while word[:same] != unit[:same]:
                    same -= 1
                del last[same + 1 :]
                word = unit
                self._extend(word, last)
                pieces = self._path(last, len(word))
            ids = list(map(self.ids.get, pieces))
            if None in ids:
                spelled = ([i] if i is not None else [self.bytes.get(b, self.unknown) for b in piece.encode()] for i, piece in zip(ids, pieces, strict=True))
                ids = list(chain.from_iterable(spelled))
            yield unit, struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null and empty texts.

        No piece goes on after a character into a blank, so all paths meet before
        every word, and words met before are looked up.
        """
        cut = []
        for text in texts:
            line = (BLANK + text.replace(" ", BLANK)) if text else ""
            if BLANK * 2 in line or line.endswith(BLANK):
                cut.append(UNIT.findall(line))
            else:
                cut.append([BLANK + word for word in line.split(BLANK)[1:]])
        passing = learn(self.known, chain.from_iterable(cut), self._ids, MAX_WORDS)
        ids = [b"".join(map(self.known.__getitem__, units)) for units in cut]
        forget(self.known, passing)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids, without the blank that encoding puts first."""
        spelled = b"".join(map(self.spelled.get, ids))
        return spelled.removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model_file: str | None = None, verify: bool = True) -> DataFrame:
    """``doc_id``, ``pieces`` (the ids), ``n_pieces`` and ``restored`` of every document.

    The ids equal those that the SentencePiece library gives for the model.
    ``restored`` says whether decoding gives the text back; it is null without
    ``verify``.  It is false for texts with U+2581, which the model writes for a
    blank.  Null and empty texts have no pieces and count as restored.
    """
    model_file = model_file or default_model()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].to_pylist()
                found = model.encode(texts)
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                ids = np.frombuffer(b"".join(found), dtype="<i4")
                same = [None] * len(texts)
                if verify:
                    every = ids.tolist()
                    same = [model.decode(every[a:b]) == (text or "") for text, a, b in zip(texts, bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())), pa.array(np.diff(bounds).astype(np.int64)), pa.array(same, pa.bool_())],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of a table with ``doc_id`` and ``pieces``; null pieces give a null text."""
    model_file = model_file or default_model()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if ids is None else model.decode(ids) for ids in part["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "pieces").mapInArrow(run, "doc_id long, text string")
