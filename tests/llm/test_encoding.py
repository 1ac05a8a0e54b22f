"""Token ids, their files and SentencePiece ids: exact against the libraries, and exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voxframe.llm import encode, pieces, token_files, token_store

ODD = [None, "", " ", "a", "  two  blanks ", "line\n\n next\n \n x", "end \t", "<|endoftext|>", "one <|endoftext|> two  <|endoftext|>x", "x" * 5000, "中文字 😀 é", "\x1c!\x1c a", "a b", "don't  stop 12 + 3", "\x00", "   ", "!"]


def texts():
    rnd = random.Random(9)
    parts = ["the", " ", "  ", "\n", "ing", "é", "文", "'s", "7", "==", "\t", "A", "　", "😀", ".", " a"]
    return ODD + ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(300)]


def library_ids(rows, plain):
    tokenizer = Tokenizer.from_file(encode.default_tokenizer())
    tokenizer.encode_special_tokens = plain
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in rows]


def test_packed_codes_give_every_id():
    rng = np.random.default_rng(1)
    for ids in ([], [5], rng.integers(0, 2**32, 3000), rng.choice([1, 255, 256, 65536], 4000)):
        codes = token_store.Codes(token_store.pack(np.array(ids, dtype=np.uint32)))
        assert codes.all().tolist() == list(ids)
        assert [codes[i] for i in range(0, len(codes), 11)] == list(ids)[::11]


def test_stored_documents_equal_the_library(make_docs, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 700)
    rows, start = texts(), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.stored_documents(make_docs(rows).repartition(5)).collect()}
    for i, ids in enumerate(library_ids(rows, plain=False)):
        ids = np.array([*ids, 0], dtype="<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), rows[i]
        start += len(ids)
    assert token_store.stored_documents(make_docs([])).count() == 0


def test_token_counts_over_block_borders(spark, make_docs, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 64)
    rows = texts()
    got = {r.doc_id: r.n_tokens for r in token_files.document_token_counts(make_docs(rows).repartition(3)).collect()}
    assert got == {i: len(ids) for i, ids in enumerate(library_ids(rows, plain=True))}
    blocks = [(0, 0, [1, 2]), (0, 1, [9, 9, 3]), (0, 2, [4]), (0, 3, [5, 6]), (1, 0, [9])]
    table = spark.createDataFrame([(f, b, np.array(t, "<u2").tobytes()) for f, b, t in blocks], "file int, block int, tokens binary")
    assert sorted(map(tuple, token_files.count_tokens(table, separator=9).collect())) == [(0, 0, 2), (0, 1, 0), (0, 2, 4), (1, 0, 0)]


def test_pieces_equal_the_library_and_decode(make_docs):
    rows = texts() + ["=-" * 900, " " * 700, "中文" * 500, "a" * 3000]
    library = SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode_pieces(make_docs(rows))
    got = {r.doc_id: r for r in encoded.collect()}
    assert all(got[i].pieces == library.encode(text or "") and got[i].restored for i, text in enumerate(rows))
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()} == {i: text or "" for i, text in enumerate(rows)}


def test_long_words_are_not_remembered():
    encoder = encode.Encoder(encode.default_tokenizer(), plain=True)
    before = dict(encoder.known)
    encoder.encode(pa.array(["中文" * 150, "short"]))
    assert set(encoder.known) - set(before) <= {"short"}


def test_pieces_keep_little_memory_between_jobs():
    model = pieces.Pieces(pieces.default_model())
    model.stable.clear()
    for at in range(0, 240_000, 40_000):  # numbers, made up for the test, as words that never come again
        model.encode([" ".join(map(str, range(at, at + 40_000)))])
    assert 40_000 <= len(model.known) <= 200_000
    strings = [piece for pair in model.stable for piece in pair]
    assert len(set(map(id, strings))) == len(set(strings)) < len(strings)


def test_words_are_learned_without_the_marks_after_them():
    encoder = encode.Encoder(encode.default_tokenizer(), plain=False)
    encoder.known.clear()
    rows = ["a zwölfte, zwölfte. zwölfte\nzwölfte", "café! café's café\n\ncafé\r\ncafé", "à \u3000b\u3000 c\n\u00a0d é\u2009\ne×, ÷.", "zwölfte<|endoftext|>, zwölfte\n<|endoftext|>"]
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(rows))]
    assert got == library_ids(rows, plain=False)
    assert {word for word in encoder.known if "zwölfte" in word and "|" not in word} == {" zwölfte", "zwölfte"}
