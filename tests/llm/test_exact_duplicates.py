"""Exact duplicates against grouping in plain Python, and the perfect hash on its own."""

import collections
import hashlib
import random

import numpy as np

from voxframe.llm import repeats

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected_rows(docs):
    groups = collections.defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(UPPER)].append(doc_id)
    rows = collections.Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        rows.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    return rows


def test_agrees_with_grouping(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_TEXTS", 20)
    monkeypatch.setattr(repeats, "LOOK_UP_ROWS", 15)
    draw = random.Random(3)
    texts = [draw.choice(["Same text", "same text", "Été", "été", None, "", " ", f"text {draw.randint(0, 40)}"]) for _ in range(300)]
    texts += ["long " * 100_000, "LONG " * 100_000]
    found = repeats.exact_duplicates(make_docs(texts))
    assert collections.Counter(map(tuple, found.collect())) == expected_rows(enumerate(texts))


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (-3, "c"), (9, "C")]
    found = repeats.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(map(tuple, found.collect())) == expected_rows(rows)


def test_a_later_load_meets_the_texts_of_earlier_ones(make_docs):
    known = None
    loads = [["a", "b", "a"], ["B", "c"], ["c", "d", "A"]]
    digests = None
    for start, texts in zip((0, 3, 5), loads, strict=True):
        load = repeats.text_digests(make_docs(texts, start))
        known = repeats.learn_texts(load, known, 2)
        digests = load if digests is None else digests.union(load)
    found = repeats.find_repeats(digests, known, 2)
    assert collections.Counter(map(tuple, found.collect())) == expected_rows(enumerate(sum(loads, [])))


def test_no_documents(make_docs):
    assert repeats.exact_duplicates(make_docs(["x"]).limit(0)).collect() == []


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 4)).astype(np.uint64)
    levels = repeats.perfect_hash(digests)
    assert sorted(repeats.slots(levels, digests)) == list(range(5000))
    assert repeats.slots(levels, digests + np.uint64(1)).max() < 5000
