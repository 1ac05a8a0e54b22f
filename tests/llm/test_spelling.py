"""Spelling variants against a brute-force search over all pairs of words."""

import collections
import random
import re
import zlib

from voxframe.llm import spelling

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs):
    counts = collections.Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(UPPER)
            crc = zlib.crc32(f"{doc_id}:{run}".encode())
            if crc % 31 == 0:
                run = run[:crc % len(run)] + run[crc % len(run) + 1:]
            counts[run] += len(run) >= 7
    return {word: n for word, n in counts.items() if n >= 2}


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(n):
    near_to = {word: [other for other in n if near(word, other)] for word in n}
    best = {word: min(others, key=lambda w: (-n[w], w), default=None) for word, others in near_to.items()}
    form = {word: f if f and n[f] >= 10 * n[word] else None for word, f in best.items()}
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near_to[word]), n[form[word]] if form[word] else None))
    return rows


def test_agrees_with_brute_force(make_docs):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abé", k=draw.randint(6, 10))) for _ in range(60)]
    texts = []
    for _ in range(300):
        words = [stems[min(int(draw.expovariate(0.15)), 59)] for _ in range(40)]
        texts.append(draw.choice(" -,\n中").join(w.upper() if draw.random() < 0.1 else w for w in words))
    texts += [None, "", "short words only", "a" * 50_000 + " " + "a" * 50_000 + " " + "a" * 50_001 + " b" + "a" * 50_000]
    docs = make_docs(texts)
    rows = spelling.document_spelling(docs).collect()
    expected = brute_force(count_words(enumerate(texts)))
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert any(row.form for row in rows)


def test_large_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    monkeypatch.setattr(spelling, "VERIFY_AT_ONCE", 7)
    draw = random.Random(6)
    n = {"same" + "".join(draw.choices("ab", k=draw.randint(3, 6))): draw.randint(2, 300) for _ in range(150)}
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    assert set(map(tuple, spelling.spelling_variants(words).collect())) == brute_force(n)


def test_forms_lead_to_the_last_one_and_ties_go_to_the_first_word(spark):
    n = {"walking": 5, "walkings": 50, "walkingsx": 500, "walkingsxy": 5000, "pattern": 3, "patterne": 40, "patterna": 40}
    words = spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n long, form string")
    found = {row.word: row for row in spelling.spelling_variants(words).collect()}
    assert found["walking"].root == "walkingsxy" and found["walking"].form == "walkings"
    assert found["pattern"].form == "patterna" and found["pattern"].n_near == 2


def test_no_documents(make_docs):
    assert spelling.document_spelling(make_docs(["x"]).limit(0)).collect() == []
