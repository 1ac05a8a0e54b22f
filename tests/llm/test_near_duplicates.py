"""Near-duplicate documents and vectors against brute force on small rows with odd cases."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from voxframe.functions.links import connected_groups
from voxframe.llm import neardup, vectors


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.mark.parametrize("small_bucket", [1, 8])
def test_documents_match_brute_force(spark, make_docs, groups_of, monkeypatch, small_bucket):
    monkeypatch.setattr(neardup, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 5)
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "One", "one two three", "Ünï  Cödé", "ünï cödé"]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice((6, 40, 75, 90, 150, 900)))]
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(14)):
            copy = base[:]
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append("  ".join(copy).upper())
    docs = make_docs(texts)
    got = {row.doc_id: row for row in neardup.near_duplicates(docs).collect()}
    sets = [shingles(text) for text in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups_of(range(len(texts)), links)
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in got.items()} == {i: (len(sets[i]), want[i], want[i] == i) for i in want}


@pytest.mark.parametrize(("size", "shared"), [(5, 4), (10, 8), (200, 160)])
def test_pairs_at_the_threshold_share_a_band(size, shared):
    union = np.random.default_rng(8).integers(0, 2**64, (5000, size), dtype=np.uint64)
    keys = [neardup.band_keys(part.ravel(), np.arange(5001) * part.shape[1], neardup.bands_for(0.8)) for part in (union, union[:, :shared])]
    assert np.count_nonzero(~(keys[0] == keys[1]).any(axis=1)) <= 2


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    kept = neardup.drop_near_duplicates(make_docs([text, text + " more", None, "other", text]))
    assert [(r.doc_id, r.text) for r in kept.orderBy("doc_id").collect()] == [(0, text), (2, None), (3, "other")]


def test_empty_tables(spark, make_docs):
    assert neardup.near_duplicates(make_docs([])).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("region_numbers", [1 << 22, 60 * 16, 10 * 16])
def test_vectors_match_brute_force(spark, groups_of, monkeypatch, region_numbers):
    monkeypatch.setattr(vectors, "REGION_NUMBERS", region_numbers)
    monkeypatch.setattr(vectors, "CELL_SIZE", 40)
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 25)
    rng = np.random.default_rng(3)
    rows = [(0, None, 1), (1, [0.0, 0.0], 1), (2, [float("nan"), 1.0], 1), (3, [None, 1.0], 1), (4, [1.0, 0.0], None), (5, [math.inf, 1.0], 1), (6, [1e30, 0.0], 1), (7, [1.0, 0.0], 1), (8, [1.0], 1), (9, [], 1)]
    for label in (1, 2):
        for centre in rng.normal(size=(12, 16)):
            rows += [(len(rows) + i, [float(x) for x in np.float32(centre + rng.normal(scale=s, size=16))], label) for i, s in enumerate(rng.choice([0, 0.05, 0.2], 12))]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = [(a, b) for (a, x, la), (b, y, lb) in itertools.combinations(usable, 2) if la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    want = groups_of([r[0] for r in rows], links)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in want}


@pytest.mark.parametrize("min_cosine", [0.8, 0.93])
def test_similar_vectors_always_share_a_cell(min_cosine):
    rng = np.random.default_rng(4)
    plane = np.linalg.qr(rng.normal(size=(64, 8)))[0].T  # the vectors vary in 8 of 64 directions

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    a, other = unit(rng.normal(size=(4000, 8))), rng.normal(size=(4000, 8))
    b = min_cosine * a + math.sqrt(1 - min_cosine**2) * unit(other - (other * a).sum(axis=1, keepdims=True) * a)
    both = np.concatenate([a, b]) @ plane
    frame = pd.DataFrame({"id": range(8000), "copies": 1, "vector": list(both), "label": 1})
    placed = pd.concat(vectors._placed({(1, 64): vectors.spherical_kmeans(both, 100)}, min_cosine)([frame]))
    home, reached = (placed.drop_duplicates("id").set_index("id")[c] for c in ("home", "reached"))
    assert all(home[i] in reached[i + 4000] or home[i + 4000] in reached[i] for i in range(4000))


def test_vectors_move_once_for_each_region(spark):
    points = np.random.default_rng(6).normal(size=(3000, 8))
    placed = spark.createDataFrame([(i, 1, x.tolist(), 1, 8, i % 30, 0.0) for i, x in enumerate(points)], "id long, copies long, vector array<double>, label long, dim int, home int, near double")
    cells = {(1, 8): vectors.spherical_kmeans(points / np.linalg.norm(points, axis=1, keepdims=True), 30)}
    assert vectors._dealt(placed, cells, 0.93).count() == 3000


def test_links_form_groups_in_chains_and_stars(spark, groups_of):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (None, 1), (7, 6)]
    got = {r.id: r.component_id for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = [*range(301), *range(1000, 1300)]
    assert got == groups_of(ids, [x for x in links if None not in x and x[0] != x[1]])


def test_long_texts_reach_workers_a_few_at_a_time(spark, monkeypatch):
    sign = neardup._signatures

    def watched(n_bands):
        def small(batches):
            for batch in batches:
                assert batch.nbytes < 6_000_000
                yield batch

        return lambda batches: sign(n_bands)(small(batches))

    monkeypatch.setattr(neardup, "_signatures", watched)
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat(' ', 5000) AS text").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert neardup.near_duplicates(docs).where("kept").count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
