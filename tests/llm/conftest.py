"""Helpers shared by the tests of the corpus operators."""

import re

import pytest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="session")
def split_words():
    """Words of a text: runs of letters, digits and non-ASCII characters with A-Z in lower case."""
    return lambda text: WORD.findall((text or "").translate(UPPER))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with ids from 0 and two columns that operators do not know."""

    def make(texts, start=0):
        rows = [(start + i, text, "x", None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")

    return make


@pytest.fixture(scope="session")
def groups_of():
    """Smallest reachable member of each id, from pairs of linked ids."""

    def find(ids, links):
        parent = {i: i for i in ids}

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for a, b in links:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return {i: root(i) for i in ids}

    return find
