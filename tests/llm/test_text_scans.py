"""Benchmark passages, licence statements and page text on small rows with odd cases."""

import itertools
import random

import pytest
import regex

from voxframe.llm import decontaminate, licenses, pages


def test_contamination_matches_brute_force(spark, make_docs, split_words):
    long = " ".join(f"Word{i}" for i in range(14))
    items = [(1, long), (2, long + " end"), (10, "Short item, here"), (3, None), (4, "..."), (5, "a a a a a a a a a a a a"), (6, "É é É")]
    texts = [None, "", "--", long, "x " + long.replace(" ", " -- ") + " short ITEM here short item", "a " * 30, "É é É", "é é é", "item here", " ".join(long.split()[:9]), long[:-2]]
    got = decontaminate.contamination(make_docs(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, text in items:
        words = split_words(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    for row in got:
        words, hit, found = split_words(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(found), bool(hit)), texts[row.doc_id]
    assert len(got) == len(texts)


def test_contaminated_documents_are_removed_without_python(spark, make_docs):
    tests = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    kept = decontaminate.remove_contaminated(make_docs(["zero one two three", "one two", None]), tests)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert "Python" not in kept._jdf.queryExecution().toString()
    assert decontaminate.contamination(make_docs([]), tests).count() == 0
    assert decontaminate.contamination(make_docs(["a"]), tests.limit(0)).collect()[0].contaminated is False


def test_licence_statements(make_docs):
    texts = {
        "Released under the MIT License. Again: mit-license!": ("mit", "mit", 2, 3, 6, 1.0),
        "GNU General Public License, version 3": ("gpl", "gpl", 1, 1, 1, 0.8),
        "the GNU Lesser General Public License v2": ("gpl", "gpl,lgpl", 1, 3, 3, 0.6),
        "subject to the Mozilla Public License version 2.0": ("", "mpl", 0, None, None, 0.95),
        "permit licenses": ("", "", 0, None, None, 0.0),
        "All rights reserved": ("", "all-rights-reserved", 0, None, None, 0.3),
    }
    got = licenses.scan_licenses(make_docs([*texts, None, ""])).orderBy("doc_id").collect()
    for row, want in itertools.zip_longest(got, [*texts.values(), ("", "", 0, None, None, 0.0), ("", "", 0, None, None, 0.0)]):
        assert (row.base_labels, row.labels, row.n_base, row.first_word, row.last_word, row.score) == want
    assert got[-1].n_words == 0


def test_short_names_identifiers_and_licence_texts(make_docs):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "licensed under MIT": "mit",
        "Released under Apache 2.0": "apache",
        "It is GPLv3 code": "gpl",
        "MPL-2.0": "mpl",
        "BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: (Apache-2.0 OR MIT) AND Python-2.0": "apache,mit,python",
        "// SPDX-License-Identifier: MIT\nreads yaml and json": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "Permission is hereby granted, free of charge": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "boost",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "a simple example published under MIT Press, cc by mistake, EPL 2019": "",
    }
    got = licenses.scan_licenses(make_docs([*texts])).orderBy("doc_id").collect()
    assert {text: row.labels for text, row in zip(texts, got, strict=True)} == texts


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav>menu</nav><article><h1>A &amp;  B</h1><p>one<br>two<p>three <b>four</b></article><div class='ad'>buy</div>", "A & B\n\none two\n\nthree four"),
        ("<article><p>kept</p><div id='comments'><p>reader</p></div><script>var t='<p>';</script></article><footer>end", "kept"),
        ("", ""),
        (None, ""),
        ("<main><p>&#x41;&nbsp;b", "A b"),
    ],
)
def test_markup(html, text):
    assert pages.main_text(pages.text_blocks(html), None) == text


def test_lines_shared_with_the_nearest_page_are_deleted(spark):
    page = "<html><title>t</title><div>Our site</div><p>Story {0}</p><p>Common closing</p></html>"
    rows = [(i, f"http://www.example.org/news/{i}?x={i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "http://other.example/a", "<p>alone</p>")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[9] == ("", 0) and got[10] == ("alone", 5)
    assert all(got[i] == (f"Story {i}", 7) for i in range(5))
    assert pages.shared_lines(list("abcxbd"), list("zbxcd")) in ({1, 2, 5}, {1, 3, 5})


def test_articles_that_the_neighbour_shows_as_well_are_deleted(spark):
    page = "<article><h1>Story {0}</h1><p>A shared quotation</p></article><article><p>Read our guide</p></article>"
    rows = [(i, f"http://www.example.org/news/{i}", page.format(i)) for i in range(3)] + [(3, "http://www.example.org/news/3", "<article><p>Read our guide</p></article>")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {**{i: f"Story {i}\n\nA shared quotation" for i in range(3)}, 3: "Read our guide"}


def test_licence_versions_of_any_length(make_docs):
    numbers = " 1" * 100_000
    texts = [f"MIT License version{numbers}", f"licensed under MIT{numbers}", f"GPL{numbers}x", f"licensed under the Apache License version{numbers} 2b"]
    got = [row.labels for row in licenses.scan_licenses(make_docs(texts)).orderBy("doc_id").collect()]
    assert got == ["mit", "mit", "gpl", "apache"]


def test_licence_rules_agree_with_a_plain_search(make_docs):
    draw = random.Random(4)
    parts = ["mit", "apache", "gpl", "gnu", "general", "public", "license", "licence", "licensed", "under", "the", "terms of", "version", "2", "0", "v3", "3x", "or later", "cc", "by", "sa", "bsd", "clause", "copyright", "2020", "mpl", "house"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(3, 25))) for _ in range(300)]

    def search(line):
        found = []
        for rule in (rule for rule in licenses.signature_rules() if not rule["keyword"].startswith("spdx")):
            for match in regex.finditer(rule["pattern"], line, flags=regex.V0):
                found.append((match.start(), -match.end(), rule["priority"], rule["label"]))
        labels, reach = {label for phrase, label in licenses.BASE_PHRASES.items() if f" {phrase} " in f" {line} "}, 0
        for _, back, _, label in sorted(found):
            if -back > reach:
                reach = -back
                labels.add(label)
        return ",".join(sorted(labels))

    got = [row.labels for row in licenses.scan_licenses(make_docs(texts)).orderBy("doc_id").collect()]
    assert got == [search(" ".join(text.split())) for text in texts]


def test_a_page_stored_twice_keeps_its_text(spark):
    def page(text):
        return f"<html><body><div>Menu</div><p>{text}</p><div>Contact</div></body></html>"

    rows = [(1, "http://a.org/x/1", page("first")), (2, "http://a.org/x/1?again", page("first")), (3, "http://a.org/x/2", page("second")), (4, "http://b.org/", page("alone"))]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == got[2] == "first" and got[3] == "second" and "alone" in got[4]
