"""Main text of web pages by comparing each page with its nearest neighbour by URL."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end the text block before them and begin a new one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content, which have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
FURNITURE = frozenset("aside button datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in a class, id or role that mark the same.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header login menu nav navbar navigation "
    "newsletter notice notices pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

class _Reader(HTMLParser):
    """Collects the text blocks of a page as (text, number of the article that it is inside, or 0)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.open: list[tuple[str, bool]] = []  # open elements, and whether each is page furniture
        self.hidden = 0
        self.inside = self.articles = 0
        self.text: list[str] = []

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            self.blocks.append((line, self.articles if self.inside else 0))

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            if self.open and self.open[-1][0] == "p":
                self._close()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
        hidden = tag in FURNITURE or bool(names) and not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        hidden = hidden and tag not in ("html", "body")
        self.open.append((tag, hidden))
        self.hidden += hidden
        if tag in ("article", "main"):
            self.articles += self.inside == 0
            self.inside += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def _close(self) -> None:
        tag, hidden = self.open.pop()
        self.hidden -= hidden
        self.inside -= tag in ("article", "main")

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        if any(name == tag for name, _ in self.open):
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def text_blocks(html: str | None) -> list[tuple[str, int]]:
    """Text blocks of a page in order, without page furniture; none for null."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def shared_lines(mine: list[str], theirs: list[str]) -> set[int]:
    """Which of ``mine`` are in a longest common subsequence of both lists.

    Equal lines at both ends are matched first; the rest goes through the
    matching pairs only (Hunt-Szymanski), of which two pages have few.
    """
    head = 0
    while head < min(len(mine), len(theirs)) and mine[head] == theirs[head]:
        head += 1
    tail = 0
    while tail < min(len(mine), len(theirs)) - head and mine[-1 - tail] == theirs[-1 - tail]:
        tail += 1
    places = defaultdict(list)
    for j in range(len(theirs) - tail - 1, head - 1, -1):
        places[theirs[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(head, len(mine) - tail):
        for j in places.get(mine[i], ()):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[at], chains[at] = j, chain
    shared = {*range(head), *range(len(mine) - tail, len(mine))}
    chain = chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def main_text(blocks: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """Join what is left of a page after the lines that its neighbour shares are deleted.

    Where the markup names articles, those with a line left are the page's own, and are
    put back whole, with the lines that another page repeats.  An article without such a
    line, like a teaser shown on every page, stays deleted, unless the page has no other.
    """
    shared = shared_lines([line for line, _ in blocks], [line for line, _ in neighbour or []])
    own = [block for i, block in enumerate(blocks) if i not in shared]
    articles = {article for _, article in own if article} or {article for _, article in blocks if article}
    if articles:
        own = [block for block in blocks if block[1] in articles]
    return "\n\n".join(line for line, _ in own)


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            packed = [zlib.compress(json.dumps(text_blocks(html), ensure_ascii=False).encode("utf-8", "replace"), 1) for html in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part[c] for c in ("page_id", "url", "host", "path")] + [pa.array(packed, pa.binary())], names=["page_id", "url", "host", "path", "blocks"])


def _in_common(a: str, b: str) -> int:
    """Length of the common beginning of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _difference(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page of a stream sorted by URL with the nearer of the two different pages beside it.

    Pages of the same text, such as one page at two addresses, form a run and are
    compared with the pages around the run.
    """

    def runs() -> Iterator[tuple]:
        """Host, blocks and ``(page_id, url, path)`` of the pages of each run, at last None."""
        host = packed = None
        members: list[tuple] = []
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, its_host, path, its_blocks = (batch.column(c)[row].as_py() for c in range(5))
                if members and (its_host, its_blocks) != (host, packed):
                    yield host, json.loads(zlib.decompress(packed)), members
                    members = []
                host, packed = its_host, its_blocks
                members.append((page_id, url, path))
        if members:
            yield host, json.loads(zlib.decompress(packed)), members
        yield None

    before = run = None
    done: list[tuple] = []
    for after in runs():
        if run:
            host, blocks, members = run
            beside = [(other[1], path) for other, path in ((before, before and before[2][-1][2]), (after, after and after[2][0][2])) if other and other[0] == host]
            for page_id, url, path in members:
                nearest = max(beside, key=lambda other: _in_common(other[1], path), default=None)
                text = main_text(blocks, nearest and nearest[0])
                done.append((page_id, url, text, len(text)))
        before, run = run, after
        if len(done) >= 500 or run is None:
            columns = zip(*done, strict=True) if done else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)], names=["page_id", "url", "text", "n_chars"])
            done = []


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Pages are sorted by host and path, and each is aligned with the page of its
    host, of other text, whose path begins most like its own: text lines that both share, in the
    same order, are menus, notices and other furniture, and are deleted.  What
    the markup itself names as furniture goes as well, and an article of which
    lines are left is the text, as a whole.  Blocks have single spaces and are joined by an
    empty line.  Null and empty pages give an empty text.  A page at the border of
    a task's stretch of URLs is compared with its neighbour inside it.
    """
    bare = F.regexp_replace(F.coalesce("url", F.lit("")), r"(?i)^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    placed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.lower(F.substring_index(bare, "/", 1)).alias("host"), F.regexp_replace(bare, "^[^/]*", "").alias("path"))
    parsed = placed.mapInArrow(_parse, "page_id long, url string, host string, path string, blocks binary")
    ordered = parsed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_difference, "page_id long, url string, text string, n_chars long")
