"""Text helpers: Unicode case folding and whole-word masking, vectorized per batch."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(s: str | None) -> str | None:
    """Unicode case folding with NFC normalization, so case and composition do not matter."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold())


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    return s.map(fold, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def fold_words(words: pd.Series) -> pd.Series:
    return words.map(lambda ws: [fold(w) for w in ws] if ws is not None else None)


def phrase_pattern(phrases: list[str]) -> str | None:
    """Regex matching any phrase as whole words (not touching letters), longest first.

    Words of a multi-word phrase match across single spaces.
    """
    parts = sorted({" ".join(re.escape(w) for w in p.split()) for p in phrases if p and p.split()},
                   key=lambda x: (-len(x), x))
    if not parts:
        return None
    return r"(?<![^\W\d_])(?:" + "|".join(parts) + r")(?![^\W\d_])"


@lru_cache(maxsize=1000)
def _compiled(phrases: tuple[str, ...]) -> re.Pattern | None:
    pattern = phrase_pattern(list(phrases))
    return re.compile(pattern, re.IGNORECASE) if pattern else None


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())]))
def mask_phrases(texts: pd.Series, phrases: pd.Series) -> pd.DataFrame:
    """Each text with every character of a listed phrase as ``*``, and the number of phrases found."""
    rows = []
    for text, listed in zip(texts, phrases):
        rx = _compiled(tuple(sorted(listed))) if text is not None and listed is not None else None
        rows.append(rx.subn(lambda m: "*" * len(m[0]), text) if rx else (text, 0))
    return pd.DataFrame(rows, columns=["text", "n"])


def count_edits(before: list[str], after: list[str]) -> tuple[int, int, int]:
    """Inserted, dropped and changed words of a shortest way from one word list to another.

    Of several shortest ways, one with the fewest changed words counts.  Memory grows
    with the length of one list only.
    """
    step = len(before) + len(after) + 1  # an edit, against which a changed word weighs one more
    numbers = {word: number for number, word in enumerate(dict.fromkeys([*before, *after]))}
    target = np.array([numbers[word] for word in after], dtype=np.int64)
    ahead = np.arange(len(after) + 1) * step
    cost = ahead.copy()
    for word in before:
        new = cost + step
        new[1:] = np.minimum(new[1:], cost[:-1] + np.where(target == numbers[word], 0, step + 1))
        cost = np.minimum.accumulate(new - ahead) + ahead
    edits, changed = divmod(int(cost[-1]), step)
    inserted = (edits - changed + len(after) - len(before)) // 2
    return inserted, edits - changed - inserted, changed


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("inserted", "dropped", "changed")]))
def word_edits(before: pd.Series, after: pd.Series) -> pd.DataFrame:
    """:func:`count_edits` of each pair of word lists."""
    return pd.DataFrame([count_edits(list(a), list(b)) for a, b in zip(before, after, strict=True)], columns=["inserted", "dropped", "changed"], dtype="int64")
