"""A small filter in front of joins that need few rows of a table with large ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has two to this power of bits (8 MB), however many ids there are.
FILTER_BITS = 26


def _bit(ids: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(ids, F.lit(11)), 64 - FILTER_BITS)


def id_filter(wanted: DataFrame, column: str = "id") -> Callable[[str], Column]:
    """A condition that holds for all ids of ``wanted`` and for few others.

    Rows that fail it need not be moved to a join with ``wanted``.  The more ids
    there are, the more others pass, which costs time but changes no result.
    """
    marks = wanted.where(F.col(column).isNotNull()).select(_bit(column).alias("bit"))
    found = marks.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[found["word"]] = found["bits"].to_numpy(np.int64).view(np.uint64)
    shared = wanted.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_hold(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series(shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1)

    return lambda ids: may_hold(_bit(ids))
