"""Spans of time or bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(spans: DataFrame, keys: list[str], low: str = "low", high: str = "high") -> DataFrame:
    """Spans that overlap or touch made one, so that those of a key lie apart."""
    order = Window.partitionBy(*keys).orderBy(low, high)
    reached = F.max(high).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select(*keys, low, high, F.when(F.col(low) <= reached, 0).otherwise(1).alias("new"))
    islands = starts.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "island").agg(F.min(low).alias(low), F.max(high).alias(high)).drop("island")
