"""Connected groups of a table of links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize


def _rank(column: str, salt: int) -> Column:
    """A random order of ids, another for each salt."""
    return F.struct(F.xxhash64(F.col(column), F.lit(salt)).alias("rank"), F.col(column).alias("id"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id that a link names; the component is its smallest id.

    ``links`` has two columns of ids, in any direction; nulls and links from an
    id to itself are ignored.  Each pass lets every id follow the neighbour
    with the smallest random rank and merges the two, which removes a fixed
    share of the ids on average, so long chains and large stars alike take a
    logarithmic number of passes.  Only minima are taken per id, so an id with
    very many links is pre-aggregated, never collected.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = materialize(links.union(links.select("b", "a")).distinct(), spark, "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        best = edges.groupBy("a").agg(F.min(_rank("b", len(moves))).alias("best"))
        step = best.select("a", F.least("best", _rank("a", len(moves)))["id"].alias("to"))
        moves.append(materialize(step, spark, "links"))
        here, there = moves[-1], moves[-1].select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        merged = edges.join(here, "a").join(there, "b").select(F.col("to").alias("a"), F.col("b_to").alias("b"))
        edges = materialize(merged.where("a <> b").distinct(), spark, "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component_id"))
    ends = moves[-1]
    for step in reversed(moves[:-1]):
        later = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = step.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    smallest = ends.groupBy("to").agg(F.min("a").alias("component_id"))
    return ends.join(smallest, "to").select(F.col("a").alias("id"), "component_id")
