"""Order-dependent numbering and running totals that stay parallel.

A window with no ``partitionBy``, or one partitioned by a key that may hold a
large share of the rows (a connection open for weeks, one busy tenant), runs
in a single task.  These helpers split the order into *buckets* that are
monotone in it (a time bucket, a sequence range, a key prefix):

1. count or sum each bucket (a map-side combined aggregate),
2. turn the bucket totals into offsets with a window over the small bucket
   table only,
3. number or sum rows inside each bucket, partitioned by the bucket, and add
   the offset.

Only the bucket table, whose size is the number of buckets, is ever ordered as
a whole.  The join of offsets back to the rows is an equi-join on the bucket
that adaptive execution can turn into a broadcast once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_PREFIX = "_bkt"


def _bucket_names(n: int) -> list[str]:
    return [f"{_BUCKET_PREFIX}{i}" for i in range(n)]


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    out: str = "row_no",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in ``order`` (within ``partition_by`` groups, if given).

    ``buckets`` are expressions whose values are ordered consistently with
    ``order``: every row of an earlier bucket comes before every row of a later
    one.  Each bucket expression carries its own sort direction through the
    ``order_of_buckets`` rule: bucket columns are compared ascending, so pass a
    negated value for a descending order key.
    """
    names = _bucket_names(len(buckets))
    part = list(partition_by)
    staged = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    totals = staged.groupBy(*part, *names).agg(F.count(F.lit(1)).alias("_bkt_n"))
    w_tot = Window.partitionBy(*part).orderBy(*[F.col(n).asc_nulls_first() for n in names])
    offsets = totals.select(
        *part,
        *names,
        F.coalesce(
            F.sum("_bkt_n").over(w_tot.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_bkt_off"),
    ).drop("_bkt_n")
    keys = part + names
    cond = [staged[k].eqNullSafe(offsets[k]) for k in keys]
    joined = staged.join(offsets, cond, "inner").select(staged["*"], offsets["_bkt_off"])
    w_in = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return joined.withColumn(out, (F.row_number().over(w_in) + F.col("_bkt_off")).cast("long")).drop(
        "_bkt_off", *names
    )


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    sums: dict[str, Column],
    count_as: str | None = None,
) -> DataFrame:
    """Running sums (current row included) of ``sums`` per ``partition_by`` in ``order``.

    ``bucket`` must be monotone in ``order`` within a partition (for example
    ``seq div 65536``).  ``count_as`` adds a running row count (a row number
    when ``order`` is a total order).
    """
    part = list(partition_by)
    staged = df.select("*", bucket.alias("_bkt"))
    vals = dict(sums)
    if count_as:
        vals[count_as] = F.lit(1).cast("long")
    agg = [F.sum(v).alias(f"_tot_{k}") for k, v in vals.items()]
    totals = staged.groupBy(*part, "_bkt").agg(*agg)
    w_tot = Window.partitionBy(*part).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        "_bkt",
        *[F.coalesce(F.sum(f"_tot_{k}").over(w_tot), F.lit(0)).alias(f"_off_{k}") for k in vals],
    )
    keys = part + ["_bkt"]
    cond = [staged[k].eqNullSafe(offsets[k]) for k in keys]
    joined = staged.join(offsets, cond, "inner").select(
        staged["*"], *[offsets[f"_off_{k}"] for k in vals]
    )
    w_in = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = joined
    for k, v in vals.items():
        out = out.withColumn(k, (F.sum(v).over(w_in) + F.col(f"_off_{k}")).cast("long"))
    return out.drop("_bkt", *[f"_off_{k}" for k in vals])


def running_sum_and_peak(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    bucket: Column,
    delta_col: str,
    level_as: str,
    peak_as: str | None = None,
) -> DataFrame:
    """Running level (sum of ``delta_col``) and its running maximum, bucketed.

    ``df`` has at most one row per ``partition_by`` and ``order_col`` value.
    Within a bucket the level is a running sum; across buckets it adds the sum
    of all earlier buckets.  The running peak is the larger of the best level of
    all earlier buckets and the running maximum inside the bucket.
    """
    part = list(partition_by)
    staged = df.select("*", bucket.alias("_bkt"))
    w_in = Window.partitionBy(*part, "_bkt").orderBy(order_col)
    run = w_in.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_lvl_in", F.sum(delta_col).over(run))
    totals = staged.groupBy(*part, "_bkt").agg(
        F.sum(delta_col).alias("_tot"), F.max("_lvl_in").alias("_top")
    )
    w_tot = Window.partitionBy(*part).orderBy("_bkt")
    before = w_tot.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    offsets = offsets.withColumn(
        "_peak_before", F.max(F.col("_off") + F.col("_top")).over(before)
    ).select(*part, "_bkt", "_off", "_peak_before")
    keys = part + ["_bkt"]
    cond = [staged[k].eqNullSafe(offsets[k]) for k in keys]
    joined = staged.join(offsets, cond, "inner").select(
        staged["*"], offsets["_off"], offsets["_peak_before"]
    )
    joined = joined.withColumn(level_as, (F.col("_lvl_in") + F.col("_off")).cast("long"))
    if peak_as:
        inner_peak = F.max(F.col("_lvl_in")).over(run) + F.col("_off")
        joined = joined.withColumn(
            peak_as,
            F.greatest(inner_peak, F.coalesce(F.col("_peak_before"), inner_peak)).cast("long"),
        )
    return joined.drop("_bkt", "_lvl_in", "_off", "_peak_before")
