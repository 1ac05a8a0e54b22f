"""Result files read back equal to what was written, in every format and grouping."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voxframe.operators import results as S
from voxframe.sinks.results import CSV_OPTIONS, write_results


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
@pytest.mark.parametrize("by", ["call", "channel"])
def test_written_results_read_back_whole(spark, data_dir, scratch_dir, fmt, by):
    replies = spark.read.parquet(os.path.join(data_dir, "sf0.01", "stt_replies.parquet"))
    rows = S.final_utterances(replies).cache()
    out = os.path.join(scratch_dir, f"{fmt}-{by}")
    groups = write_results(rows, out, fmt=fmt, by=by)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", True)
    back = reader.load(out)
    cols = ["conversation_id", "seq", "text"]
    want = rows.select(F.col("conversation_id"), F.col("seq").cast("string"), F.col("text"))
    got = back.select(F.col("conversation_id"), F.col("seq").cast("string"), F.coalesce(F.col("text"), F.lit("")))
    want = want.select(cols[0], cols[1], F.coalesce(F.col("text"), F.lit("")))
    assert got.count() == rows.count()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    assert groups.agg(F.sum("rows")).first()[0] == rows.count()
    # Appending again keeps the first files and adds the same rows once more.
    write_results(rows, out, fmt=fmt, by=by)
    assert reader.load(out).count() == 2 * rows.count()
