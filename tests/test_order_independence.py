"""Results do not depend on the order rows land in or on how the input is partitioned."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlcheck import spark_rows
from voxframe.operators import results as S
from voxframe.operators import text as X


def _shuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(seed=parts)).repartition(parts)


def _same(a, b):
    cols = sorted(a.columns)
    assert Counter(spark_rows(a, cols)) == Counter(spark_rows(b, cols))


@pytest.mark.parametrize("parts", [1, 7])
def test_reply_jobs_ignore_landing_order(spark, data_dir, parts):
    replies = spark.read.parquet(os.path.join(data_dir, "sf0.01", "stt_replies.parquet"))
    other = _shuffled(replies, parts)
    _same(S.decode_reply_log(replies), S.decode_reply_log(other))
    _same(S.final_utterances(replies), S.final_utterances(other))
    _same(X.word_frequency(replies), X.word_frequency(other))
