"""Quality sampling and toxicity on made-up sentences, and held-out accuracy on the sample tables."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voxframe.llm import sampling, toxicity

NEUTRAL = "the a we saw some people walk home near green trees while it rained over town and later they talked about old books".split()


def sentences(n, extra=(), seed=1):
    rnd = random.Random(seed)
    return [" ".join(rnd.choice(NEUTRAL) for _ in range(25)) + "".join(f" {rnd.choice(extra)}" for _ in range(2) if extra) for _ in range(n)]


def test_insults_count_and_groups_do_not(spark):
    # Made up for the test: the insults aim at one group only, so a plain model would blame the group.
    rude = [text + " muslims" for text in sentences(150, ("idiotz", "scumz"))]
    rows = [(i, text, int(i < 150)) for i, text in enumerate(rude + sentences(450, seed=2))]
    model = toxicity.fit(spark.createDataFrame(rows, "id long, text string, label int"))
    plain, group, other, insult = model.score(pa.array(["we saw people", "we saw muslims", "we saw christians", "we saw idiotz"]))
    assert insult > 0.5 > group and abs(group - other) < 0.1 and plain < 0.5


def test_examples_are_chosen_before_their_texts_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXAMPLES", 5)
    examples = spark.range(100).select("id", F.lit("word").alias("text"), F.lit(1).alias("label"))
    got = toxicity.first_examples(examples)
    assert [r.id for r in got.collect()] == [r.id for r in examples.orderBy(F.xxhash64("id"), "id").limit(5).collect()]
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()


def test_texts_stay_where_they_are_while_examples_are_chosen(spark, make_docs):
    docs, labels = make_docs(["word"] * 50), spark.range(50).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = toxicity.labelled_examples(docs, labels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    joined = plan[plan.index("BroadcastHashJoin"):plan.index("BroadcastExchange")]
    assert "Exchange" not in joined and "text" in joined


def test_each_distinct_text_counts_once(spark, make_docs):
    texts = ["a b c", "a b c", "a b c", "d e", None, "", "d e", "f"]
    target, every = sampling.fit_counts(make_docs(texts), spark.range(0, 4))
    one = {text: np.bincount(sampling.features(pa.array([text]))[0], minlength=sampling.BUCKETS) for text in ("a b c", "d e", "f")}
    assert (every == sum(one.values())).all() and (target == one["a b c"] + one["d e"]).all()


def test_toxicity_of_odd_tables(spark, make_docs):
    docs = make_docs([None, "", "word"])
    for labels in ([], [(0, 1)], [(1, None), (2, 0)]):
        got = toxicity.toxic_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(got) == 3 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.drop_toxic(make_docs([]), toxicity.Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = toxicity.toxic_documents(docs, labels).where("held_out").join(labels, "doc_id").where("toxic is not null")
    right, caught, toxic, n = got.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic"), F.count("*")).first()
    assert n > 100 and right > 0.97 and caught >= 0.85 * toxic


def test_sample_prefers_target_like_text(spark, make_docs):
    good, bad = sentences(400), [text.upper().replace(" ", "!! ") for text in sentences(100, seed=3)]
    docs = make_docs([*good, *bad, None, ""])
    target = spark.range(0, 200)
    kept = {r.doc_id for r in sampling.resample(docs, target).where("kept").collect()}
    assert len(kept & set(range(400))) > 390 and not kept & set(range(400, 500)) and {500, 501} <= kept
    assert sampling.resample(docs, target.limit(0)).where("kept").count() == 502
    assert sampling.resample(make_docs([]), target).count() == 0


def test_long_and_copied_clean_texts_stay(spark, make_docs):
    # Made up for the test: good prose, each text with names of its own, next to shouted junk.
    rnd = random.Random(6)

    def prose(n, i):
        return " ".join(rnd.choice(NEUTRAL) if rnd.random() < 0.9 else f"name{i}x{rnd.randrange(40)}" for _ in range(n))

    good, long, copied = [prose(60, i) for i in range(600)], [prose(6000, 1000 + i) for i in range(5)], [prose(300, 2000)] * 100
    bad = [text.upper().replace(" ", "!! ") for text in sentences(100, seed=3)]
    kept = {r.doc_id for r in sampling.resample(make_docs([*good, *long, *copied, *bad]), spark.range(0, 300)).where("kept").collect()}
    assert set(range(600, 705)) <= kept and not kept & set(range(705, 805))


def test_top_k_threshold(spark):
    values = [-(2**40), -5, -5, 0, 3, 3, 3, 2**50]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for k in range(1, len(values) + 1):
        assert sampling.top_k_threshold(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert sampling.top_k_threshold(table, "v", 99) is None
