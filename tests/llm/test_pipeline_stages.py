"""Stages of the corpus pipeline on small tables with odd columns."""

import corpus_pipeline


def test_sampling_leaves_all_columns_as_they_are(spark, make_docs, tmp_path):
    spark.createDataFrame([(0, 1), (1, 1), (2, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = make_docs(["some plain text", "more plain text", None, ""]).selectExpr("id as kept", "doc_id", "score as log_weight", "text", "1 as _draw_weight")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema and {r.kept for r in kept.collect()} == {"x"}
