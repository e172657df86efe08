"""Stages of the corpus pipeline on made-up rows with clashing column names and repeated ids."""

from collections import Counter

from tutorgrid.session import cut_lineage

import corpus_pipeline


def test_stages_keep_rows_apart(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "a"), (1, text + " end", "a"), (1, "other words", "a"), (2, text, "b"), (2, text, "b"), (None, None, "b"), (3, "", None), (4, "last", None)]
    docs = cut_lineage(spark.createDataFrame([(*row, 7, "x", "y", 1) for row in rows],
                                             "doc_id bigint, text string, source string, _id int, _sha string, row string, copies int"))
    once = cut_lineage(corpus_pipeline.drop_exact_copies(spark, docs, ""))
    assert Counter((r["doc_id"], r["text"]) for r in once.collect()) == Counter(
        [(1, text + " end"), (1, "other words"), (2, text), (3, ""), (4, "last")])
    apart = cut_lineage(corpus_pipeline.drop_near_copies(spark, once, ""))
    assert sorted((r["doc_id"], r["text"]) for r in apart.collect()) == [(1, "other words"), (1, text + " end"), (3, ""), (4, "last")]
    mixed = corpus_pipeline.mix_sources(spark, apart, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert {r["_id"] for r in mixed.collect()} == {7}


def test_mixing_shuffles_no_texts(spark):
    docs = cut_lineage(spark.createDataFrame([(i, f"word{i} " * i, "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, "")
        assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
        assert set(mixed.collect()) <= set(docs.collect()) and mixed.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
