from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.llm.staging import passing, pick_rows, row_key


def test_rows_are_picked_as_often_as_asked_and_keep_their_columns(spark, documents):
    rows = [(1, "a"), (1, "b"), (2, None), (None, "c"), (0, "c"), (3, "twice"), (3, "twice"), (4, "left out")]
    docs = documents(rows).withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("text", F.lit("?"))) for c in ("id", "key", "doc", "copies", "row_key")})
    times = F.when(F.col("text") == "b", 3).when(F.col("text") == "left out", 0).otherwise(1)
    picked = docs.select("doc_id", row_key(docs).alias("row_key"), times.alias("copies"))
    got = pick_rows(docs, picked)
    assert got.columns == docs.columns
    want = [(1, "a")] + [(1, "b")] * 3 + [(2, None), (None, "c"), (0, "c"), (3, "twice"), (3, "twice")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, want))
    assert all(r.key == f"key of {r.text or '?'}" for r in got.collect())


def test_picked_rows_are_not_broadcast(spark, documents, scratch):
    """As many rows can be picked as there are documents."""
    documents([(i, str(i)) for i in range(20)]).write.parquet(scratch)
    docs = spark.read.parquet(scratch)
    got = pick_rows(docs, docs.select("doc_id", row_key(docs).alias("row_key"), F.lit(1).alias("copies")))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_passing_tables_are_whole_and_go_with_their_block(spark):
    rows = spark.range(-500, 500).withColumn("third", F.expr("id div 3"))
    with passing(spark) as keep:
        kept = keep(rows.groupBy("third").count(), "thirds", by="third")
        path = kept.inputFiles()[0]
        assert sorted(kept.collect()) == sorted(rows.groupBy("third").count().collect())
        assert storage.exists(spark, path)
    assert not storage.exists(spark, path)
