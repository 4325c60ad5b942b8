"""The corpus pipeline on documents with odd rows and with columns named like those the stages use themselves."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = ["_size", "_slot", "_copy", "_copies", "_hit", "_hit_text", "_d", "_h", "_toxicity", "_source", "_before", "others", "kept", "a b"]


def test_columns_and_odd_rows_pass_through(spark, small_dir, scratch_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    passage = benchmark.orderBy("item_id").first()["text"]
    own = "An orchard keeper counted forty pears before breakfast and wrote the number on a slate beside the door"
    other = "Her neighbour repaired the old boat all winter and painted its name in green letters when spring came back"
    # Made-up rows: without ids, one of them clean and one contaminated; without text; repeated.
    odd = [(None, own, "a"), (None, f"Here it comes: {passage} and more", "a"), (None, None, None), (900001, None, "b"), (900002, "", "b"), (900003, other, "c"), (900003, other, "c")]
    rows = docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string, source string"))
    rows = rows.select("*", *[F.xxhash64("doc_id", "text", F.lit(c)).alias(c) for c in CLASHING])
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")

    kept, seen = rows, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert kept.columns == rows.columns
        changed = F.lit(False)
        for c in CLASHING:
            changed |= F.col(f"`{c}`") != F.xxhash64("doc_id", "text", F.lit(c))
        assert kept.where(changed).isEmpty()
        seen[name] = [tuple(r) for r in kept.where("doc_id IS NULL OR doc_id > 900000").select("doc_id", "text", "source").collect()]
    assert len(seen["toxicity"]) == len(odd)
    assert (None, own, "a") in seen["decontamination"] and (None, odd[1][1], "a") not in seen["decontamination"]
    assert seen["near_duplicates"].count(odd[-1]) <= 1
    assert corpus_pipeline.run(spark, scratch_dir).count() == kept.count() > 0


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).isEmpty()


def test_texts_are_not_shuffled_to_drop_a_few(spark, small_dir, capsys):
    """Documents to drop are sent to the texts, also where Spark itself would broadcast nothing."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
            stage(spark, docs, small_dir).explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
