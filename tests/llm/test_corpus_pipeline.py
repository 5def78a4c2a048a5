"""The stages that leave out documents, over rows whose ids are missing or repeated. All texts are made up."""

from __future__ import annotations

import corpus_pipeline


def test_stages_decide_by_row(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    leak = text("leak")
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (2, text("b")), (None, text("c")), (None, text("c")), (None, text("d")), (3, leak), (3, text("e")), (None, leak), (4, "short"), (4, text("f")), (None, "short")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = {(1, text("a")), (2, text("b")), (None, text("c")), (None, text("d")), (3, text("e")), (4, text("f"))}
    for number, start in enumerate((docs, spark.read.parquet(f"{tmp_path}/documents.parquet"))):
        kept = start
        for step, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
            stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{number}-{step}")
            kept = spark.read.parquet(f"{tmp_path}/{number}-{step}")
        got = [(r.doc_id, r.text) for r in kept.collect()]
        assert len(got) == len(want) and set(got) == want and kept.columns == docs.columns


def test_all_stages_keep_every_column_and_rows_without_ids(spark, tmp_path):
    own = "concat('Text ', id, ' ', array_join(transform(sequence(1, 70), x -> hex(hash(id, x))), ' '))"
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", f"{own} AS text", "'en' AS lang", "'s' AS source",
        "concat('a/', id) AS file", "id AS place", "id AS row_key", "id AS doc", "concat('u', id) AS `meta.url`", "'old' AS shard",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(result.columns) == sorted(docs.columns)
    rows = result.drop("shard").distinct()
    assert rows.exceptAll(docs.drop("shard")).count() == 0
    unnamed = rows.where("doc_id is null").count()
    # A Poisson draw with mean 1 takes 63 % of the rows at least once.
    assert 1150 < unnamed < 1380 and 550 < rows.count() - unnamed < 710
    assert result.where("doc_id is null").select("shard").distinct().count() > 200
