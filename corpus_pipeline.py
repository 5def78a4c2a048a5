"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard its documents.

Each stage takes (spark, docs, source_dir), works on all documents that the stage before kept and returns
documents with the same columns; the last adds the shard.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.jaccard_join import ngram_jaccard_groups
from blotter.llm.mixing import mix_sources
from blotter.llm.quality_rules import quality_verdicts
from blotter.llm.sharding import assign_shards
from blotter.llm.storage import settle, use_checkpoint_folder

SHARDS = [f"shard-{i:05d}" for i in range(256)]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Every document packed in a column doc, with what the operators read and two keys.

    row_key tells rows apart whatever their ids are: (no id, id, file, place in the file). Keys sort by id, nulls last. Rows that do
    not come straight from Parquet files are written first. draw stands for the id where chance decides: rows without an id each
    have their own, which a rerun finds again.
    """
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        docs = settle(docs)
    file, place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    own = F.concat(F.lit("row "), F.xxhash64("text").cast("string"), F.lit(" "), place.cast("string"))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text", "lang", "source",
        F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), file, place).alias("row_key"),
        F.coalesce(F.col("doc_id").cast("string"), own).alias("draw"),
    )


def matching(keyed: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose row key is among keys (left_semi) or not (left_anti), unpacked."""
    spots = lambda df, *more: df.select(*more, F.col("row_key.file").alias("file"), F.col("row_key.place").alias("place"))
    return spots(keyed, "doc").join(spots(keys), ["file", "place"], how).select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Of rows with the same id, a label counts for the first."""
    keyed = with_row_keys(docs)
    first = keyed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row_key").alias("row_key"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").join(first, "doc_id").select("row_key", "quality")
    return matching(keyed, quality_verdicts(keyed, labels, id_col="row_key").where("kept"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the least id, the first of them if it is repeated."""
    keyed = with_row_keys(docs)
    groups = ngram_jaccard_groups(keyed, id_col="row_key")
    same = (F.col("row_key.file") == F.col("component_id.file")) & (F.col("row_key.place") == F.col("component_id.place"))
    return matching(keyed, groups.where(same), "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = with_row_keys(docs)
    leaks = find_contamination(keyed, spark.read.parquet(f"{source_dir}/benchmark.parquet"), id_col="row_key")
    return matching(keyed, leaks, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order. Each row without an id is drawn on its own."""
    return mix_sources(with_row_keys(docs).select("doc", "draw", "text", "source"), id_col="draw").select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document with the name of its shard, which replaces a column `shard`; rows without an id are spread like others."""
    placed = assign_shards(with_row_keys(docs).select("doc", "draw"), SHARDS, id_col="draw")
    return placed.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "shard"], "shard")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    use_checkpoint_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
