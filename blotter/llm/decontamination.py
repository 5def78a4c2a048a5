"""Find benchmark items inside documents, however long the documents are.

Each item is a set of word n-grams with min-wise hashes. Items are partitioned by size, and each size
class has its own sketch length: one more than the number of n-grams that a match may lack. So a
document that contains enough of an item always contains one of its sketch values, and long
documents, whose own minimum hashes say nothing about a short passage, lose no match. Candidates are
verified by the exact share of the item's n-grams that the document has.

Items are searched in blocks of bounded size; only one block's n-grams are broadcast at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as W
from blotter.llm.storage import settle


def _item_grams(size: int, percent: int):
    """(key, gram, n, sketched) for each distinct n-gram of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.words(batch.column(1), lower=True):
                item, gram = W.shingles(piece, size)
                n = np.bincount(item, minlength=len(piece.offsets) - 1)
                largest = (1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64)).clip(1)  # of the item's size class
                sketch = largest * (100 - percent) // 100 + 1
                place = np.arange(len(item)) - np.searchsorted(item, item)
                keys = batch.column(0).take(pa.array(item + piece.first))
                yield pa.RecordBatch.from_arrays([keys, pa.array(gram.view(np.int64)), pa.array(n[item]), pa.array(place < sketch[item])], names=["key", "gram", "n", "sketched"])

    return run


def _contained(size: int, percent: int, block):
    """(id, item key, share) for each document and item of the block that it contains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, items, sizes, sketch, keys = block.value
        seen = np.zeros(1 << 22, bool)
        seen[(sketch & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        for batch in batches:
            for piece in W.words(batch.column(1), lower=True):
                doc, gram = W.shingles(piece, size)
                maybe = np.flatnonzero(seen[(gram & np.uint64((1 << 22) - 1)).astype(np.int64)])
                maybe = maybe[sketch[np.minimum(np.searchsorted(sketch, gram[maybe]), len(sketch) - 1)] == gram[maybe]]
                edges = np.searchsorted(doc, np.arange(len(piece.offsets)))
                found, item, share = [], [], []
                for i in np.unique(doc[maybe]):
                    own = gram[edges[i] : edges[i + 1]]
                    low, high = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
                    hits = np.concatenate([items[a:b] for a, b in zip(low, high) if b > a])
                    which, shared = np.unique(hits, return_counts=True)
                    enough = 100 * shared >= percent * sizes[which]
                    found.append(np.full(enough.sum(), i + piece.first))
                    item.append(which[enough])
                    share.append(shared[enough] / sizes[which][enough])
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(found))), pa.array(keys[np.concatenate(item)]), pa.array(np.concatenate(share))], names=["id", "key", "containment"]
                    )

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", size: int = 5, percent: int = 75, block_grams: int = 2_000_000) -> DataFrame:
    """(id, item id, containment) for each document that has at least percent % of an item's n-grams.

    Words have A-Z folded to lower case. An item with fewer than `size` words matches only documents
    that hold the same words and nothing else. Items without text match nothing, nor do documents
    without text; a repeated document gives repeated matches, a repeated item does not.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    items = items.withColumn("key", F.xxhash64("item", "text"))
    grams = settle(items.select("key", "text").mapInArrow(_item_grams(size, percent), "key long, gram long, n long, sketched boolean"))
    blocks = max(1, -(-grams.count() // block_grams))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], f"id {kind}, key long, containment double")
    for number in range(blocks):
        rows = grams.where(F.pmod("key", F.lit(blocks)) == number).toArrow()
        if len(rows):
            gram = rows["gram"].to_numpy().view(np.uint64)
            keys, place = np.unique(rows["key"].to_numpy(), return_inverse=True)
            sizes = np.zeros(len(keys), np.int64)
            sizes[place] = rows["n"].to_numpy()
            order = np.argsort(gram, kind="stable")
            sketch = np.unique(gram[rows["sketched"].to_numpy()])
            block = spark.sparkContext.broadcast((gram[order], place[order], sizes, sketch, keys))
            found = found.unionByName(docs.mapInArrow(_contained(size, percent, block), f"id {kind}, key long, containment double"))
    return found.join(items.select("key", "item"), "key").select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment")


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items the documents of a folder contain."""
    return find_contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
