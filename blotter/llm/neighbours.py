"""Find the nearest vectors of each query with an inverted multi-index.

Vectors are cut into two halves, each with centroids of its own; a pair of centroids is a cell. A query takes
the cells in order of the summed distance of both halves, from a heap, until it has seen a given share of all
vectors. The entries of these cells are ranked by their true distance.

The share comes from the data: sampled queries are compared with a whole sample, and the index goes as deep as
needed to find `recall` of their neighbours. Vectors without much structure need a large share; clustered ones a small one.

Centroids are fitted on a bounded sample, but every vector is indexed. Entries lie in blocks of bounded size by the
centroid of their first half, so a centroid that owns a third of all vectors has many blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.storage import settle

#: Entries of one block, and queries that are compared with it at once.
BLOCK = 16_384
QUERIES = 256
#: Cells are taken until this many vectors are seen at least, so small tables are searched whole.
LEAST_SEEN = 2000


class Index(NamedTuple):
    """Centroids of both halves, the share of vectors that a search must see, and how many vectors each cell has."""

    centroids: tuple[np.ndarray, np.ndarray]
    share: float
    sizes: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vectors[:, : vectors.shape[1] // 2], vectors[:, vectors.shape[1] // 2 :]


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Up to `count` centroids by k-means; one without points stays where it is."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:count]]
    for _ in range(rounds):
        owner = _distances(points, centroids).argmin(1)
        sizes = np.bincount(owner, minlength=len(centroids))
        sums = np.stack([np.bincount(owner, column, len(centroids)) for column in points.T], 1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, least first."""
    rows, columns = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
    first, second = first[rows].tolist(), second[columns].tolist()
    heap = [(first[0] + second[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i], columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))


def visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which cells a query takes before it has seen at least `least` vectors."""
    taken, seen = np.zeros(sizes.shape, bool), 0
    for cell in nearest_cells(first, second):
        if seen >= least:
            break
        taken[cell] = True
        seen += sizes[cell]
    return taken


def _share_for(sample: np.ndarray, centroids: tuple[np.ndarray, np.ndarray], k: int, recall: float, queries: int = 200) -> float:
    """The share of the sample that a search must see to find `recall` of the k nearest."""
    own = [_distances(h, c) for h, c in zip(_halves(sample), centroids)]
    cells = own[0].argmin(1), own[1].argmin(1)
    sizes = np.bincount(cells[0] * len(centroids[1]) + cells[1], minlength=len(centroids[0]) * len(centroids[1]))
    shares = []
    for at in range(min(queries, len(sample))):
        distance = _distances(sample[at : at + 1], sample)[0]
        distance[at] = np.inf
        near = distance.argsort(kind="stable")[: min(k, len(sample) - 1)]
        order = (own[0][at][:, None] + own[1][at][None]).ravel().argsort(kind="stable")
        seen = np.empty(len(order))
        seen[order] = np.cumsum(sizes[order])
        shares.extend(seen[cells[0][near] * len(centroids[1]) + cells[1][near]] / len(sample))
    return float(np.quantile(shares, recall)) if shares else 1.0


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (id, vector) with an id and a vector that is not zero and holds finite numbers only.

    Vectors must have one length; those of another length than most are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("id").cast("long").alias("id"), "vector")
    rows = rows.where("id is not null").where(finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def _assign(centroids: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = [_distances(h, c).argmin(1) for h, c in zip(_halves(_vectors(batch.column(1))), centroids)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(n, pa.int32()) for n in near]], names=["id", "vector", "first", "second"])

    return run


def build_index(rows: DataFrame, k: int, centroids: int = 64, fit_rows: int = 20_000, recall: float = 0.97) -> tuple[Index, DataFrame]:
    """The index over all usable rows, and the rows with their cell; about fit_rows of them, chosen by id, fit the centroids."""
    total = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, fit_rows / max(total, 1)) * (1 << 30)))
    sample = _vectors(chosen.select("vector").toArrow()["vector"].combine_chunks()) if total else np.zeros((1, 2))
    sample = sample[np.random.default_rng(1).permutation(len(sample))]
    pair = tuple(fit_centroids(h, centroids) for h in _halves(sample))
    vector = rows.schema["vector"].dataType.simpleString()
    placed = settle(rows.mapInArrow(_assign(pair), f"id long, vector {vector}, first int, second int"))
    counted = placed.groupBy("first", "second").agg(F.approx_count_distinct(F.xxhash64("vector")).alias("n")).collect()  # one row a cell
    sizes = np.zeros(tuple(map(len, pair)), np.int64)
    for cell in counted:
        sizes[cell["first"], cell["second"]] = cell["n"]
    return Index(pair, _share_for(sample, pair, k, recall), sizes), placed


def _route(index: Index):
    """For each query and each centroid of the first half: which centroids of the second half to visit."""
    least = max(LEAST_SEEN, index.share * index.sizes.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = [_distances(h, c) for h, c in zip(_halves(_vectors(batch.column(1))), index.centroids)]
            at, rows, masks = [], [], []
            for query in range(batch.num_rows):
                taken = visited(near[0][query], near[1][query], index.sizes, least)
                for row in np.flatnonzero((taken & (index.sizes > 0)).any(1)):
                    at.append(query)
                    rows.append(row)
                    masks.append(np.packbits(taken[row]).tobytes())
            chosen = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns[:2], pa.array(rows, pa.int32()), pa.array(masks, pa.binary())], names=["id", "vector", "first", "cells"])

    return run


def _rank(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, entries in zip(batch.column(0), batch.column(1)):
                queries, entries = pa.array(queries.values), pa.array(entries.values)
                ids, vectors = entries.field("id").to_numpy(), _vectors(entries.field("vector"))
                wanted, sought = queries.field("id").to_numpy(), _vectors(queries.field("vector"))
                cells = np.stack([np.unpackbits(np.frombuffer(m, np.uint8)) for m in queries.field("cells").to_pylist()]).astype(bool)
                rough = _distances(sought, vectors)
                rough[~cells[:, entries.field("second").to_numpy()] | (wanted[:, None] == ids[None])] = np.inf
                found = [[], [], []]
                for at, distance in enumerate(rough):
                    # All that may be among the k nearest, rounding and ties included, is measured exactly.
                    edge = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
                    near = np.flatnonzero((distance <= edge + 1e-9 * (1 + (sought[at] ** 2).sum())) & np.isfinite(distance))
                    exact = np.sqrt(((vectors[near] - sought[at]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))
                    own = ids[near][best]
                    best = best[np.sort(np.unique(own, return_index=True)[1])][:k]
                    for kept, values in zip(found, (np.full(len(best), wanted[at]), ids[near][best], exact[best])):
                        kept.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in found], names=["query_id", "id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, **fit: float) -> DataFrame:
    """(query_id, rank, id, score): for each id of `queries` its k nearest other rows of (id, vector) by Euclidean distance.

    Ties go to the smaller id. Null and zero vectors and those with null or non-finite numbers take no part. Rows that share an
    id are one item with several vectors, which is as near as its nearest. fit passes parameters to build_index.
    """
    index, placed = build_index(usable(vectors), k, **fit)
    vector = placed.schema["vector"].dataType.simpleString()
    blocks = placed.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))  # one row a centroid
    part = lambda parts: F.pmod(F.xxhash64("id", "vector"), parts)
    entries = placed.join(F.broadcast(blocks), "first").groupBy("first", part(F.col("blocks")).alias("block")).agg(
        F.collect_list(F.struct("id", "vector", "second")).alias("entries")
    )
    routed = placed.join(queries.select(F.col("id").cast("long").alias("id")).distinct(), "id", "left_semi").select("id", "vector")
    routed = settle(routed.mapInArrow(_route(index), f"id long, vector {vector}, first int, cells binary"))
    groups = F.ceil(F.lit(routed.select("id").distinct().count() / QUERIES))
    sought = routed.groupBy("first", part(F.greatest(groups, F.lit(1)))).agg(F.collect_list(F.struct("id", "vector", "cells")).alias("queries"))
    sought = sought.join(F.broadcast(blocks), "first").select("first", "queries", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = sought.join(entries, ["first", "block"]).select("queries", "entries").mapInArrow(_rank(k), "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of a folder."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(vectors, vectors.where("id % 100 = 0").select("id"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
