"""Groups of documents whose word n-gram sets overlap by at least a given Jaccard similarity.

The join is exact and cuts the n-grams vertically. N-grams have one global order, frequent ones
last. Two sets that are similar enough share one of the first n-grams of both, so only those are
shuffled. N-grams are also dealt over fragments by their hash: a pair's overlap is counted in each fragment on its
own and the counts are summed, so no task holds the whole sets of many documents.

Groups of thousands of near copies would give millions of pairs. Equal sets are therefore joined
once, and each list of documents that share an n-gram is first linked through its first member. Then each
set is compared with the closest one of another group in its lists, which joins most groups that belong together.
Only pairs that are still in different groups are compared at last, after a length test and a bitmap
test that rule out most of them. No link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as W
from blotter.llm.storage import settle
from blotter.operators.graph import connected_components

#: N-grams counted in one go by a task before it reports those that it met more than once.
COUNTED_AT_ONCE = 8_000_000
BITMAP_BYTES = 128
WIDE_BYTES = 256
#: Bits of the bitmap that tells tasks which documents' n-grams are needed.
SLOTS = 1 << 26


def _set_bitmaps(doc: np.ndarray, gram: np.ndarray, n: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
    """Per document, the parity of its n-grams in each of many bins, and in bins folded into BITMAP_BYTES.

    Bins are a power of two and at least twice the n-grams, so that bitmaps of long documents tell as much.
    """
    width = np.maximum(WIDE_BYTES, 1 << np.ceil(np.log2(np.maximum(n, 1) / 4)).astype(np.int64).clip(0))
    start = np.concatenate((np.zeros(1, np.int64), np.cumsum(width)))
    bits = np.zeros(start[-1], np.uint8)
    bins = (gram & (8 * width[doc] - 1).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(bits, start[doc] + (bins >> 3), np.left_shift(1, bins & 7).astype(np.uint8))
    wide = pa.ListArray.from_arrays(pa.array((start // 8).astype(np.int32)), pa.array(bits.view(np.int64)))
    return wide, np.bitwise_xor.reduceat(bits.reshape(-1, BITMAP_BYTES), start[:-1] // BITMAP_BYTES, axis=0)


def _signatures(doc: np.ndarray, gram: np.ndarray, count: int) -> np.ndarray:
    """A 64-bit hash of each document's set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(gram ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    edges = np.searchsorted(doc, np.arange(count + 1))
    return W.mix(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _describe(size: int):
    """Rows of documents (id, set size, signature, bitmap) and of n-grams met repeatedly (gram, count)."""

    def repeated(found: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        gram, count = np.unique(np.concatenate(found), return_counts=True)
        gram, count = gram[count > 1].view(np.int64), count[count > 1]
        none = pa.nulls(len(gram), pa.int64())
        return pa.RecordBatch.from_arrays([pa.nulls(len(gram), id_type), none, none, pa.nulls(len(gram), pa.binary()), pa.nulls(len(gram), pa.list_(pa.int64())), pa.array(gram), pa.array(count)], names=["id", "n", "signature", "bitmap", "wide", "gram", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for piece in W.words(batch.column(1), lower=True):
                doc, gram = W.shingles(piece, size)
                count = len(piece.offsets) - 1
                n = np.bincount(doc, minlength=count)
                none = pa.nulls(count, pa.int64())
                wide, folded = _set_bitmaps(doc, gram, n)
                bitmap = pa.array([x.tobytes() for x in folded], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, count), pa.array(n), pa.array(_signatures(doc, gram, count)), bitmap, wide, none, none], names=["id", "n", "signature", "bitmap", "wide", "gram", "times"])
                found.append(gram)
                held += len(gram)
                if held >= COUNTED_AT_ONCE:
                    yield repeated(found, batch.column(0).type)
                    found, held = [], 0
        if found:
            yield repeated(found, batch.column(0).type)

    return run


def _rarest_first(size: int, percent: int, frequent):
    """(gram, signature) of each set's first n-grams in the global order: as many as two similar sets need to share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        for batch in batches:
            for piece in W.words(batch.column(0), lower=True):
                doc, gram = W.shingles(piece, size)
                count = len(piece.offsets) - 1
                n = np.bincount(doc, minlength=count)
                signature = _signatures(doc, gram, count)
                if len(known):
                    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                    rank = np.where(known[at] == gram, times[at], 0)
                    common = np.flatnonzero(np.bincount(doc, weights=rank, minlength=count))
                    edges = np.searchsorted(doc, np.arange(count + 1))
                    for i in common:
                        own = slice(edges[i], edges[i + 1])
                        gram[own] = gram[own][np.argsort(rank[own], kind="stable")]
                place = np.arange(len(doc)) - np.searchsorted(doc, doc)
                first = place < (n - (n * percent + 99) // 100 + 1)[doc]
                yield pa.RecordBatch.from_arrays([pa.array(gram[first].view(np.int64)), pa.array(signature[doc[first]])], names=["gram", "signature"])

    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (gram, signature), those of n-grams in two sets or more, with the first set of the list."""
    gram, sig = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def shared(gram: np.ndarray, sig: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (sig[1:] != sig[:-1])
        gram, sig = gram[new], sig[new]
        start = np.ones(len(gram), bool)
        start[1:] = gram[1:] != gram[:-1]
        at = np.flatnonzero(start)
        size = np.diff(np.append(at, len(gram)))
        many = np.repeat(size > 1, size)
        return pa.RecordBatch.from_arrays([pa.array(x[many]) for x in (gram, sig, sig[np.repeat(at, size)])], names=["gram", "signature", "first"])

    for batch in batches:
        gram = np.concatenate((gram, batch.column(0).to_numpy()))
        sig = np.concatenate((sig, batch.column(1).to_numpy()))
        whole = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0
        if whole:
            yield shared(gram[:whole], sig[:whole])
            gram, sig = gram[whole:], sig[whole:]
    if len(gram):
        yield shared(gram, sig)


def _crossing(percent: int, closest: bool):
    """Of rows sorted by gram, pairs of sets of different groups that length and bitmaps leave possible.

    closest: for each set and n-gram only the pair whose bitmaps differ least, so no more pairs than rows.
    """

    def pairs(sig, n, group, bits) -> Iterator[pa.RecordBatch]:
        order = np.argsort(n, kind="stable")
        sig, n, group, bits = sig[order], n[order], group[order], bits[order]
        for i in range(len(sig) - 1):
            end = int(np.searchsorted(n, n[i] * 100 // percent, "right"))
            rest = slice(i + 1, max(end, i + 1))
            # Overlap is at least percent / (100 + percent) of the summed sizes; bits that differ bound it from above.
            apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            both = n[rest] + n[i]
            fits = np.flatnonzero((group[rest] != group[i]) & ((both - apart) * (100 + percent) >= 2 * percent * both)) + i + 1
            if len(fits):
                if closest:
                    fits = fits[[np.argmin(apart[fits - i - 1] / both[fits - i - 1])]]
                a, b = np.full(len(fits), sig[i]), sig[fits]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        done: set[bytes] = set()

        def close() -> Iterator[pa.RecordBatch]:
            sig, n, group, bits = (np.concatenate([x[k] for x in held]) for k in range(4))
            if len(sig) > 1 and (group != group[0]).any() and (same := np.sort(sig).tobytes()) not in done:
                if len(same) < 1 << 16 and len(done) < 10_000:  # many n-grams are shared by the same sets
                    done.add(same)
                yield from pairs(sig, n, group, bits)
            held.clear()

        last = None
        for batch in batches:
            gram, sig, n, group = (batch.column(k).to_numpy() for k in range(4))
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(len(gram), -1)
            cuts = np.flatnonzero(np.diff(gram, prepend=gram[:1])) if len(gram) else []
            for start, end in zip([0, *cuts], [*cuts, len(gram)]):
                if end > start:
                    if held and gram[start] != last:
                        yield from close()
                    last = gram[start]
                    held.append((sig[start:end], n[start:end], group[start:end], bits[start:end]))
        if held:
            yield from close()

    return run


def _segments(size: int, fragments: int, needed):
    """(signature, fragment, n-grams) of the needed sets: the hash of an n-gram gives its fragment.

    A task reports equal sets once; different tasks may report the same set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = needed.value
        known = np.zeros(0, np.int64)
        for batch in batches:
            slot = batch.column(1).to_numpy()
            texts = batch.column(0).filter(pa.array(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1))
            for piece in W.words(texts, lower=True):
                doc, gram = W.shingles(piece, size)
                count = len(piece.offsets) - 1
                signature = _signatures(doc, gram, count)
                new = np.zeros(count, bool)
                new[np.unique(signature, return_index=True)[1]] = True
                new &= ~np.isin(signature, known)
                known = np.concatenate((known, signature[new]))
                doc, gram = doc[new[doc]], gram[new[doc]]
                key = doc * fragments + (gram % np.uint64(fragments)).astype(np.int64)
                order = np.argsort(key, kind="stable")
                edges = np.searchsorted(key[order], np.arange(count * fragments + 1))
                grams = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(gram[order].view(np.int64)))
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(signature, fragments)), pa.array(np.tile(np.arange(fragments, dtype=np.int64), count)), grams],
                    names=["signature", "fragment", "grams"],
                )
                yield rows.filter(pa.array(np.diff(edges) > 0))

    return run


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75, fragments: int = 4, frequent_limit: int = 1 << 20) -> DataFrame:
    """(id, n_shingles, component_id) for every row: the least id reachable over links of similar documents.

    Words have A-Z folded to lower case. A document's set holds its distinct n-grams of `size` words;
    one with fewer words has its whole sequence as its only n-gram. Two documents link when
    100 * intersection >= percent * union. Null or empty texts have no n-grams and link with nothing;
    repeated rows stay repeated; other columns are ignored. At most `frequent_limit` n-grams, those
    that occur most, are broadcast to order them last; the order never changes the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    found = settle(docs.mapInArrow(_describe(size), f"id {kind}, n long, signature long, bitmap binary, wide array<long>, gram long, times long"))
    rows = found.where("gram is null").select("id", "n", "signature", "bitmap", "wide")
    sets = settle(rows.where("n > 0").groupBy("signature").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.first("bitmap").alias("bitmap"), F.first("wide").alias("wide")))

    often = found.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times")).where("times >= 4")
    often = settle(often.withColumn("power", F.floor(F.log2("times"))))
    least, held = 64, 0
    for power, count in sorted(often.groupBy("power").count().collect(), reverse=True):
        held += count
        if held > frequent_limit:
            break
        least = power
    often = often.where(F.col("power") >= least).select("gram", "times")
    table = often.toArrow()
    grams, times = table["gram"].to_numpy().view(np.uint64), table["times"].to_numpy()
    order = np.argsort(grams)
    frequent = spark.sparkContext.broadcast((grams[order], times[order]))

    lists = settle(
        docs.select("text")
        .mapInArrow(_rarest_first(size, percent, frequent), "gram long, signature long")
        .repartition("gram")
        .sortWithinPartitions("gram", "signature")
        .mapInArrow(_lists, "gram long, signature long, first long")
    )
    links = _similar(docs, sets, lists.where("first < signature").select(F.col("first").alias("a"), F.col("signature").alias("b")).distinct(), size, percent, fragments)
    for closest in (True, False):
        groups = connected_components(links, "a", "b").withColumnRenamed("node", "signature")
        known = sets.drop("id", "wide").join(groups, "signature", "left").withColumn("component", F.coalesce("component", "signature"))
        apart = (
            lists.select("gram", "signature")
            .join(known, "signature")
            .select("gram", "signature", "n", "component", "bitmap")
            .repartition("gram")
            .sortWithinPartitions("gram")
            .mapInArrow(_crossing(percent, closest), "a long, b long")
            .distinct()
        )
        links = links.unionByName(_similar(docs, sets, apart, size, percent, fragments))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "signature")

    least = sets.select("signature", "id").join(groups, "signature")
    least = least.join(least.groupBy("component").agg(F.min("id").alias("least")), "component").select("signature", "least")
    return rows.join(least, "signature", "left").join(sets.select("signature", F.col("id").alias("first")), "signature", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "first", "id").alias("component_id")
    )


def _marked(ids: DataFrame):
    """(a broadcast bitmap that marks the ids' slots, the expression of a row's slot).

    The bitmap has SLOTS bits however many ids there are. Other ids can share a marked slot, so whoever uses it
    gets all that is needed and some more.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    parts = ids.groupBy(F.bitmap_bucket_number(slot + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")).collect()
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part, own in parts:
        bits[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits), slot


def _folded(bitmap: str, other: str) -> Column:
    """A bitmap with as many bins as the other: halved if it has twice as many, null if it has still more."""
    own, most = F.size(bitmap), F.size(other)
    halves = F.slice(bitmap, 1, most), F.slice(bitmap, most + 1, most)
    return F.when(own <= most, F.col(bitmap)).when(own == 2 * most, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))


def _similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int, fragments: int) -> DataFrame:
    """The pairs of signatures whose overlap, summed over the fragments, reaches the similarity."""
    known = sets.select("signature", "n", "wide")
    differing = F.zip_with(_folded("wide_a", "wide_b"), _folded("wide_b", "wide_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    both = F.col("n_a") + F.col("n_b")
    possible = F.coalesce((both - apart) * (100 + percent) >= 2 * percent * both, F.lit(True))
    pairs = (
        pairs.join(known.toDF("a", "n_a", "wide_a"), "a").join(known.toDF("b", "n_b", "wide_b"), "b")
        .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & possible)
    )
    pairs = settle(pairs.select("a", "b", "n_a", "n_b"))

    def segments(end: str) -> DataFrame:
        needed, slot = _marked(sets.join(pairs.select(F.col(end).alias("signature")), "signature", "left_semi").select("id"))
        cut = docs.select("text", slot.alias("slot")).mapInArrow(_segments(size, fragments, needed), "signature long, fragment long, grams array<long>")
        return cut.toDF(end, "fragment", f"grams_{end}")

    # Many pairs share their first set, so the n-grams of the second travel with the pair.
    overlap = (
        pairs.join(segments("b"), "b")
        .join(segments("a"), ["a", "fragment"])
        .groupBy("a", "b", "n_a", "n_b", "fragment")
        .agg(F.max(F.size(F.array_intersect("grams_a", "grams_b"))).alias("shared"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("shared").alias("shared"))
    )
    return settle(overlap.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b"))


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document of a folder."""
    return ngram_jaccard_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
