"""Remove word sequences that an earlier document already has.

Only repeats of a whole window of words matter, so suffixes are compared by their first `window` words alone: each
window is a 64-bit hash, and equal hashes repeat the one of the least document id. Consecutive repeated windows make up the
longer repeats. Windows are split by their first words into groups that fit in memory: a common first word is extended
by the next one, and the most common prefixes by the whole window.

A task reports each window once, with the least id that has it there, so a passage that a third of
all documents share reaches its group once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as W

#: Bits of the first, second and third word's hash that make up a prefix code.
PREFIX_BITS = (6, 5, 5)
#: Windows that a task sorts at once.
SORTED_AT_ONCE = 500_000


def _windows(piece: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document index, hash, prefix code) of each window, in order."""
    grams = W.ngrams(piece.hashes, size)
    owner = W.owners(piece.offsets)[: len(grams)]
    whole = np.arange(len(grams)) + size <= piece.offsets[owner + 1]
    code = np.zeros(len(grams), np.uint64)
    for at, bits in enumerate(PREFIX_BITS):
        word = piece.hashes[min(at, size - 1) :][: len(grams)]
        code = (code << np.uint64(bits)) | (word >> np.uint64(64 - bits))
    return owner[whole], grams[whole], code[whole].astype(np.int64)


def _prefix_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << sum(PREFIX_BITS), np.int64)
        for batch in batches:
            for piece in W.words(batch.column(0)):
                total += np.bincount(_windows(piece, size)[2], minlength=len(total))
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "times"])

    return run


def prefix_groups(counts: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each prefix code, its first group and how many groups it has.

    A prefix that fits the budget is one group with all that begins like it, shared with its neighbours while
    they fit too. One that does not is extended by a word; codes that are still too large are spread over several
    groups by the rest of the window.
    """
    first, spread = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64)
    levels = np.cumsum((0, *PREFIX_BITS))
    group, filled = 0, 0

    def place(start: int, depth: int) -> None:
        nonlocal group, filled
        width = len(counts) >> levels[depth]
        size = int(counts[start : start + width].sum())
        if size > budget and depth < len(PREFIX_BITS):
            for child in range(start, start + width, len(counts) >> levels[depth + 1]):
                place(child, depth + 1)
            return
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        first[start : start + width] = group
        parts = -(-size // budget)
        if parts > 1:
            spread[start] = parts
            group, filled = group + parts, 0
        else:
            filled += size

    place(0, 0)
    return first, spread


def _suffixes(size: int, groups):
    """Per group, the windows of this task (hashes, and runs of ids); groups below 0 hold repeats already found here."""

    def packed(group: int, gram: np.ndarray, ids: np.ndarray) -> tuple:
        order = np.argsort(ids, kind="stable")
        own, counts = np.unique(ids, return_counts=True)
        return group, gram[order].tobytes(), own.tobytes(), counts.astype(np.int32).tobytes()

    def flush(ids: np.ndarray, gram: np.ndarray, code: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, spread = groups.value
        order = np.argsort(gram, kind="stable")
        ids, gram, code = ids[order], gram[order], code[order]
        new = np.ones(len(gram), bool)
        new[1:] = gram[1:] != gram[:-1]
        at = np.flatnonzero(new)
        least = np.minimum.reduceat(ids, at) if len(at) else ids
        repeat = ids > np.repeat(least, np.diff(np.append(at, len(gram))))
        gram_at, code_at = gram[at], code[at]
        group = first[code_at] + (gram_at % spread[code_at].astype(np.uint64)).astype(np.int64)
        rows = []
        order = np.argsort(group, kind="stable")
        group = group[order]
        edges = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(group))):
            rows.append(packed(int(group[a]), gram_at[order[a:b]], least[order[a:b]]))
        gram, ids = gram[repeat], ids[repeat]
        where = (W.mix(ids.view(np.uint64)) % np.uint64(first.max() + spread.max())).astype(np.int64)
        for part in np.unique(where):
            rows.append(packed(-1 - int(part), gram[where == part], ids[where == part]))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["group", "grams", "ids", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = ([], [], []), 0
        for batch in batches:
            names = batch.column(0).to_numpy()
            for piece in W.words(batch.column(1)):
                doc, gram, code = _windows(piece, size)
                for kept, values in zip(held, (names[doc + piece.first], gram, code)):
                    kept.append(values)
                count += len(gram)
                if count >= SORTED_AT_ONCE:
                    whole = [np.concatenate(kept) for kept in held]
                    held, count = ([], [], []), 0
                    yield from flush(*whole)
        if count:
            yield from flush(*map(np.concatenate, held))

    return run


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (W.mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _place(parts: int):
    """Documents with their part; those without an id are dealt out in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            part = np.where(ids.is_null().to_numpy(False), np.arange(len(ids)) % parts, _part(ids.fill_null(0).to_numpy(), parts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=["id", "text", "part"])

    return run


def _repeats(parts: int):
    """The repeated windows of one group by the part that their documents are in: ids and hashes, sorted by id."""

    def run(table: pa.Table) -> pa.Table:
        gram = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]])
        ids = np.concatenate([np.repeat(np.frombuffer(i.as_py(), np.int64), np.frombuffer(n.as_py(), np.int32)) for i, n in zip(table["ids"], table["counts"])])
        if table["group"][0].as_py() >= 0:
            order = np.argsort(gram, kind="stable")
            gram, ids = gram[order], ids[order]
            at = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            repeat = ids > np.repeat(np.minimum.reduceat(ids, at), np.diff(np.append(at, len(gram))))
            gram, ids = gram[repeat], ids[repeat]
        part = _part(ids, parts)
        order = np.lexsort((ids, part))
        gram, ids, part = gram[order], ids[order], part[order]
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        pieces = list(zip(edges, np.append(edges[1:], len(part))))
        columns = part[edges], [ids[a:b].tobytes() for a, b in pieces], [gram[a:b].tobytes() for a, b in pieces]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["part", "ids", "grams"])

    return run


def _strip(size: int):
    """The documents of one part without their repeated windows."""
    schema = pa.schema({"id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})

    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        known = [np.concatenate([np.frombuffer(x.as_py(), t) for x in repeats[c]] or [np.zeros(0, t)]) for c, t in (("ids", np.int64), ("grams", np.uint64))]
        order = np.argsort(known[0], kind="stable")
        owner, repeated = known[0][order], known[1][order]
        done = []
        for batch in docs.select(["id", "text"]).to_batches():
            for piece in W.words(batch.column(1)):
                count = len(piece.offsets) - 1
                doc, gram, _ = _windows(piece, size)
                edges = np.searchsorted(doc, np.arange(count + 1))
                removed, texts = np.zeros(count, np.int64), []
                for i in range(count):
                    own = batch.column(0)[piece.first + i].as_py()
                    found = (batch.column(1)[piece.first + i].as_py() or "").encode().split()
                    start, end = (0, 0) if own is None else np.searchsorted(owner, [own, own + 1])
                    if end > start:
                        change = np.zeros(len(found) + 1, np.int64)
                        hits = np.flatnonzero(np.isin(gram[edges[i] : edges[i + 1]], repeated[start:end]))
                        np.add.at(change, hits, 1)
                        np.add.at(change, hits + size, -1)
                        keep = np.cumsum(change[:-1]) == 0
                        removed[i] = len(found) - keep.sum()
                        found = compress(found, keep)
                    texts.append(b" ".join(found))
                columns = [batch.column(0).slice(piece.first, count), pa.array(np.diff(piece.offsets)), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())]
                done.append(pa.RecordBatch.from_arrays(columns, schema=schema))
        return pa.Table.from_batches(done, schema)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, group_windows: int = 1_000_000) -> DataFrame:
    """(id, n_words, n_removed, text) for every row: its words, joined by one space, without repeated ones.

    A word goes if a window of `window` words around it also starts in a document with a smaller id; windows
    are judged on the input. Null and empty texts have no words. Ids are whole numbers; rows without one keep all
    words and take none from others. Rows with equal ids do not count as repeats of each other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null")
    counted = named.select("text").mapInArrow(_prefix_counts(window), "code long, times long").groupBy("code").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << sum(PREFIX_BITS), np.int64)
    counts[counted["code"].to_numpy()] = counted["times"].to_numpy()
    first, spread = prefix_groups(counts, group_windows)
    groups = spark.sparkContext.broadcast((first, spread))
    parts = 4 * int(first.max() + spread.max())
    suffixes = named.mapInArrow(_suffixes(window, groups), "group long, grams binary, ids binary, counts binary")
    repeats = suffixes.groupBy("group").applyInArrow(_repeats(parts), "part long, ids binary, grams binary")
    placed = docs.mapInArrow(_place(parts), "id long, text string, part long")
    stripped = placed.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_strip(window), "id long, n_words long, n_removed long, text string")
    return stripped.withColumnRenamed("id", id_col)


def strip_document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document of a folder, as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
