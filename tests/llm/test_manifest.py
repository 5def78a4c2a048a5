"""The Merkle manifest against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.llm.manifest import FIELDS, build_manifest, proof_digest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for each leaf its siblings, level by level."""
    level, siblings, above = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(above):
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(level)))
            siblings[i] += [level[k] for k in run if k != at]
        above = [at // 16 for at in above]
        level = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], siblings


def expected(rows) -> list[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in rows if r["source"] == s) for s in sources]
    trees = [tree([x[2] for x in leaves]) for leaves in own]
    root, tops = tree([subroot for subroot, _ in trees])
    found = []
    for leaves, (subroot, siblings), top in zip(own, trees, tops):
        found += [(x[1] if x[0] else None, x[2], subroot, root, digest(*s, *top)) for x, s in zip(leaves, siblings)]
    return sorted(found, key=repr)


def rows_of(*sizes: int):
    return [(1000 * g + i * 7 % 1000, f"s{g}", "en", i, f"Text {i}") for g, n in enumerate(sizes) for i in range(n)]


ODD = [(None, None, None, None, None), (None, None, None, None, None), (5, "é", "de", 3, "A"), (5, "é", "de", 3, "B"), (6, "z", None, -1, "x" * 300_000)]


@pytest.mark.parametrize("rows", [rows_of(1), rows_of(17, 1, 16), rows_of(300, 2, *[1] * 20), ODD, rows_of(40) + ODD], ids=["one", "few", "many", "odd", "mixed"])
def test_equals_a_tree_built_node_by_node(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("path", F.lit("own")).withColumn("meta.url", F.lit(1))
    checked = verify(build_manifest(docs), docs)
    got = checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), "verified").collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected([dict(zip(FIELDS, (r[0], r[1], r[2], r[3], r[4]))) for r in rows])
    assert all(r["verified"] == (r["doc_id"] is not None) for r in got)


def test_changed_and_missing_rows_fail_alone(spark):
    docs = spark.createDataFrame(rows_of(50, 3), SCHEMA)
    manifest = build_manifest(docs)
    now = docs.where("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 14, "changed").otherwise(F.col("text")))
    failed = {r["doc_id"]: r["folded"] for r in verify(manifest, now).where("not verified").collect()}
    assert failed.keys() == {7, 14} and failed[7] is None and failed[14] is not None


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert verify(build_manifest(docs), docs).collect() == []
