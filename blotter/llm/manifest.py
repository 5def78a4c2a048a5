"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf: the SHA-256 digest of its fields. Leaves are ordered by id within their group. Level by
level, runs of 16 neighbours hash to one parent, until one node is left: the group's subroot. The subroots
form one more tree in the same way, and its last node is the root.

A run is a window of at most 16 rows, so a group that holds a third of all rows is spread like any other.
Lag and lead columns at the fixed offsets 1 to 15 give each node its siblings; offsets that leave the run are
null. The first child of each run hashes the parent.

Digests are lowercase hexadecimal text and are hashed as such. A field is `-` if null, otherwise its number of
UTF-8 bytes, a colon and its value, so no two rows share an encoding.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import settle

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """The nodes of all levels, leaves first: of the groups' trees and of the tree over their subroots."""

    groups: list[DataFrame]
    top: list[DataFrame]
    fields: Sequence[str]
    id_col: str


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    values = [F.col(f"`{c}`").cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """rows with their place in their tree, by id and digest, and the tree's number of nodes.

    Rows are sorted by range, so a large tree lies in many partitions; what comes before a partition is added up from
    one count per tree and partition.
    """
    rows = settle(rows.repartitionByRange("tree", "id").sortWithinPartitions("tree", "id", "digest").withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return rows.join(starts, ["tree", "part"]).select("tree", "id", "digest", (F.col("at") + F.col("shift")).alias("place"), "size")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """nodes with their run and the digests of their siblings to the left and to the right, each as one text."""
    nodes = nodes.withColumn("run", F.floor(F.col("place") / RUN))
    run = Window.partitionBy("tree", "run").orderBy("place")
    return nodes.select(
        "*",
        F.concat_ws("", *[F.lag("digest", k).over(run) for k in range(RUN - 1, 0, -1)]).alias("left"),
        F.concat_ws("", *[F.lead("digest", k).over(run) for k in range(1, RUN)]).alias("right"),
    )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees; a tree ends at the level where it has one node."""
    levels = [settle(_numbered(leaves))]
    while not (several := levels[-1].where("size > 1")).isEmpty():
        parents = _with_siblings(several.select("tree", "digest", "place", "size")).where(F.col("place") % RUN == 0)
        levels.append(settle(parents.select(
            "tree", F.sha2(F.concat("digest", "right"), 256).alias("digest"), F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size")
        )))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest"))
    return roots


def _paths(levels: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """leaves with the columns of `above` (tree, path and others); this tree's (left, right) siblings go before those in path."""
    ends, carried = None, [c for c in above.columns if c != "tree"]
    for depth in range(len(levels) - 1, -1, -1):
        nodes = leaves if depth == 0 else levels[depth]
        done = nodes.where("size = 1").join(above, "tree")
        if ends is None:
            ends = done
            continue
        parents = ends.select("tree", F.col("place").alias("run"), *carried)
        step = F.array(F.struct("left", "right"))
        climbed = _with_siblings(nodes.where("size > 1")).join(parents, ["tree", "run"]).withColumn("path", F.concat(step, "path"))
        ends = climbed.drop("run", "left", "right").unionByName(done)
    return ends


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """Hash all rows into one tree per group and one tree over the groups.

    A null group is a group of its own and comes first; null ids come first in their group. Rows with equal ids go by
    their digests, so repeated rows are leaves of their own in a fixed order. An empty table has no root.
    """
    leaves = docs.select(F.struct(F.col(f"`{group_col}`")).alias("tree"), F.col(f"`{id_col}`").alias("id"), leaf_digest(fields).alias("digest"))
    groups = _grow(settle(leaves))
    subroots = _roots(groups).select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("id"), "digest")
    return Manifest(groups, _grow(subroots), fields, id_col)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check every row of the manifest against the rows that docs holds now.

    Returns per leaf: id, leaf, subroot, root, path (the siblings' digests, level by level, as left and right), folded
    (the root that the present row gives with the original siblings) and verified. Rows are found again by id, those with
    equal ids in the order of their digests. folded is null for rows that are gone or have no id, and these
    aren't verified.
    """
    again = Window.partitionBy("id")
    now = docs.select(F.col(f"`{manifest.id_col}`").alias("id"), leaf_digest(manifest.fields).alias("now")).where("id is not null")
    now = now.withColumn("copy", F.row_number().over(again.orderBy("now")))
    leaves = manifest.groups[0]
    known = leaves.where("id is not null").withColumn("copy", F.row_number().over(again.orderBy("digest", "tree", "place")))
    known = known.join(now, ["id", "copy"], "left").drop("copy").unionByName(leaves.where("id is null").withColumn("now", F.lit(None).cast("string")))
    root = _roots(manifest.top).first()
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = _paths(manifest.top, manifest.top[0], manifest.top[-1].select("tree").distinct().withColumn("path", nothing))
    above = top.select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), F.lit(root and root["digest"]).alias("root"), "path")
    proven = _paths(manifest.groups, known, above)
    folded = F.aggregate("path", F.col("now"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    # A lone node is its tree's root: it has no run, no siblings and no step in the path.
    checked = proven.select(F.col("id").alias(manifest.id_col), F.col("digest").alias("leaf"), "subroot", "root", "path", folded.alias("folded"))
    return checked.withColumn("verified", F.coalesce(F.col("folded") == F.col("root"), F.lit(False)))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
