"""Place documents in shards by a lookup table that changes little when shards come or go.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take
turns, each claiming its most preferred slot that is still free, until the table is full; so every
shard holds the same number of slots, give or take one. A document's hash picks its slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position of its shard in the list."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards do not fit a table of {slots} slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is not a prime; a shard's steps would miss slots")
    owner, turns = [-1] * slots, []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        turns.append((int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:], "little") % (slots - 1) + 1))
    wanted = [start for start, _ in turns]
    for claimed in range(slots):
        shard = claimed % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + turns[shard][1]) % slots
        owner[wanted[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id", shard_col: str = "shard", slots: int = SLOTS) -> DataFrame:
    """docs with the name of each row's shard in shard_col, which replaces a column of that name.

    Rows with equal ids share a shard; null ids count as one id. The broadcast table has `slots` rows.
    """
    spark = docs.sparkSession
    table = spark.sql(
        "SELECT posexplode(split(:owners, ',')) AS (slot, shard)", args={"owners": ",".join(map(str, slot_table(shards, slots)))}
    ).select("slot", F.get(F.split(F.lit("\n".join(shards)), "\n"), F.col("shard").cast("int")).alias("name"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != shard_col.lower()]
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(slots)).cast("int")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), slot.alias("slot")).join(F.broadcast(table), "slot", "left").select(*kept, F.col("name").alias(shard_col))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a folder in 256 shards."""
    return assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), [f"shard-{i:05d}" for i in range(256)])
