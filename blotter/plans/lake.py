"""Where the jobs land snapshots and publish tables, and how they replace them.

Every build writes a new version folder, ``<root>/<name>/v<stamp>``, and registers it
as an external table of its own. A table's public name is a view of its newest version, replaced in one
catalog call once the version is complete. So readers see the old or the new
rows and never miss the table, a failed build or registration leaves the previous
version readable, and a rebuild never leaves a partition of an earlier build
behind. No files are deleted: old versions are left to the storage's own retention policy. The root comes from the session
setting ``spark.blotter.lake`` or, when unset, a folder under the session's
warehouse directory, which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import ddl

LAKE_SETTING = "spark.blotter.lake"
SOURCE_PROPERTY = "blotter.source"


class Lake:
    """Versioned Parquet folders plus the catalog tables that point at them."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "blotter", job: str = "monthly_counts"):
        self.spark = spark
        if root is None:
            root = spark.conf.get(LAKE_SETTING, None)
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/blotter_lake"
        self.root = root.rstrip("/")
        self.database = database
        self.state = f"{self.root}/_state/{job}"  # commits of one job; jobs do not share them
        self.written: dict[str, str] = {}  # the last version of each name that this object wrote
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    # -- paths -----------------------------------------------------------------
    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str, kind: str = "v") -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}"
        return f"{self.folder(name)}/{kind}{stamp}-{uuid.uuid4().hex[:8]}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def list_dirs(self, path: str) -> list[str]:
        """Sub-folder names of a folder, empty when it does not exist."""
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    def latest_version(self, name: str, kind: str = "v") -> str | None:
        """The newest complete version folder of a name (one with a _SUCCESS marker)."""
        for child in reversed(self.list_dirs(self.folder(name))):
            if child.startswith(kind) and self.exists(f"{self.folder(name)}/{child}/_SUCCESS"):
                return f"{self.folder(name)}/{child}"
        return None

    # -- writing ---------------------------------------------------------------
    def write_version(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        kind: str = "v",
    ) -> str:
        """Write df as a new version folder and return its path; earlier versions stay."""
        path = self.new_version_path(name, kind)
        writer = df.write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[name] = path
        return path

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def register(self, name: str, path: str, df_schema, partition_by: Sequence[str] = (), source: str | None = None) -> str:
        """Make a folder readable as the table `name`, without copying data.

        Partitions of a partitioned folder are discovered from its directories.
        source is the fingerprint of the data that the table was computed from, if others may rely on it.
        """
        version = f"{name}__{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}".lower()
        self.create_version(version, path, df_schema, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.table(version))
        return self.point(name, version, source)

    def create_version(self, version: str, path: str, df_schema, partition_by: Sequence[str] = (), clustering: str = "") -> None:
        """Name a folder as an external table, unless it already has that name."""
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(version)} ({ddl(df_schema)}) USING parquet {parts} {clustering} LOCATION '{path}'")

    def point(self, name: str, version: str, source: str | None = None, keep: int = 3) -> str:
        """Let the table `name` show a version; the `keep` newest versions that share its prefix stay registered."""
        table = self.table(name)
        catalog = self.spark.catalog
        if catalog.tableExists(table) and catalog.getTable(table).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {table}")  # an external table of this name can't become a view
        made_from = f"TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source}')" if source else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {table} {made_from} AS SELECT * FROM {self.table(version)}")
        prefix = version.rsplit("__", 1)[0] + "__"
        known = sorted(r.tableName for r in self.spark.sql(f"SHOW TABLES IN {self.database} LIKE '{prefix}*'").collect())
        for old in known[:-keep]:
            if old.startswith(prefix) and old != version and "__" not in old.removeprefix(prefix):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table(old)}")
        return table

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        source: str | None = None,
    ) -> str:
        """Write a new version of a table and repoint the table at it once written."""
        path = self.write_version(df, name, partition_by, compression)
        return self.register(name, path, df.schema, partition_by, source)

    def fingerprint(self, path: str) -> str:
        """Tells apart the contents of a file or folder by the path, size and time of change of each of its files."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        facts = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        return hashlib.sha256(repr((path, *facts)).encode()).hexdigest()

    def published_from(self, name: str, source: str) -> DataFrame | None:
        """The table, if it is there and was computed from the data with this fingerprint."""
        table = self.table(name)
        if not self.spark.catalog.tableExists(table):
            return None
        known = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        return self.spark.table(table) if known.get(SOURCE_PROPERTY) == source else None

    # -- lineage ---------------------------------------------------------------
    def checkpoint_dir(self) -> str:
        """The cluster's shared checkpoint folder; set under the lake only when unset."""
        sc = self.spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = self.spark.conf.get("spark.checkpoint.dir", None) or f"{self.root}/_checkpoints"
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
