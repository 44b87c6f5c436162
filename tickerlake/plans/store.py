"""Warehouse tables as date-partitioned Parquet folders under one base path.

* ``overwrite_partitions`` replaces only the partitions present in the input
  (dynamic partition overwrite), so reruns are idempotent and other days
  survive; empty input writes nothing.
* ``stage_write`` puts unaudited rows in a staging folder readers of the
  table never look at; ``publish_staged`` copies them in partition by
  partition and then removes the staging folder if this store made it.
* ``replace`` is a full refresh, ``replace_together`` one of several tables
  that switches all of them at once, ``append_new`` an append that skips keys
  already present so a rerun adds nothing, and ``merge_columns`` fills single
  columns of stored rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.session import new_run_folder


VERSION = "version-"
#: Folder of the files that name each refreshed table's current version. The
#: newest file counts, and it names all tables.
POINTERS = "_current"


class StateError(RuntimeError):
    """Raised when stored state needed to continue a mart is missing."""


class Store:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Store":
        """A new, empty store below the session's checkpoint folder."""
        return cls(spark, new_run_folder(spark, prefix))

    # ------------------------------------------------------------ filesystem

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _remove(self, path: str) -> None:
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def staging_path(self, name: str, branch: str) -> str:
        return f"{self.base}/_staging/{name}/{branch}"

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def partitions(self, name: str, column: str = "date") -> list[dt.date]:
        """Dates of the partitions present (metadata only, no data read)."""
        if not self.exists(name):
            return []
        fs, p = self._fs_path(self.path(name))
        prefix = f"{column}="
        found = []
        for status in fs.listStatus(p):
            part = status.getPath().getName()
            if status.isDirectory() and part.startswith(prefix):
                found.append(dt.date.fromisoformat(part[len(prefix):]))
        return sorted(found)

    # ----------------------------------------------------------------- reads

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The whole table (empty, with ``schema``, if it does not exist)."""
        current = self._current().get(name)
        if current is None and (not self.exists(name) or self._versions(name)):
            return self.spark.createDataFrame([], schema)
        return self._scan(f"{self.path(name)}/{current}" if current else self.path(name), schema)

    def _scan(self, path: str, schema: T.StructType) -> DataFrame:
        """A folder whose partitions are listed by one task for each core, not by
        one for each date."""
        conf, listing = self.spark.conf, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        tasks = conf.get(listing)
        conf.set(listing, str(self.spark.sparkContext.defaultParallelism))
        try:
            return self.spark.read.schema(schema).parquet(path)
        finally:
            conf.set(listing, tasks)

    def _pointers(self) -> list[str]:
        folder = self.path(POINTERS)
        if not self._exists(folder):
            return []
        fs, p = self._fs_path(folder)
        return sorted(n for s in fs.listStatus(p) if (n := s.getPath().getName()).endswith(".json") and n[0] != ".")

    def _current(self) -> dict[str, str]:
        """The folder of the current version of every refreshed table."""
        files = self._pointers()
        if not files:
            return {}
        fs, p = self._fs_path(f"{self.path(POINTERS)}/{files[-1]}")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _point_to(self, versions: dict[str, str]) -> None:
        files = self._pointers()
        number = int(files[-1].removesuffix(".json")) + 1 if files else 1
        fs, hidden = self._fs_path(f"{self.path(POINTERS)}/.{number:09d}.json")
        stream = fs.create(hidden, True)
        stream.write(json.dumps(versions).encode())
        stream.close()
        # Readers see the file once it has its name, which happens in one step.
        if not fs.rename(hidden, self._fs_path(f"{self.path(POINTERS)}/{number:09d}.json")[1]):
            raise StateError("the new table versions could not be made current; the old ones stay")

    def _versions(self, name: str) -> list[str]:
        """Folders of the full refreshes of a table, oldest first."""
        if not self.exists(name):
            return []
        fs, p = self._fs_path(self.path(name))
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        return [f"{self.path(name)}/{n}" for n in names if n.startswith(VERSION)]

    def read_partition(self, name: str, day: dt.date, schema: T.StructType, column: str = "date") -> DataFrame:
        """One date partition, read from its own folder (so a job may read
        one partition of a table while overwriting another)."""
        data_schema = T.StructType([f for f in schema.fields if f.name != column])
        folder = f"{self.path(name)}/{column}={day.isoformat()}"
        if not self._exists(folder):
            rows = self.spark.createDataFrame([], data_schema)
        else:
            rows = self.spark.read.schema(data_schema).parquet(folder)
        return rows.withColumn(column, F.lit(day).cast("date")).select(*schema.fieldNames())

    # ---------------------------------------------------------------- writes

    def ensure_table(self, name: str, schema: T.StructType, partition_by: str | None = "date") -> None:
        """Create an empty table if it is absent (no placeholder rows)."""
        if self.exists(name):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str = "date") -> None:
        """Replace the partitions present in ``df``; others are untouched.

        A rebalance on the partition column gives each date about one file
        and lets adaptive execution split a date that holds very many rows
        over several tasks instead of one.
        """
        (
            df.hint("rebalance", partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(self.path(name))
        )

    def replace(self, df: DataFrame, name: str) -> None:
        """Full refresh of an unpartitioned table."""
        self.replace_together({name: df})

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Full refresh of unpartitioned tables that belong together.

        Each is written to a new folder of its own. One pointer file then makes
        all of them current, so a failure at any point leaves every old table
        readable. Old folders stay for readers that still use them."""
        written = {}
        for name, df in tables.items():
            versions = self._versions(name)
            number = int(versions[-1].rpartition(VERSION)[2]) + 1 if versions else 1
            written[name] = f"{VERSION}{number:09d}"
            df.write.parquet(f"{self.path(name)}/{written[name]}")
        self._point_to(self._current() | written)

    def merge_columns(self, df: DataFrame, name: str, keys: Sequence[str], schema: T.StructType, partition_by: str = "date") -> None:
        """Merge rows into a partitioned table by ``keys``: a value of ``df``
        replaces the stored one, a NULL leaves it, and new keys are added. Only
        the partitions of ``df`` are read and written."""
        new = df.select(*schema.fieldNames()).checkpoint()
        if self.exists(name):
            touched = F.broadcast(new.select(partition_by).distinct())
            old = self.read(name, schema).join(touched, partition_by, "left_semi")
            both = new.alias("new").join(old.alias("old"), list(keys), "full")
            columns = [F.col(c) if c in keys else F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in schema.fieldNames()]
            new = both.select(*columns).checkpoint()
        self.overwrite_partitions(new, name, partition_by)

    def append_new(self, df: DataFrame, name: str, keys: Sequence[str], schema: T.StructType) -> None:
        """Append rows whose ``keys`` are not yet in the table (rerun-safe)."""
        existing = self.read(name, schema).select(*keys)
        fresh = df.join(existing, list(keys), "left_anti")
        if not self.exists(name):
            fresh.write.mode("overwrite").parquet(self.path(name))
            return
        staged = fresh.checkpoint()
        staged.write.mode("append").parquet(self.path(name))

    def stage_write(self, df: DataFrame, name: str, branch: str, partition_by: str = "date") -> None:
        """Write rows where readers of ``name`` cannot see them."""
        path = self.staging_path(name, branch)
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
        self._made.add(path)

    def read_staged(self, name: str, branch: str, schema: T.StructType) -> DataFrame:
        path = self.staging_path(name, branch)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self._scan(path, schema)

    def publish_staged(self, name: str, branch: str, schema: T.StructType, only: DataFrame | None = None) -> None:
        """Copy staged partitions into the table (all, or the dates in
        ``only``); the staging folder is removed only when everything was
        published and this store created it."""
        staged = self.read_staged(name, branch, schema)
        if only is not None:
            staged = staged.join(F.broadcast(only.select("date").distinct()), "date", "left_semi")
        self.overwrite_partitions(staged.select(*schema.fieldNames()), name)
        path = self.staging_path(name, branch)
        if only is None and path in self._made:
            self._remove(path)
            self._made.discard(path)
