"""A write-once table store with a commit log, for histories and stored tables.

Every write goes to a new directory named after the table, the run it belongs
to and a random attempt id, and is never overwritten or deleted. A table
version becomes visible only when a row naming its directory is appended to
the store's commit log (a small Parquet table). A job that stops between the
write and the log append leaves an unreferenced directory and nothing else,
so a restart simply writes again. This assumes one writer per store.

The store lives under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage), unless a path is given.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

LOG_SCHEMA = StructType([
    StructField("kind", StringType(), False),
    StructField("name", StringType(), False),
    StructField("run_ts", TimestampNTZType(), True),
    StructField("path", StringType(), False),
    StructField("number", LongType(), False),
    StructField("digest", StringType(), True),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return root.rstrip("/")


@dataclass(frozen=True)
class Entry:
    kind: str
    name: str
    run_ts: dt.datetime | None
    path: str
    number: int
    digest: str | None


def _run_label(run_ts: dt.datetime | None) -> str:
    return "none" if run_ts is None else run_ts.strftime("%Y%m%dT%H%M%S%f")


class TableStore:
    """Write-once table versions under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Entry] | None = None

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str, name: str = "clinrisk") -> "TableStore":
        """The store of one raw source location, under the shared checkpoint folder.

        Each source location gets its own store, so two sources never mix runs.
        """
        tag = hashlib.md5(source_root.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{checkpoint_root(spark)}/{name}/{tag}")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def new_path(self, kind: str, name: str, run_ts: dt.datetime | None = None) -> str:
        return f"{self.root}/{kind}/{name}/part={_run_label(run_ts)}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, kind: str, name: str, run_ts: dt.datetime | None = None,
              partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a fresh directory; it stays invisible until committed.

        Hashed keys and ids fill most of what is stored, and of the codecs at hand zstd makes them smallest.
        """
        path = self.new_path(kind, name, run_ts)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, entries: Sequence[tuple]) -> None:
        """Make written directories visible, all together: ``(kind, name, run_ts, path[, digest])`` each.

        An entry replaces the earlier one of the same kind, name and run. Commits are numbered, so
        their order does not depend on a clock.
        """
        number = max((e.number for e in self.log()), default=0) + 1
        rows = [Entry(*e[:4], number, e[4] if len(e) > 4 else None) for e in entries]
        self.spark.createDataFrame([astuple(r) for r in rows], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._log = [*self.log(), *rows]

    def log(self) -> list[Entry]:
        """Every entry ever committed. One row per committed write: small by construction."""
        if self._log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            self._log = [Entry(*r) for r in rows]
        return self._log

    def entries(self, kind: str | None = None, name: str | None = None) -> list[Entry]:
        """The entries in force, oldest run first."""
        held = {(e.kind, e.name, e.run_ts): e for e in sorted(self.log(), key=lambda e: e.number)
                if (kind is None or e.kind == kind) and (name is None or e.name == name)}
        return sorted(held.values(), key=lambda e: (e.run_ts or dt.datetime.min, e.number))

    def retired(self) -> list[str]:
        """Folders that no entry in force names: replaced tables, and rows erased since.

        The store never deletes, so this is the list to hand to whoever cleans the storage.
        """
        held = {e.path for e in self.entries()}
        return sorted({e.path for e in self.log()} - held)

    def branch(self, root: str) -> "TableStore":
        """A new store that starts with everything this one holds. Nothing is copied, and neither sees the other's commits."""
        out = TableStore(self.spark, root)
        out.commit([(e.kind, e.name, e.run_ts, e.path, e.digest) for e in self.entries()])
        return out

    def latest(self, kind: str, name: str) -> Entry | None:
        """The entry in force of the last run."""
        found = self.entries(kind, name)
        return found[-1] if found else None

    def read(self, kind: str, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The latest committed version of a table, or None."""
        entry = self.latest(kind, name)
        if entry is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(entry.path)
