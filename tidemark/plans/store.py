"""Versioned Parquet tables in a shared folder, published by writing a new version.

Spark's file tables cannot be merged into or overwritten while being read, so a
table is a folder of numbered versions ``<root>/<name>/v000000000001-<token>``.
The live table is the newest version that Spark committed (its ``_SUCCESS``
marker is written last), so a failed write is never visible and older versions
remain for rollback.  Nothing here overwrites or deletes a folder.  A candidate written under ``_candidates`` becomes live by a rename,
which is a metadata operation on HDFS-like stores.  This assumes one writer per
table; it is a publish convention, not a transaction log.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ..operators.upsert import latest_per_key
from ..session import run_id, shared_root

VERSION_DIGITS = 12


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input: the same input resumes, another one is separate."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tidemark/{job}/{tag}"


class TableStore:
    """Numbered table versions under ``root``.

    Every write goes to a new folder ``v<number>-<token>``; nothing is ever
    overwritten or deleted.  If a replayed write commits a second folder with
    the same number, the one with the smallest token is used (both hold the same
    rows).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _new_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:0{VERSION_DIGITS}d}-{run_id()}"

    def committed(self, name: str) -> dict[int, str]:
        """Committed versions of a table: number -> folder."""
        folder = self._Path(self.table_dir(name))
        if not self._fs.exists(folder):
            return {}
        found: dict[int, str] = {}
        for status in sorted(self._fs.listStatus(folder), key=lambda st: st.getPath().getName()):
            base = status.getPath().getName()
            number = base[1:].split("-", 1)[0]
            if status.isDirectory() and base.startswith("v") and number.isdigit():
                path = status.getPath().toString()
                if int(number) not in found and self._exists(f"{path}/_SUCCESS"):
                    found[int(number)] = path
        return found

    def versions(self, name: str) -> list[int]:
        return sorted(self.committed(name))

    def latest_version(self, name: str, below: int | None = None) -> int | None:
        vs = [v for v in self.versions(name) if below is None or v < below]
        return vs[-1] if vs else None

    def path_of(self, name: str, version: int) -> str:
        return self.committed(name)[version]

    def read(self, name: str, below: int | None = None) -> DataFrame | None:
        """The live table (or the newest version under ``below``); None if there is none."""
        v = self.latest_version(name, below)
        return None if v is None else self.spark.read.parquet(self.path_of(name, v))

    def write_version(self, name: str, df: DataFrame, version: int | None = None,
                      partition_by: str | None = None) -> str:
        """Write ``df`` as a version (the next one by default) and return its folder."""
        if version is None:
            latest = self.latest_version(name)
            version = 1 if latest is None else latest + 1
        path = self._new_dir(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def write_candidate(self, name: str, df: DataFrame) -> str:
        """Write a per-run candidate that is not visible as the table."""
        path = f"{self.root}/_candidates/{name}/{run_id()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish_candidate(self, name: str, candidate: str) -> str:
        """Make a written candidate the live version (a rename, no data copy)."""
        latest = self.latest_version(name)
        target = self._new_dir(name, 1 if latest is None else latest + 1)
        self._fs.mkdirs(self._Path(self.table_dir(name)))
        if not self._fs.rename(self._Path(candidate), self._Path(target)):
            raise RuntimeError(f"could not publish {candidate} as {name}")
        return target

    def ensure_exists(self, name: str, like: DataFrame) -> None:
        """Create an empty table with ``like``'s schema if the table has no version."""
        if self.latest_version(name) is None:
            self.write_version(name, like.limit(0), 1)


@dataclass(frozen=True)
class ChangeTable:
    """A keyed table kept as appended changes in plain Parquet files.

    Its live rows are the newest per key by ``order``, so a change that arrives late or twice alters
    nothing, and a write costs only the changes.  ``copy_live_rows`` is the maintenance job that
    starts a new table without the replaced rows.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def create(self) -> ChangeTable:
        """Create the empty table if its folder doesn't exist."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path)
        return self

    def append(self, rows: DataFrame) -> None:
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.mode("append").parquet(self.path)

    def changes(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def live(self, *columns: str) -> DataFrame:
        """The newest row per key (a partial aggregate before the shuffle).

        Naming ``columns`` besides the keys and the order leaves the others out of the scan and the shuffle.
        """
        rows = self.changes()
        if columns:
            rows = rows.select(*dict.fromkeys((*self.keys, *self.order, *columns)))
        return latest_per_key(rows, self.keys, self.order)

    def copy_live_rows(self, path: str) -> ChangeTable:
        """Write the live rows as a new table at ``path``."""
        copied = replace(self, path=path).create()
        copied.append(self.live())
        return copied
