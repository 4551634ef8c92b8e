"""Tables kept as numbered, committed versions: the state behind the streaming jobs.

Structured Streaming hands each micro-batch to ``foreachBatch`` with a batch id,
and after a failure it replays the last uncommitted batch with the same id and
the same input.  A ``VersionedTable`` makes the write of such a batch
idempotent without a transactional table format:

* batch ``n`` reads the newest committed version *below* ``n``, merges its rows
  in and writes version ``n`` into a fresh folder ``v=<n>-<attempt>``;
* a version counts only once its ``_COMMITTED`` marker exists, written after
  Spark has committed every data file;
* a replay of batch ``n`` reads the same base version, so it rebuilds the same
  version ``n`` and nothing is merged twice.  Two committed attempts of one
  version hold the same rows; readers take either.

Only folder names are listed on the Spark driver; rows never pass through it.
Older versions written by the same object in the same run are removed once two
newer version numbers are committed; nothing else is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
_NAME = re.compile(r"^v=(\d+)-([0-9a-f]+)$")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


class VersionedTable:
    """A Parquet table at ``root`` that changes by writing whole new versions."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[tuple[int, str]] = []

    def committed(self) -> dict[int, str]:
        """Committed versions: version number to folder."""
        out: dict[int, str] = {}
        for name in list_children(self.spark, self.root):
            m = _NAME.match(name)
            if m and exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                n = int(m.group(1))
                folder = f"{self.root}/{name}"
                out[n] = max(out.get(n, folder), folder)
        return out

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """The newest committed version below ``before`` (or overall), as (number, folder)."""
        versions = {n: f for n, f in self.committed().items() if before is None or n < before}
        if not versions:
            return None
        n = max(versions)
        return n, versions[n]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of the newest committed version below ``before``; None if there is none."""
        found = self.latest(before)
        return None if found is None else self.spark.read.parquet(found[1])

    def folders_upto(self, last: int) -> list[str]:
        """The folders of committed versions ``0..last``, for tables whose versions are increments."""
        return [f for n, f in sorted(self.committed().items()) if n <= last]

    def new_folder(self, version: int) -> str:
        """An unused folder name for an attempt at ``version``."""
        return f"{self.root}/v={version:012d}-{uuid.uuid4().hex}"

    def commit(self, folder: str) -> None:
        """Make a written version visible to readers."""
        touch(self.spark, f"{folder}/{MARKER}")

    def write(self, version: int, rows: DataFrame) -> str:
        """Write ``rows`` as version ``version`` and commit it; return its folder."""
        folder = self.new_folder(version)
        rows.write.parquet(folder)
        self.commit(folder)
        self._written.append((version, folder))
        self._drop_own_old_versions()
        return folder

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and read them back."""
        latest = self.latest()
        return self.spark.read.parquet(self.write(latest[0] + 1 if latest else 0, rows))

    def _drop_own_old_versions(self) -> None:
        """Remove this object's folders of all but its ``keep`` newest version numbers.

        Counting version numbers, not writes, keeps the base of a replayed
        batch: every attempt of version ``n`` reads the version below ``n``.
        """
        if self.keep is None:
            return
        numbers = sorted({n for n, _ in self._written})
        if len(numbers) <= self.keep:
            return
        oldest_kept = numbers[-self.keep]
        for n, folder in self._written:
            if n < oldest_kept:
                fs, p = _hadoop_path(self.spark, folder)
                fs.delete(p, True)
        self._written = [(n, f) for n, f in self._written if n >= oldest_kept]
