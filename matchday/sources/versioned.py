"""A table kept as numbered, immutable versions in one folder.

Version ``n`` lives in ``<folder>/version=<n>`` and counts only once Spark
has committed it (its ``_SUCCESS`` marker exists). A job that rewrites
version ``n`` from version ``n-1`` can be re-run after a failure: it reads
the same input and replaces the same folder, so the result is unchanged.
Readers take the newest committed version.

Listing versions touches only folder metadata on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, version: int) -> str:
        return f"{self.folder}/{VERSION_PREFIX}{version}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        root = self._Path(self.folder)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) \
                    and name[len(VERSION_PREFIX):].isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        """Newest committed version, optionally only those below ``before``."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


class NewestRows:
    """What is known of each key from a table of changes, one version of it per commit.

    Every ``commits_per_base`` commits, the newest row of each key is written to a base, so
    readers need only the base and the changes since. A commit that is repeated reads the
    same earlier ones and replaces its own files.
    """

    def __init__(self, changes: VersionedTable, folder: str, key: str, order: str, columns: tuple[str, ...],
                 commits_per_base: int = 16):
        self.key, self.order, self.columns, self.commits_per_base = key, order, columns, commits_per_base
        self._base = VersionedTable(changes.spark, f"{folder.rstrip('/')}/base")
        self._changes = changes

    def rows(self, before: int) -> DataFrame | None:
        """The newest row of each key in the commits below ``before``, and maybe older ones;
        ``None`` if there are none."""
        start = self._base.latest(before)
        parts = [] if start is None else [self._base.read(start)]
        since = [v for v in self._changes.versions() if (start is None or v > start) and v < before]
        if since:
            parts.append(self._changes.spark.read.parquet(*[self._changes.path(v) for v in since]))
        return reduce(DataFrame.unionByName, [p.select(self.key, self.order, *self.columns) for p in parts]) if parts else None

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row for each key: that of the largest ``order``."""
        return (rows.groupBy(self.key).agg(F.max_by(F.struct(self.order, *self.columns), self.order).alias("_row"))
                .select(self.key, "_row.*"))

    def committed(self, version: int) -> None:
        """To be called once the changes of ``version`` are written."""
        if (version + 1) % self.commits_per_base == 0:
            self._base.write(self.newest(self.rows(version + 1)), version)
