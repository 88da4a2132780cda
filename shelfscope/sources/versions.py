"""Tables that are published together, one complete version after another.

A run writes its tables to a folder of its own. Only when all of them are complete does a
small pointer file appear, and with it the new version. Readers follow the newest pointer,
so a run that stops halfway leaves the version before it readable, and nobody ever
sees tables of two runs together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_DIGITS = 12


class _Files:
    """The few file operations that publishing needs, on any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [x.getPath().getName() for x in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def create(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


@dataclass
class Run:
    """The folder of one run while its tables are being written."""

    spark: SparkSession
    folder: str
    work: str
    _parts: list[str] = field(default_factory=list)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table of the new version, and return it as written for the tables that build on it."""
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def keep_for_now(self, table: DataFrame) -> DataFrame:
        """Store an intermediate table that goes away when the run ends."""
        self._parts.append(f"{self.work}/{len(self._parts)}")
        table.write.parquet(self._parts[-1])
        return self.spark.read.schema(table.schema).parquet(self._parts[-1])


@dataclass(frozen=True)
class Version:
    """One complete version; all its tables come from the same run."""

    spark: SparkSession
    number: int
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class VersionedTables:
    """Versions of a set of tables under one folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._files = _Files(spark, self.root)

    def _published(self) -> dict[int, str]:
        """Folder name of each complete version. A pointer's name holds all it says."""
        pointers = (name.split("@") for name in self._files.names(f"{self.root}/versions") if "@" in name)
        return {int(number): run for number, run in pointers}

    def latest(self) -> Version | None:
        """The newest complete version, to read one or more tables from; None before the first."""
        published = self._published()
        return Version(self.spark, max(published), f"{self.root}/runs/{published[max(published)]}") if published else None

    def publish(self, build: Callable[[Run], None], number: int | None = None) -> bool:
        """Publish what ``build`` writes as version ``number``, by default the next one.

        A version that is complete already stays as it is, and ``build`` is not called. If
        ``build`` fails, what it wrote is removed and the error goes on. Returns whether a
        version was added. One run at a time may publish to a folder.
        """
        published = self._published()
        number = max(published, default=0) + 1 if number is None else number
        if number in published:
            return False
        name = uuid.uuid4().hex
        folder, work = f"{self.root}/runs/{name}", f"{self.root}/work/{name}"
        try:
            build(Run(self.spark, folder, work))
            self._files.make_folder(f"{self.root}/versions")
            # The pointer is made elsewhere and moved, so that it is there in full or not at all.
            self._files.create(f"{self.root}/runs/{name}.pointer")
            if not self._files.rename(f"{self.root}/runs/{name}.pointer", f"{self.root}/versions/{number:0{_DIGITS}}@{name}"):
                raise OSError(f"version {number} could not be made visible in {self.root}")
        except BaseException:
            self._files.delete(folder)
            self._files.delete(f"{folder}.pointer")
            raise
        finally:
            self._files.delete(work)
        return True
