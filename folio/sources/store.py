"""Versions of the library's tables.

A store is a folder in which jobs keep what they change. Each change is one
version: a small file that lists, for every changed table, the Parquet folders
that hold it. A job reads the latest version, and tables that no job has changed
come from the snapshot the store is based on. Rows are added by writing them
alone; a rewritten table takes up all rows added before. Folders are never
changed once a version lists them, so earlier versions stay readable and plans
made from them stay valid.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from folio.sources.schemas import ALL_TABLES, SCHEMAS
from folio.sources.tables import aligned, table_path


class ConflictError(RuntimeError):
    """Another job has changed the store since this one read it."""


class Store:
    """The tables in `path`, based on the snapshot in `root`, as of one version:
    the latest, or an earlier one."""

    def __init__(self, spark: SparkSession, root: str | None, path: str, version: int | None = None):
        self.spark, self.root, self.path = spark, root, path.rstrip("/")
        self.version = self._latest() if version is None else version
        self._parts: dict[str, list[str]] = {}
        if self.version:
            written = spark.read.text(self._version_file(self.version), wholetext=True).first()[0]
            self._parts = json.loads(written)

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _latest(self) -> int:
        files, folder = self._hadoop(f"{self.path}/versions")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)

    def _folders(self, name: str) -> list[str]:
        based = [table_path(self.root, name)] if self.root and name in ALL_TABLES else []
        return self._parts.get(name, based)

    def read(self, name: str) -> DataFrame:
        """A table as of this version, in one scan of all its folders."""
        folders = self._folders(name)
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*folders)

    def load(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def commit(self, rewritten: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None) -> Store:
        """Write tables anew and add rows to others, all as one version, and
        return the store as of it.

        Rows match a table by column name; columns they lack are NULL. Readers see
        either none or all of a version. If another job has committed one since
        this store was read, its changes would be lost, so this is a ConflictError
        and the job has to run again.
        """
        parts = dict(self._parts)
        for tables, whole in ((rewritten or {}, True), (added or {}, False)):
            for name, rows in tables.items():
                folder = f"{self.path}/{name}-{uuid.uuid4().hex}"
                aligned(rows, name).write.parquet(folder)
                parts[name] = [folder] if whole else [*parts.get(name, self._folders(name)), folder]
        files, target = self._hadoop(self._version_file(self.version + 1))
        if files.exists(target):
            raise ConflictError(f"{self.path} has changed since version {self.version}")
        out = files.create(target, False)   # fails if another job is faster
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        return Store(self.spark, self.root, self.path)
