"""A folder of published tables that readers see change all at once.

Every publish writes its tables into a new version folder and only then adds a
commit record naming, for each table it wrote, the folder that holds its
contents. Readers take each table from the newest commit that names it, so they see
either the previous set of tables or the new one, never a mix, and publishers of
different tables never undo each other's. A publish that
stopped part-way left no commit record and is ignored. Earlier versions are
left in place (retention is the owner's choice), so nothing is deleted.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import shared_dir

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
])


# Layout version of stored state; a new layout starts from fresh folders.
STORE_FORMAT = "v4"


def default_store_root(spark: SparkSession, name: str, input_dir: str) -> str:
    """A store under the session's shared folder for jobs not given a location,
    one per input folder, so results and progress of different inputs never mix."""
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tillroll/{name}/{STORE_FORMAT}/{digest}"


def state_for_files(spark: SparkSession, root: str, files: list[tuple[str, int, int]]) -> str:
    """The folder under ``root`` whose state was built from ``files`` or fewer.

    ``files`` lists path, size and modification time. When a file that a state has
    consumed has changed or gone, that state is passed over and the next folder is
    used, or started; files that were only added continue the state they add to.
    """
    generation = 0
    while True:
        own = f"{root}/g{generation}"
        store = TableStore(spark, f"{own}/inputs")
        known = {tuple(r) for r in store.read("files").collect()} if store.current() else set()
        if known <= set(files):
            if known != set(files):
                store.publish({"files": spark.createDataFrame(sorted(files), "path string, size long, modified long")})
            return own
        generation += 1


class TableStore:
    """Versioned, all-or-nothing publishing of named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: set[str] = set()  # commits already read; they never change
        self._newest: dict[str, tuple[int, str, str]] = {}

    def _path(self, name: str):
        """``name`` under this store, as the file system takes it, and that file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _unread(self) -> list[str]:
        """Commits not read so far."""
        folder, fs = self._path("commits")
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return [f"{self.root}/commits/{n}" for n in names if n not in self._seen]

    def current(self) -> dict[str, str]:
        """Table name -> folder of its current contents (empty before the first publish)."""
        unread = self._unread()
        if unread:
            for version, committed_at, name, path in self.spark.read.schema(_COMMIT_SCHEMA).json(unread).collect():
                self._seen.add(version)
                self._newest[name] = max(self._newest.get(name, (0, "", "")), (committed_at, version, path))
        return {name: path for name, (_, _, path) in self._newest.items()}

    def new_folder(self, name: str) -> str:
        """A fresh folder under this store for a table written outside
        :meth:`publish`; it stays invisible until a commit names it."""
        return f"{self.root}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}/{name}"

    def read(self, name: str) -> DataFrame:
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(paths[name])

    def publish(self, tables: dict[str, DataFrame], fmt: str = "parquet",
                options: dict | None = None, written: dict[str, str] | None = None) -> dict[str, str]:
        """Write ``tables`` as a new version and commit it, together with
        ``written`` (name -> folder already holding a finished table, such as a
        stage written to the shared folder). Tables not named keep their current
        contents. Returns the published names and their folders."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        paths = dict(written or {})
        for name, df in tables.items():
            path = f"{self.root}/versions/{version}/{name}"
            writer = df.write.mode("errorifexists").format(fmt)
            for key, value in (options or {}).items():
                writer = writer.option(key, value)
            writer.save(path)
            paths[name] = path
        self._commit(version, paths)
        return paths

    def _commit(self, version: str, paths: dict[str, str]) -> None:
        """Add the commit record: one small file, which appears whole."""
        committed_at = time.time_ns()
        rows = [dict(zip(_COMMIT_SCHEMA.names, (version, committed_at, n, p))) for n, p in sorted(paths.items())]
        written, fs = self._path(f"versions/{version}/commit.json")
        out = fs.create(written, False)
        out.write(bytearray("\n".join(map(json.dumps, rows)).encode()))
        out.close()
        fs.mkdirs(self._path("commits")[0])
        if not fs.rename(written, self._path(f"commits/{version}")[0]):
            raise OSError(f"could not add commit {version} under {self.root}")
        self._seen.add(version)
        for name, path in paths.items():
            self._newest[name] = max(self._newest.get(name, (0, "", "")), (committed_at, version, path))
