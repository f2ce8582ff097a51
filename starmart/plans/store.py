"""Warehouse storage: Parquet tables published together as numbered versions.

Layout below the warehouse root::

    data/<run>/<Table>/        Parquet files written by one run
    _commits/<number>.json     the folders of every table in that version

A run writes its tables into its own ``data/<run>`` folder and only then adds
its version, written to a temporary name and renamed into place.  Readers
resolve table names through the newest version, so they see
either the previous complete set of tables or the new one, never a mix, and a
run stopped part-way leaves nothing visible.  A new run needs no clean-up: it
takes a fresh run folder.  Old run folders are kept; removing them is left to
the storage's retention policy.

A version's number can be taken once.  A run that builds on what it read
publishes only if no other run got there first, and is told so otherwise.

A table is one or more folders.  Sliced tables have one for each slice of their key,
so a run replaces the slices it changes and lets the others stand.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
DATA = "data"
SLICE = "_slice"
DEFAULT_SLICES = 16
# Names of source files and streets fill most of the tables and repeat, which this packs much closer than Parquet's default.
COMPRESSION = "zstd"
_PUBLISHING = threading.Lock()


class VersionTaken(RuntimeError):
    """Another run published since this one read the warehouse; build on the newest version and try again."""


def new_run_id() -> str:
    """Sortable, unique run name: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class _FileSystem:
    """The few Hadoop file-system calls the store needs, through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def list_names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(p)]

    def create_once(self, path: str, text: str) -> bool:
        """Create ``path`` with ``text``; false if it exists already.  Written aside, then renamed.

        On HDFS the rename itself refuses to replace a file.  A local file system
        replaces it, so there the check before it counts, under a lock for the threads of this process.
        """
        final = self._path(path)
        tmp = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        with _PUBLISHING:
            if not self._fs.exists(final) and self._fs.rename(tmp, final):
                return True
        self._fs.delete(tmp, False)
        return False

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def slice_of(key: Column | str, slices: int) -> Column:
    """The slice, from 0, that holds a row with this key."""
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


class Warehouse:
    """A folder of Parquet tables whose current version has the highest number.

    ``slices`` is the number of folders that sliced tables are first written in; tables keep theirs.
    """

    def __init__(self, spark: SparkSession, root: str, slices: int = DEFAULT_SLICES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.slices = slices
        self._fs = _FileSystem(spark, self.root)

    # -- reading -----------------------------------------------------------
    def version(self) -> int:
        """Number of the newest version, 0 before any publish."""
        return max((int(n[:-5]) for n in self._fs.list_names(f"{self.root}/{COMMITS}") if n.endswith(".json")), default=0)

    def manifest(self, version: int | None = None) -> dict[str, dict]:
        """Table name -> its folders and schema in a version, by default the newest; empty before any publish."""
        number = self.version() if version is None else version
        return json.loads(self._fs.read_text(f"{self.root}/{COMMITS}/{number:012d}.json"))["tables"] if number else {}

    def tables(self) -> list[str]:
        return sorted(self.manifest())

    def table(self, name: str, manifest: dict | None = None, slices: Iterable[int] | None = None) -> DataFrame:
        """A published table, or only those of its ``slices``."""
        found = (manifest if manifest is not None else self.manifest()).get(name)
        if found is None:
            raise KeyError(f"no published table {name!r} in {self.root}")
        wanted = None if slices is None else {str(s) for s in slices}
        folders = [path for part, path in found["folders"].items() if wanted is None or part in wanted]
        schema = StructType.fromJson(found["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # -- writing -----------------------------------------------------------
    def begin(self) -> "Run":
        return Run(self, new_run_id())

    def declare(self, declared: dict) -> dict[str, dict]:
        """Publish an empty table with its declared schema for every name not yet published.

        ``declared`` maps table names to ``StructType``s; tables already
        published are left as they are.
        """
        current = self.manifest()
        missing = {name: schema for name, schema in declared.items() if name not in current}
        if not missing:
            return current
        run = self.begin()
        for name, schema in missing.items():
            run.write(name, self.spark.createDataFrame([], schema))
        return run.commit(carry_over=True)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name``, replacing its rows and schema; other tables stay as they are."""
        run = self.begin()
        run.write(name, df)
        return self.table(name, run.commit(carry_over=True))


class Run:
    """One publishing attempt: writes tables privately, then commits them together."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.base_version = warehouse.version()
        self.written: dict[str, dict] = {}

    @cached_property
    def base(self) -> dict[str, dict]:
        """The tables of the version that this run builds on."""
        return self.warehouse.manifest(self.base_version)

    def path(self, name: str) -> str:
        return f"{self.warehouse.root}/{DATA}/{self.run_id}/{name}"

    def table(self, name: str, slices: Iterable[int] | None = None) -> DataFrame:
        """A table as this run would publish it."""
        return self.warehouse.table(name, {**self.base, **self.written}, slices)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back from storage.

        The folder belongs to this run alone, so overwriting only repeats this
        run's own write (for instance after a retried step).
        """
        path = self.path(name)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self.written[name] = {"folders": {"": path}, "schema": df.schema.jsonValue()}
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to table ``name`` in a folder of their own; returns the whole table."""
        entry = self.written.get(name) or self.base.get(name) or {"folders": {}, "schema": df.schema.jsonValue()}
        path = self.path(name)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self.written[name] = {**entry, "folders": {**entry["folders"], self.run_id: path}}
        return self.table(name)

    def write_slices(self, name: str, df: DataFrame, key: str, changed: Iterable[int] | None = None) -> DataFrame:
        """Write ``df`` as a table sliced by ``key``; returns the whole table.

        With ``changed``, ``df`` holds all rows of these slices, and the published files of the others stay as they are.
        Each task writes the rows it has into their slices, so writing moves nothing between tasks.
        Rows lie in order of the key, which puts reports of one time and file side by side.
        """
        entry = self.base[name] if changed is not None else {"slices": self.warehouse.slices, "folders": {}}
        path = self.path(name)
        (df.withColumn(SLICE, slice_of(key, entry["slices"])).sortWithinPartitions(SLICE, key)
         .write.mode("overwrite").option("compression", COMPRESSION).partitionBy(SLICE).parquet(path))
        replaced = {str(s) for s in changed or ()}
        folders = {part: folder for part, folder in entry["folders"].items() if part not in replaced}
        filled = [n.split("=")[1] for n in self.warehouse._fs.list_names(path) if n.startswith(f"{SLICE}=")]
        self.written[name] = {"slices": entry["slices"], "schema": df.schema.jsonValue(),
                              "folders": folders | {part: f"{path}/{SLICE}={part}" for part in filled}}
        return self.table(name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate of this run, not published, and return it read back."""
        path = f"{self.warehouse.root}/{DATA}/{self.run_id}/_staged/{name}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def commit(self, carry_over: bool = False, on_base: bool = False) -> dict[str, dict]:
        """Publish every table written by this run in one version.

        With ``carry_over`` the tables of the newest version that this run did
        not write stay published as they are.  With ``on_base`` the run has built on the
        tables it read: it fails with :class:`VersionTaken`, and publishes nothing, if
        any other run has published since.  Versions are ordered by their
        commits, not by when their runs began.
        """
        while True:
            newest = self.base_version if on_base else self.warehouse.version()
            tables = {**(self.warehouse.manifest(newest) if carry_over else {}), **self.written}
            body = json.dumps({"run": self.run_id, "tables": tables}, sort_keys=True)
            if self.warehouse._fs.create_once(f"{self.warehouse.root}/{COMMITS}/{newest + 1:012d}.json", body):
                return tables
            if on_base:
                raise VersionTaken(f"version {newest + 1} of {self.warehouse.root} is taken")
