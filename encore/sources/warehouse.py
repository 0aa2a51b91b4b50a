"""Warehouse tables that many jobs load, refresh and compact at once.

A table is a set of Parquet folders. Which ones count is written in a small file
per version of the warehouse; a load writes its folders first and then the next
version, which takes effect as a whole. So readers never see half a load, a failed
one leaves everything as it was, and what came since a version is known in the
order in which it became visible.

Files of a version are made by a rename that fails if the name is taken. The file
system must support that (HDFS and most cloud file systems do).
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import WAREHOUSE_TABLES, TableSpec

#: One version at a time within this process; other processes are told by the rename.
_COMMITTING = threading.Lock()


@dataclass
class State:
    """One version: each table's folders with the version that added them, and how far each job is."""

    version: int = -1
    cells: int = 4
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    loaded: dict[str, int] = field(default_factory=dict)
    seen: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """The tables under ``root``; those that do not exist yet are created empty.

    ``cells`` sets into how many groups of users and of sessions the clustered
    tables are split. It is fixed when the warehouse is created.
    """

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[TableSpec] = WAREHOUSE_TABLES,
                 cells: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {spec.name: spec for spec in specs}
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        missing = [name for name in self.specs if name not in self.state().folders]
        if missing:
            def create(state: State) -> None:
                state.cells = cells if state.version < 0 else state.cells
                for name in missing:
                    state.folders.setdefault(name, {})
            self._commit(create)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def state(self) -> State:
        """The latest version."""
        log = self._path("_versions")
        files = log.getFileSystem(self._conf)
        if not files.exists(log):
            return State()
        names = [f.getPath().getName() for f in files.listStatus(log)]
        latest = max((name for name in names if name.endswith(".json")), default=None)
        if latest is None:
            return State()
        stream = files.open(self._path(f"_versions/{latest}"))
        try:
            return State(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def _commit(self, change: Callable[[State], None]) -> None:
        """Write the next version, with ``change`` applied to the latest one."""
        with _COMMITTING:
            while True:
                state = self.state()
                change(state)
                state.version += 1
                draft = self._path(f"_versions/{uuid.uuid4().hex}.draft")
                stream = draft.getFileSystem(self._conf).create(draft)
                stream.write(bytearray(json.dumps(asdict(state)), "utf-8"))
                stream.close()
                context = self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf)
                no_options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
                try:
                    context.rename(draft, self._path(f"_versions/{state.version:012d}.json"), no_options)
                    return
                except Exception as error:
                    if "FileAlreadyExistsException" not in str(error):
                        raise
                    draft.getFileSystem(self._conf).delete(draft, False)

    def cell(self, name: str, state: State) -> F.Column:
        """The cell of a row of a clustered table."""
        return F.coalesce(F.expr(self.specs[name].cluster.format(cells=state.cells)).cast("string"), F.lit("none"))

    def read(self, name: str, state: State | None = None, since: int = -1, near: DataFrame | None = None,
             with_version: bool = False) -> DataFrame:
        """Rows of a table, as loaded.

        ``since`` leaves out what was there at that version. ``near`` (rows with the
        columns that the table is clustered by) limits the scan to the cells they
        belong to; there are no more of those than the table has folders.
        """
        state, spec = state or self.state(), self.specs[name]
        folders = {folder: version for folder, version in state.folders[name].items() if version > since}
        clustered = [T.StructField("cell", T.StringType())] if spec.cluster else []
        stored = T.StructType([*spec.schema.fields, T.StructField("load", T.StringType()), *clustered])
        if not folders:
            empty = self.spark.range(1).where(F.lit(False))
            rows = empty.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stored])
        else:
            paths = [f"{self.root}/{name}/load={folder}" for folder in folders]
            rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/{name}").parquet(*paths)
            if near is not None:
                cells = near.select(self.cell(name, state).alias("cell")).distinct().collect()
                rows = rows.filter(F.col("cell").isin([row.cell for row in cells]))
        if with_version and folders:
            pairs = [F.struct(F.lit(f).alias("load"), F.lit(v).cast("long").alias("version")) for f, v in folders.items()]
            versions = self.spark.range(1).select(F.inline(F.array(*pairs)))
            rows = rows.join(F.broadcast(versions), on="load")
        return rows.select(*spec.schema.fieldNames(), *(["version"] if with_version and folders else []))

    def current(self, name: str, state: State | None = None) -> DataFrame:
        """One row for each key of a table: the one loaded last."""
        state, spec = state or self.state(), self.specs[name]
        if len(state.folders[name]) < 2:  # a load writes each key once
            return self.read(name, state)
        values = [c for c in spec.schema.fieldNames() if c not in spec.key]
        latest = self.read(name, state, with_version=True).groupBy(*spec.key).agg(
            F.max(F.struct("version", *values)).alias("row"))
        return latest.select(*[c if c in spec.key else F.col(f"row.{c}").alias(c) for c in spec.schema.fieldNames()])

    def _store(self, name: str, rows: DataFrame, state: State, files: int | None = None) -> str:
        spec, folder = self.specs[name], f"p{uuid.uuid4().hex}"
        rows = rows.select(*spec.schema.fieldNames())
        if spec.cluster:
            rows = rows.withColumn("cell", self.cell(name, state)).hint("rebalance", "cell")
        elif files:
            rows = rows.repartition(files)
        rows.write.partitionBy(*["cell"] if spec.cluster else []).parquet(f"{self.root}/{name}/load={folder}")
        return folder

    def load(self, writer: str, batch_id: int, build: Callable[[State], dict[str, Callable[[], DataFrame]]],
             seen: bool = False) -> bool:
        """Add rows to one or more tables, all at once.

        ``build`` gets the version to compare with and returns, for each table, a function
        that gives its new rows. The tables are planned and written side by side. A batch that ``writer`` has loaded before, or
        an earlier one, is left out, so that a replay adds nothing. With ``seen`` the
        compared version is kept as the one up to which ``writer`` has read.
        """
        state = self.state()
        if batch_id <= state.loaded.get(writer, -1):
            return False
        frames = build(state)
        with ThreadPoolExecutor(max(len(frames), 1)) as pool:
            folders = dict(zip(frames, pool.map(lambda name: self._store(name, frames[name](), state), frames)))

        def add(latest: State) -> None:
            if batch_id <= latest.loaded.get(writer, -1):
                raise RuntimeError(f"batch {batch_id} of {writer} was loaded twice at the same time")
            for name, folder in folders.items():
                latest.folders[name][folder] = latest.version + 1
            latest.loaded[writer] = batch_id
            if seen:
                latest.seen[writer] = state.version
        self._commit(add)
        return True

    def compact(self, name: str, state: State | None = None, rows: DataFrame | None = None,
                file_bytes: int = 256 << 20) -> tuple[int, int]:
        """Write a table's current rows anew in few files; the number of files before and after.

        ``rows`` are the current ones where they are not the last of each key. Loads
        may go on meanwhile: what they add stays as it is. The old files are no longer
        read, but not deleted either, since others may still be reading them.
        """
        state = state or self.state()
        old = state.folders[name]
        before = len(self.read(name, state).inputFiles()) if old else 0
        if not old:
            return before, before
        size = sum(path.getFileSystem(self._conf).getContentSummary(path).getLength()
                   for path in (self._path(f"{name}/load={folder}") for folder in old))
        folder = self._store(name, self.current(name, state) if rows is None else rows, state,
                             max(1, min(before, -(-size // file_bytes))))

        def switch(latest: State) -> None:
            if not old.keys() <= latest.folders[name].keys():
                raise RuntimeError(f"{name} was compacted twice at the same time")
            rest = {f: version for f, version in latest.folders[name].items() if f not in old}
            latest.folders[name] = {folder: max(old.values()), **rest}
        self._commit(switch)
        return before, len(self.read(name, replace(state, folders={name: {folder: 0}})).inputFiles())
