"""Storage of vault and mart tables as Parquet folders.

Vault tables are append-only: each run writes its rows into its own ``load_id=<run>`` sub-folder, so a retried run
overwrites only its own files and never duplicates rows. Repairs and compactions write new folders and a small pointer file
that says which folders count from then on. Marts are replaced the same way: a new version is written, then the pointer
switches readers to it (plain Parquet has no MERGE and cannot overwrite a table it is reading).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "load_id"


def new_run_id() -> str:
    """Id of a load run by batch or stream; later runs sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


@contextmanager
def temporary_store(spark: SparkSession, root: str):
    """A store in a new folder under ``root``, which is removed at the end."""
    store = TableStore(spark, f"{root}/stage-{uuid.uuid4().hex}")
    try:
        yield store
    finally:
        fs, made = store._fs_path(store.root)
        fs.delete(made, True)


class TableStore:
    """A folder of tables: ``<root>/<name>/load_id=<run>/part-*.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return fs.exists(p)

    # -- the pointer file of a table -----------------------------------------------------------------------------
    def _pointer(self, name: str) -> dict | None:
        fs, p = self._fs_path(f"{self.path(name)}/_CURRENT")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _set_pointer(self, name: str, value: dict) -> None:
        """Write the pointer beside the old one and rename it, so that readers see one or the other."""
        jvm = self.spark.sparkContext._jvm
        fs, new = self._fs_path(f"{self.path(name)}/_next-{uuid.uuid4().hex}")
        out = fs.create(new, True)
        out.write(bytearray(json.dumps(value), "utf-8"))
        out.close()
        how = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(new, fs.makeQualified(self._fs_path(f"{self.path(name)}/_CURRENT")[1]), how)

    # -- append-only tables --------------------------------------------------------------------------------------
    def _folders(self, name: str) -> dict[str, list[str]]:
        """Folders that make up a table, each with the runs whose rows it holds."""
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            return {}
        pointer = self._pointer(name) or {"folders": {}, "replaced": []}
        names = (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        runs = {n.split("=", 1)[1]: n for n in names if n.startswith(f"{RUN_COLUMN}=")}
        return pointer["folders"] | {n: [run] for run, n in runs.items() if run not in pointer["replaced"]}

    def runs(self, name: str) -> list[str]:
        """Runs whose rows the table holds, oldest first."""
        return sorted(run for held in self._folders(name).values() for run in held)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path(name)}/{f}" for f in sorted(folders)))

    def read(self, name: str) -> DataFrame:
        """All rows of a table."""
        return self._read(name, list(self._folders(name)))

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """Rows one run appended to a table (empty when it appended nothing)."""
        if [run_id] not in self._folders(name).values():
            return self.read(name).limit(0)
        return self._read(name, [f for f, held in self._folders(name).items() if held == [run_id]])

    def read_except(self, name: str, runs: set[str]) -> DataFrame:
        """Rows appended by all runs but ``runs``; only folders with rows of other runs are read.

        A compacted folder is read as a whole when some of its runs are wanted.
        """
        wanted = [f for f, held in self._folders(name).items() if set(held) - runs]
        return self._read(name, wanted) if wanted else self.read(name).limit(0)

    def read_others(self, name: str, run_id: str) -> DataFrame | None:
        """What a run finds stored: the rows of all other runs, or None where there are none."""
        wanted = [f for f, held in self._folders(name).items() if held != [run_id]]
        return self._read(name, wanted) if wanted else None

    def _write(self, target: str, rows: DataFrame, sort_by: tuple[str, ...]) -> int:
        sort_cols = [c for c in sort_by if c in rows.columns]
        out = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
        seen = Observation()
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        return seen.get["rows"]

    def append(self, name: str, rows: DataFrame, run_id: str, sort_by: tuple[str, ...] = ("loadts",)) -> int:
        """Write ``rows`` as run ``run_id`` of table ``name`` and return how many there were, counted while writing.

        The run's folder is overwritten, so retrying a failed run cannot append twice. Rows are sorted within files
        by load time so that high-water-mark filters skip row groups.
        """
        return self._write(f"{self.path(name)}/{RUN_COLUMN}={run_id}", rows, sort_by)

    def replace(self, name: str, rows: DataFrame, same_content: bool = False, sort_by: tuple[str, ...] = ("loadts",)) -> int:
        """Put ``rows`` in place of all rows of a table, which may itself be read for them; returns their number.

        Readers see the old rows until all new ones are written. The old folders stay on disk for running readers. With
        ``same_content`` (a compaction) the new folder stands for the runs it replaces, so whoever remembers these runs
        has nothing new to read; otherwise it counts as a new run.
        """
        before, run = self._folders(name), new_run_id()
        written = self._write(f"{self.path(name)}/replaced/{run}", rows, sort_by)
        old = self._pointer(name) or {"replaced": []}
        held = sorted(r for runs in before.values() for r in runs)
        gone = [f.split("=", 1)[1] for f in before if f.startswith(f"{RUN_COLUMN}=")]
        self._set_pointer(name, {"folders": {f"replaced/{run}": held if same_content else [run]},
                                 "replaced": sorted({*old["replaced"], *gone})})
        return written

    # -- tables replaced as a whole ------------------------------------------------------------------------------
    def write_version(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name``, point readers at it and return it as stored."""
        return self._publish(name, df, [], partition_by)

    def write_partitions(self, name: str, changed: DataFrame, scope: DataFrame, partition_by: str) -> DataFrame:
        """New version where the partitions listed in ``scope`` hold the rows of ``changed``; the files of others stay.

        ``scope`` has the one column ``partition_by``, by which the table must have been written so far.
        """
        gone = {r[0] for r in scope.select(F.col(partition_by).cast("string")).distinct().collect()}
        gone = {"__HIVE_DEFAULT_PARTITION__" if value is None else value for value in gone}
        kept = [f for f in self._pointer(name)["version"] if f.rsplit("=", 1)[1] not in gone]
        return self._publish(name, changed, kept, partition_by)

    def _publish(self, name: str, df: DataFrame, kept: list[str], partition_by: str | None) -> DataFrame:
        made = [f"_v={new_run_id()}"]
        target = f"{self.path(name)}/{made[0]}"
        if partition_by is None:
            df.write.parquet(target)
        else:
            # the column itself stays in the files, so that partitions can be read from any mix of versions
            df.withColumn("part", F.col(partition_by).cast("string")).repartition("part").write.partitionBy("part").parquet(target)
            fs, p = self._fs_path(target)
            made = [f"{made[0]}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory()]
        self._set_pointer(name, {"version": [*kept, *sorted(made)], "schema": df.schema.jsonValue()})
        return self.read_version(name)

    def version_folders(self, name: str) -> list[str]:
        """Folders of the version that readers see (one for each partition of a partitioned table)."""
        pointer = self._pointer(name)
        return [] if pointer is None else pointer["version"]

    def read_version(self, name: str) -> DataFrame | None:
        pointer = self._pointer(name)
        if pointer is None:
            return None
        schema = T.StructType.fromJson(pointer["schema"])
        if not pointer["version"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path(name)}/{f}" for f in pointer["version"]))
