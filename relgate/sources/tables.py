"""Typed table access over a folder of Parquet files, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.sources.schemas import FIXED_SIZE_TABLES, SCHEMAS
from relgate.sources.snapshots import latest_files


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Fixed-size lookup tables are marked for broadcast: their size does not grow with the
    data, so shipping them to every task is always cheaper than shuffling the big side.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")
    if name in FIXED_SIZE_TABLES:
        df = F.broadcast(df)
    return df


# A stream takes new files together up to this size, so that a backlog of many small files costs
# few micro-batches: each of them has the fixed cost of a whole job.
BATCH_BYTES = 512 * 1024 * 1024


class Tables:
    """Lazy, cached access to the tables of one folder: ``Tables(spark, path).contact``.

    With `changes`, the folder that jobs have committed their changes to, each table is read as the
    last of them left it, so jobs that share that folder see each other's work.
    """

    def __init__(self, spark: SparkSession, path: str, changes: str | None = None):
        self.spark = spark
        self.path = path
        self.changes = changes
        self._cache: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}
        self._memo: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        whole, added = latest_files(self.spark, self.changes, name) if self.changes else (None, [])
        reader = self.spark.read.schema(SCHEMAS[name])
        table = reader.parquet(whole) if whole else read_table(self.spark, self.path, name)
        return table.unionByName(reader.parquet(*added)) if added else table

    def memo(self, key: str, build):
        """A value derived from these tables, built once per catalog (e.g. a materialized
        intermediate that several steps of one job share)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this catalog where one table is replaced, e.g. by a new snapshot."""
        other = Tables(self.spark, self.path, self.changes)
        other._cache = dict(self._cache)
        other._given = self._given | {name: df}
        other._cache[name] = df
        return other

    def with_changes(self, changes: str | None) -> "Tables":
        """A copy of this catalog that reads the changes committed to a folder, if one is given.
        Tables replaced by with_table stay replaced."""
        if changes is None:
            return self
        other = Tables(self.spark, self.path, changes)
        other._given = dict(self._given)
        return other


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one table as a stream of its files with the declared schema.

    A micro-batch takes new files up to BATCH_BYTES, or files_per_batch of them when that is given.

    A table is normally a folder that new files land in; a table stored as a single file is
    streamed from its parent folder, filtered to that file name.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path.rstrip("/"))
    return reader.parquet(location)
