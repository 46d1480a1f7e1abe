"""Versioned table snapshots with an atomic multi-table commit.

A change writes every table it touches under ``<root>/<table>/v=<version>`` and then records
``<root>/_commits/v=<version>``. Readers only see versions whose commit record is complete,
so a stopped job leaves no half-written state: its restart writes a fresh version, and the
last committed one replaces earlier ones as a whole. Nothing is overwritten in place, so a
job may read the snapshot it is replacing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"

# A change that only adds rows to a table writes them under the table's name with this ending.
APPENDED = "_appended"


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions under root whose commit record is complete, oldest first."""
    base = f"{root.rstrip('/')}/{COMMITS}"
    if not _exists(spark, base):
        return []
    fs, jpath = _fs(spark, base)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and _exists(spark, f"{base}/{name}/_SUCCESS"):
            out.append(name[2:])
    return sorted(out)


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of a table together with the rows added to it since."""
    whole, added = latest_files(spark, root, name)
    paths = ([whole] if whole else []) + added
    if not paths:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(*paths)


def write_snapshots(tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], root: str) -> str:
    """Write all tables of one change as new versions and commit them together.

    A table may be given as a function of those written before it, read back from their files, so
    that a table many others depend on is computed once.
    """
    if not tables:
        raise ValueError("nothing to write")
    version = new_version()
    root = root.rstrip("/")
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table(written) if callable(table) else table
        spark = df.sparkSession
        df.write.mode("errorifexists").parquet(f"{root}/{name}/v={version}")
        written[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}/v={version}")
    spark.createDataFrame([(version, sorted(tables))], "version string, tables array<string>").coalesce(
        1
    ).write.mode("errorifexists").json(f"{root}/{COMMITS}/v={version}")
    return version


def read_snapshot(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """The latest committed version of a table (or a given version)."""
    root = root.rstrip("/")
    candidates = [version] if version else list(reversed(committed_versions(spark, root)))
    for v in candidates:
        path = f"{root}/{name}/v={v}"
        if _exists(spark, path):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no committed snapshot of {name} under {root}")


def latest_files(spark: SparkSession, root: str, name: str) -> tuple[str | None, list[str]]:
    """The newest committed version of a whole table, and the versions of rows added after it."""
    root = root.rstrip("/")
    versions = committed_versions(spark, root)
    whole = [v for v in versions if _exists(spark, f"{root}/{name}/v={v}")][-1:]
    added = [v for v in versions if v > "".join(whole) and _exists(spark, f"{root}/{name}{APPENDED}/v={v}")]
    return next((f"{root}/{name}/v={v}" for v in whole), None), [f"{root}/{name}{APPENDED}/v={v}" for v in added]


def write_snapshot(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table as a new committed version and return it read back."""
    version = write_snapshots({name: df}, root)
    return read_snapshot(df.sparkSession, root, name, version)
