"""Group state and daily counts maintained from the subscription log read as a stream.

Both jobs are streaming aggregations in update mode with a checkpoint location under the state
folder, so a stopped job restarts from its saved offsets and aggregation state. Each micro-batch
appends only the rows it updated, under its own batch id (a retried batch rewrites its own
folder and nothing else); the current table is the latest row per key over those changes.
Writing per batch is proportional to the batch, not to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.session import scratch_path
from relgate.sources.tables import stream_table

STATE_KEY = ["contact_id", "group_id"]
COUNT_KEY = ["group_id", "day", "status"]


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, path, "subscription_history", files_per_batch)


def _changes_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/{table}"


def _append_changes(state_dir: str, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_changes_path(state_dir, table)}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, state_dir: str, table: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_append_changes(state_dir, table))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(spark: SparkSession, state_dir: str, table: str, key: list[str], schema: str) -> DataFrame:
    """The current table: for every key, its row from the latest micro-batch that updated it."""
    path = _changes_path(state_dir, table)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    return changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*key, "_v.*")


def deciding_rows(log: DataFrame) -> DataFrame:
    """Per (contact, group), the log row with the latest date, ties by highest id. A maximum
    is unchanged by repeated or reordered deliveries, so no deduplication state is needed."""
    return log.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct("status", "date"), F.struct("date", "id")).alias("_d")
    ).select(*STATE_KEY, F.col("_d.status").alias("status"), F.col("_d.date").alias("changed_at"))


def group_state_from_history(
    spark: SparkSession, path: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """(contact_id, group_id, status, changed_at): each contact's current status per group.

    Pairs whose deciding status is Deleted stay in the change log and are left out here.
    """
    state_dir = state_dir or scratch_path(spark, "group_state")
    _run(deciding_rows(log_stream(spark, path, files_per_batch)), state_dir, "group_state")
    return current_group_state(spark, state_dir)


def current_group_state(spark: SparkSession, state_dir: str) -> DataFrame:
    state = latest_per_key(
        spark, state_dir, "group_state", STATE_KEY,
        "contact_id bigint, group_id bigint, status string, changed_at timestamp_ntz",
    )
    return state.filter(F.col("status") != F.lit("Deleted")).select(*STATE_KEY, "status", "changed_at")


def daily_counts(log: DataFrame) -> DataFrame:
    """Changes per (group, calendar day of the row's own date, status), each log id once."""
    return (
        log.dropDuplicates(["id"])
        .groupBy("group_id", F.to_date("date").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def daily_subscription_counts(
    spark: SparkSession, path: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """(group_id, day, status, changes) from the subscription log as a stream.

    Repeated deliveries are removed by id in the stream's deduplication state; a late row is
    counted on its own day however late it arrives, since no watermark drops anything.
    """
    state_dir = state_dir or scratch_path(spark, "daily_counts")
    _run(daily_counts(log_stream(spark, path, files_per_batch)), state_dir, "daily_counts")
    return latest_per_key(
        spark, state_dir, "daily_counts", COUNT_KEY, "group_id bigint, day date, status string, changes bigint"
    ).select(*COUNT_KEY, "changes")
