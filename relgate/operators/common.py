"""Small building blocks shared by the jobs: dense numbering, keyed upserts, scalars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgate.session import cut_lineage


def number_rows(df: DataFrame, order_cols: list[str], name: str, start: Column | int = 1) -> DataFrame:
    """Add a dense sequence start, start+1, ... following order_cols over the whole DataFrame.

    No single task sees all rows: rows are range-partitioned by the order, numbered within
    their partition, and shifted by the sizes of the preceding partitions (a table with one
    row per partition). The partitioned rows are checkpointed first so that both uses see the
    same partitioning.
    """
    start = F.lit(start) if isinstance(start, int) else start
    ranged = cut_lineage(df.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def number_within(df: DataFrame, part_cols: list[str], order: list[Column], position: str, total: str) -> DataFrame:
    """Add each row's position (from 1) in the order of its partition, and the partition's size.

    A hot partition spreads over many tasks: rows are range-partitioned by partition and order,
    numbered within their range, and shifted by the sizes of the partition's earlier ranges.
    """
    ranged = cut_lineage(df.repartitionByRange(*part_cols, *order).withColumn("_range", F.spark_partition_id()))
    key = [*part_cols, "_range"]
    sizes = ranged.groupBy(*key).agg(F.count("*").alias("_n"))
    of_part = Window.partitionBy(*part_cols)
    sizes = sizes.select(
        *key,
        F.sum("_n").over(of_part).alias(total),
        F.coalesce(F.sum("_n").over(of_part.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return (
        local.join(sizes, key).withColumn(position, (F.col("_before") + F.col("_local")).cast("int")).drop("_range", "_local", "_before")
    )


SMALL_ROWS = 1_000_000


def materialized(df: DataFrame, small_rows: int = SMALL_ROWS) -> DataFrame:
    """df computed once, and marked for broadcast if it turns out to have few rows.

    A large table that is joined with a handful of rows then stays where it is.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= small_rows else df


def not_in(df: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """The rows of df whose key is not in known. Few rows are looked up in known without moving it."""
    df = materialized(df)
    if df.count() <= SMALL_ROWS:
        known = known.join(df.select(*key), key, "left_semi")
    return df.join(known.select(*key), key, "left_anti")


# Into how many pieces joined_evenly deals the rows of a frequent value.
PIECES = 200


def joined_evenly(rows: DataFrame, key: str, *tables: tuple[DataFrame, str], small_rows: int = SMALL_ROWS) -> DataFrame:
    """rows joined on key with each table, given with the kind of join, without a task that gets most of them.

    The rows of a value that very many share are dealt to many tasks, each of which gets the tables'
    rows of that value. At most small_rows are joined as they are.
    """
    n, top = rows.agg(F.count("*"), F.expr(f"approx_top_k(`{key}`, 1000, 10000)")).first()
    if n <= small_rows:
        for table, how in tables:
            rows = rows.join(table, key, how)
        return rows
    frequent = [value for value, count in top if value is not None and count > small_rows // 10]
    dealt = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    rows = rows.withColumn("_piece", F.when(dealt, F.pmod(F.xxhash64(*rows.columns), F.lit(PIECES)).cast("int")).otherwise(0))
    pieces = F.when(dealt, F.sequence(F.lit(0), F.lit(PIECES - 1))).otherwise(F.array(F.lit(0)))
    for table, how in tables:
        # Hashing the table spares each task a sort of its rows.
        rows = rows.join(table.withColumn("_piece", F.explode(pieces)).hint("shuffle_hash"), [key, "_piece"], how)
    return rows.drop("_piece")


def max_id(df: DataFrame, col: str = "id") -> Column:
    """The largest value of a column as a scalar (0 for an empty table)."""
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0))


def upsert(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Replace rows of old by key with new rows, and append new keys."""
    return old.join(new.select(*key), key, "left_anti").unionByName(new.select(*old.columns))


def within_limit(
    df: DataFrame, part_cols: list[str], order_cols: list[str], limit_col: str, name: str, salt_buckets: int = 64
) -> DataFrame:
    """Mark with `name` the rows whose rank inside their partition (by order_cols) is at most
    the row's limit_col; a null limit admits every row.

    A hot partition never lands whole in one task: ranks are first taken inside salted
    sub-partitions, where only rows within the limit can still qualify, and the final ranking
    sees at most salt_buckets x limit rows per partition.
    """
    salt = F.pmod(F.xxhash64(*order_cols), F.lit(salt_buckets))
    capped = df.filter(F.col(limit_col).isNotNull()).withColumn("_salt", salt)
    local = capped.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*part_cols, "_salt").orderBy(*order_cols))
    ).filter(F.col("_r") <= F.col(limit_col))
    final = local.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*part_cols).orderBy(*order_cols))
    ).filter(F.col("_r") <= F.col(limit_col))
    keys = part_cols + order_cols
    chosen = final.select(*keys, F.lit(True).alias(name))
    return df.join(chosen, keys, "left").withColumn(
        name, F.col(limit_col).isNull() | F.coalesce(F.col(name), F.lit(False))
    )
