"""Load the relationship export with its declared schema and set aside broken rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relgate.operators.graph import missing_contacts
from relgate.session import scratch_path
from relgate.sources.schemas import RELATIONSHIP_COLUMNS, SCHEMAS
from relgate.sources.snapshots import read_snapshot, write_snapshots

VIEW_FLAGS = ("is_permission_a_b_v", "is_permission_b_a_v")


def read_relationship_export(spark: SparkSession, files: str) -> DataFrame:
    """Read relationship files with the declared types; view-only flag columns the files lack
    are added as false, while present values (nulls included) are kept."""
    present = set(spark.read.parquet(files).columns)
    declared = SCHEMAS["relationship"]
    schema = StructType([f for f in declared.fields if f.name in present])
    df = spark.read.schema(schema).parquet(files)
    for name in VIEW_FLAGS:
        if name not in present:
            df = df.withColumn(name, F.lit(False))
    return df.select(*[f.name for f in declared.fields if f.name in df.columns])


def split_references(relationship: DataFrame, contact: DataFrame, relationship_type: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows name their failing columns in failed_columns."""
    missing = missing_contacts(relationship, contact)
    checked = (
        relationship.join(missing.select(F.col("id").alias("contact_id_a"), F.lit(True).alias("_no_a")), "contact_id_a", "left")
        .join(missing.select(F.col("id").alias("contact_id_b"), F.lit(True).alias("_no_b")), "contact_id_b", "left")
        .join(
            relationship_type.select(F.col("id").alias("relationship_type_id"), F.lit(True).alias("_t")),
            "relationship_type_id",
            "left",
        )
    )
    failed = F.filter(
        F.array(
            F.when(F.col("contact_id_a").isNull() | F.col("_no_a").isNotNull(), F.lit("contact_id_a")),
            F.when(F.col("contact_id_b").isNull() | F.col("_no_b").isNotNull(), F.lit("contact_id_b")),
            F.when(F.col("_t").isNull(), F.lit("relationship_type_id")),
        ),
        lambda c: c.isNotNull(),
    )
    checked = checked.withColumn("failed_columns", failed).drop("_no_a", "_no_b", "_t")
    accepted = checked.filter(F.size("failed_columns") == 0).select(*relationship.columns)
    rejected = checked.filter(F.size("failed_columns") > 0).select(*relationship.columns, "failed_columns")
    return accepted, rejected


def relationship_ingest(
    spark: SparkSession, path: str, files: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Accepted relationship rows of an export (the table in `path` unless `files` is given).

    In out_dir (a fresh folder unless given), accepted rows (custom values included) and rejected rows are committed as
    one snapshot; re-running on the same input gives the same rows.
    """
    from relgate.sources.tables import read_table

    files = files or f"{path.rstrip('/')}/relationship.parquet"
    rel = read_relationship_export(spark, files)
    accepted, rejected = split_references(rel, read_table(spark, path, "contact"), read_table(spark, path, "relationship_type"))
    out_dir = out_dir or scratch_path(spark, "snapshots")
    version = write_snapshots({"relationship": accepted, "relationship_rejected": rejected}, out_dir)
    return read_snapshot(spark, out_dir, "relationship", version).select(*RELATIONSHIP_COLUMNS)
