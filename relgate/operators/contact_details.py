"""Postal address, phone and e-mail of contacts, and exports of the contacts a user may see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import EDIT, EDIT_ALL, VIEW, VIEW_ALL, has_cap, is_true


def primary_rows(details: DataFrame, **columns: str) -> DataFrame:
    """contact_id and the given columns (new name = stored name) of each contact's primary row, the
    one with the smallest id if it has several. At most one row for each contact."""
    values = F.struct(*(F.col(stored).alias(name) for name, stored in columns.items()))
    primary = details.filter(is_true("is_primary")).groupBy("contact_id").agg(F.min_by(values, "id").alias("_row"))
    return primary.select("contact_id", "_row.*")


def with_details(rows: DataFrame, key: str, *details: DataFrame) -> DataFrame:
    """rows with the columns of each details table (one row per contact_id) for the contact in key."""
    for table in details:
        rows = rows.join(table.withColumnRenamed("contact_id", key), key, "left")
    return rows


def user_contacts(principal: DataFrame, contact: DataFrame, cache: DataFrame, user_id: int | None = None) -> DataFrame:
    """(user_id, contact_id, may_edit, display_name): the live contacts each user may see.

    `cache` holds the stored grants. Users who may see everything are left out, unless one is named:
    listing all contacts for each of them would say nothing and grow with users times contacts.
    """
    sees_all = has_cap(VIEW_ALL) | has_cap(EDIT_ALL)
    live = contact.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias("contact_id"), "display_name")
    if user_id is not None:
        principal = principal.filter(F.col("user_id") == F.lit(user_id))
        cache = cache.filter(F.col("user_id") == F.lit(user_id))
    limited = principal.filter(~sees_all).select("user_id")
    grants = cache.groupBy("user_id", "contact_id").agg(
        F.bool_or(F.col("operation") == VIEW).alias("_view"), F.bool_or(F.col("operation") == EDIT).alias("may_edit")
    )
    seen = grants.filter("_view").join(limited, "user_id", "left_semi").join(live, "contact_id")
    seen = seen.select("user_id", "contact_id", "may_edit", "display_name")
    if user_id is None:
        return seen
    # One user at most: whether it sees all is a scalar, so the contacts are only filtered.
    row = principal.filter(sees_all).agg(F.count("*").alias("n"), F.bool_or(has_cap(EDIT_ALL)).alias("edits"))
    editable = grants.filter("may_edit").select("contact_id", F.lit(True).alias("_edit"))
    everything = live.filter(row.select("n").scalar() > 0).join(editable, "contact_id", "left").select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        "contact_id",
        (F.coalesce("_edit", F.lit(False)) | F.coalesce(row.select("edits").scalar(), F.lit(False))).alias("may_edit"),
        "display_name",
    )
    return seen.unionByName(everything)
