"""Group jobs: membership listings, nesting, history lookups and bulk status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.operators import groups as grp
from relgate.operators import smart_groups as smart
from relgate.operators.contact_details import primary_rows, with_details
from relgate.session import cut_lineage, scratch_path
from relgate.sources.snapshots import APPENDED, write_snapshots
from relgate.sources.tables import Tables



def group_members(spark: SparkSession, path: str, advanced_search: bool = False) -> DataFrame:
    """(group_id, contact_id): current members of every active group, nested groups included."""
    t = Tables(spark, path)
    return grp.group_members(t.contact_group, t.group_contact, t.contact, advanced_search)


def is_in_group(spark: SparkSession, path: str) -> DataFrame:
    """(contact_id, group_id, in_group) for every pair seen in the subscription log."""
    t = Tables(spark, path)
    members = grp.group_members(t.contact_group, t.group_contact, t.contact)
    return grp.is_in_group(t.subscription_history, members)


def group_member_counts(spark: SparkSession, path: str) -> DataFrame:
    """(group_id, added, removed, pending) over live contacts, without nesting."""
    t = Tables(spark, path)
    return grp.group_member_counts(t.group_contact, t.contact)


def group_list(spark: SparkSession, path: str, public_only: bool = False) -> DataFrame:
    """(contact_id, group_id, title): active groups each contact has a row in."""
    t = Tables(spark, path)
    return grp.group_list(t.group_contact, t.contact_group, public_only)


def contact_groups(spark: SparkSession, path: str) -> DataFrame:
    """Each contact's visible groups with status and the latest subscription change."""
    t = Tables(spark, path)
    return grp.contact_groups(t.group_contact, t.contact_group, t.subscription_history)


def contact_group_summary(spark: SparkSession, path: str) -> DataFrame:
    """(contact_id, added_groups, first_titles) per contact."""
    t = Tables(spark, path)
    return grp.contact_group_summary(t.group_contact, t.contact_group)


def last_added_date(spark: SparkSession, path: str) -> DataFrame:
    """(contact_id, group_id, date_added) for removed members."""
    t = Tables(spark, path)
    return grp.last_added_date(t.group_contact, t.subscription_history)


def membership_detail(spark: SparkSession, path: str, method: str = "Email") -> DataFrame:
    """Each member row with its newest log entry made by the given method."""
    t = Tables(spark, path)
    return grp.membership_detail(t.group_contact, t.subscription_history, method)


def group_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """(path, group_id, depth, title): the group tree, one row per path."""
    return grp.group_hierarchy(Tables(spark, path).contact_group)


def _smart_members(t: Tables) -> DataFrame:
    return smart.smart_group_members(t.contact_group, t.group_contact, t.contact, t.contact_tag, t.saved_search)


def group_members_smart(spark: SparkSession, path: str) -> DataFrame:
    """(group_id, contact_id): current members of every active group, smart groups filled from
    their saved searches and nested groups included."""
    return _smart_members(Tables(spark, path))


def mailing_recipients(spark: SparkSession, path: str) -> DataFrame:
    """(group_id, email, contact_id): one contact per address for every mailing group."""
    t = Tables(spark, path)
    return smart.mailing_recipients(t.contact_group, _smart_members(t), t.contact, t.email)


def public_group_choices(
    spark: SparkSession,
    path: str,
    status: str | None = None,
    include_hidden: bool = False,
    include_smart: bool = False,
) -> DataFrame:
    """Every public group for every user's self-service page, with the user's own status."""
    t = Tables(spark, path)
    return grp.public_group_choices(
        t.principal, t.contact_group, t.group_contact, t.subscription_history, status, include_hidden, include_smart
    )


def group_size_history(spark: SparkSession, path: str) -> DataFrame:
    """(group_id, month, members, joined, departed) at every month's end, from the log."""
    return grp.group_size_history(Tables(spark, path).subscription_history)


def subscription_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """(group_id, cohort, month, joined, members): how well each group keeps its subscribers."""
    return grp.subscription_cohorts(Tables(spark, path).subscription_history)


def saved_search_export(spark: SparkSession, path: str) -> DataFrame:
    """The contacts every saved search finds, with postal address, phone and e-mail."""
    t = Tables(spark, path)
    found = smart.saved_search_contacts(t.saved_search, t.contact, t.contact_tag, cut_lineage(_smart_members(t)))
    place = ["street_address", "city", "postal_code", "state_province", "country"]
    return with_details(
        found.withColumnRenamed("search_id", "saved_search_id"),
        "contact_id",
        t.contact.select(F.col("id").alias("contact_id"), "sort_name"),
        primary_rows(t.address, **{c: c for c in place}),
        primary_rows(t.phone, phone="phone"),
        primary_rows(t.email, email="email"),
    ).select("saved_search_id", "contact_id", "sort_name", *place, "phone", "email")


def _write_group_change(t: Tables, changes: DataFrame, method: str, at: Column, out_dir: str) -> str:
    new_gc, log = grp.set_group_status(t.group_contact, t.subscription_history, changes, method, at)
    return write_snapshots({"group_contact": new_gc, f"subscription_history{APPENDED}": log}, out_dir)


def add_to_group(
    t: Tables,
    members: DataFrame,
    group_id: int,
    status: str = grp.ADDED,
    method: str = "Admin",
    at: Column | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Bulk group add of a contact set; returns (total, added, not_added).

    Contacts already holding the status are left alone; the rest get it and one history row
    each. In out_dir (a fresh folder unless given), the new group_contact table and the appended history rows are
    committed together as one snapshot.
    """
    t = t.with_changes(out_dir)
    changes = grp.group_add_changes(t.group_contact, members, group_id, status)
    summary = grp.group_add_summary(members, changes)
    out_dir = out_dir or scratch_path(t.spark, "snapshots")
    rows = changes.select("contact_id", F.lit(group_id).alias("group_id"), F.lit(status).alias("status"))
    _write_group_change(t, rows, method, at if at is not None else F.localtimestamp(), out_dir)
    return summary


def group_add(
    spark: SparkSession,
    path: str,
    group_id: int = 7,
    status: str = grp.ADDED,
    method: str = "Admin",
    employer_id: int = 1,
    at: Column | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Add the live employees of one employer to a group; returns (total, added, not_added)."""
    t = Tables(spark, path, out_dir)
    members = t.contact.filter(
        (F.col("employer_id") == F.lit(employer_id)) & (F.col("is_deleted") == F.lit(False))
    ).select(F.col("id").alias("contact_id"))
    return add_to_group(t, members, group_id, status, method, at, out_dir)


def group_remove(
    spark: SparkSession,
    path: str,
    group_id: int = 2,
    status: str = "Removed",
    method: str = "Admin",
    at: Column | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Opt deceased contacts out of a group; returns (total, removed, not_removed).

    Every contact of the set gets the status (an opt-out row when it had none) and one history
    row; status Deleted drops the rows instead.
    """
    t = Tables(spark, path, out_dir)
    members = t.contact.filter(F.coalesce(F.col("is_deceased"), F.lit(False))).select(
        F.col("id").alias("contact_id")
    )
    summary = grp.group_remove_summary(t.group_contact, t.contact_group, members, group_id, status)
    out_dir = out_dir or scratch_path(t.spark, "snapshots")
    rows = members.select("contact_id", F.lit(group_id).alias("group_id"), F.lit(status).alias("status"))
    _write_group_change(t, rows, method, at if at is not None else F.localtimestamp(), out_dir)
    return summary


def sync_groups(
    t: Tables,
    wanted: DataFrame,
    public_only: bool = False,
    method: str = "Admin",
    at: Column | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Bring each contact of `wanted` (contact_id, group_id) in line with its wanted groups.

    Returns the planned (contact_id, group_id, action) rows; in out_dir (a fresh folder unless given), applies them as
    Added and Removed statuses with history, committed together.
    """
    t = t.with_changes(out_dir)
    plan = grp.group_sync_plan(wanted, t.group_contact, t.contact_group, public_only)
    out_dir = out_dir or scratch_path(t.spark, "snapshots")
    rows = plan.select(
        "contact_id", "group_id",
        F.when(F.col("action") == "add", grp.ADDED).otherwise(grp.REMOVED).alias("status"),
    )
    _write_group_change(t, rows, method, at if at is not None else F.localtimestamp(), out_dir)
    return plan


def employer_groups(t: Tables) -> DataFrame:
    """(contact_id, group_id): for every live contact with an employer, the groups the employer is in."""
    staff = t.contact.filter(F.col("employer_id").isNotNull() & (F.col("is_deleted") == F.lit(False))).select(
        F.col("id").alias("contact_id"), "employer_id"
    )
    groups = t.group_contact.filter(F.col("status") == grp.ADDED).select(F.col("contact_id").alias("employer_id"), "group_id")
    return staff.join(groups, "employer_id").select("contact_id", "group_id")


def group_sync(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Bring employees' groups in line with those of their employer; returns the planned changes."""
    t = Tables(spark, path, out_dir)
    return sync_groups(t, employer_groups(t), out_dir=out_dir)
