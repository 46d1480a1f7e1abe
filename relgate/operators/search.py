"""Contact search: criteria, access filtering, components, related contacts, index and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgate.functions.predicates import ACCESS_DELETED, EDIT_ALL, EDIT_ASSIGNED, VIEW_ALL, VIEW_ASSIGNED, has_cap, is_true
from relgate.functions.text import initial, trimmed


def contact_search(
    contact: DataFrame,
    members: DataFrame | None,
    contact_type: str | None = "Individual",
    group_id: int | None = 5,
    operator: str = "AND",
    include_deleted: bool = False,
    tagged: DataFrame | None = None,
) -> DataFrame:
    """(contact_id, sort_name) of contacts meeting the criteria joined by AND or OR.

    `members` is group_members (group_id, contact_id), and `tagged` holds the contact_id of those with
    a wanted tag; unset criteria are dropped. Deleted contacts are left out unless include_deleted.
    """
    c = contact.select(F.col("id").alias("contact_id"), "sort_name", "contact_type", "is_deleted")
    tests = []
    if group_id is not None:
        in_group = members.filter(F.col("group_id") == F.lit(group_id)).select(
            "contact_id", F.lit(True).alias("_in_group")
        ).distinct()
        c = c.join(in_group, "contact_id", "left")
        tests.append(F.coalesce(F.col("_in_group"), F.lit(False)))
    if tagged is not None:
        c = c.join(tagged.select("contact_id", F.lit(True).alias("_tagged")).distinct(), "contact_id", "left")
        tests.append(F.coalesce(F.col("_tagged"), F.lit(False)))
    if contact_type is not None:
        tests.append(F.coalesce(F.col("contact_type") == F.lit(contact_type), F.lit(False)))
    if tests:
        cond = tests[0]
        for t in tests[1:]:
            cond = (cond & t) if operator.upper() == "AND" else (cond | t)
        c = c.filter(cond)
    if not include_deleted:
        c = c.filter(F.col("is_deleted") == F.lit(False))
    return c.select("contact_id", "sort_name")


def component_search(matches: DataFrame, membership: DataFrame, membership_status: DataFrame) -> DataFrame:
    """Current memberships (own or inherited) held by the matched contacts."""
    current = membership_status.filter(is_true("is_current_member")).select(F.col("id").alias("status_id"))
    return (
        membership.join(current, "status_id", "left_semi")
        .join(matches.select("contact_id"), "contact_id", "left_semi")
        .select(F.col("id").alias("membership_id"), "contact_id", "membership_type_id", "status_id")
    )


def related_contact_search(matches: DataFrame, listing: DataFrame) -> DataFrame:
    """(contact_id, related_matches): counterparts of the matches in the relationship listing."""
    return (
        listing.join(matches.select("contact_id"), "contact_id", "left_semi")
        .groupBy(F.col("counterpart_id").alias("contact_id"))
        .agg(F.count_distinct("contact_id").alias("related_matches"))
    )


def alphabet_index(contact: DataFrame) -> DataFrame:
    """(initial, contacts): initial letters of live contacts' sort names, with counts."""
    live = contact.filter(F.col("is_deleted") == F.lit(False)).select(initial("sort_name").alias("initial"))
    return live.filter(F.col("initial") != F.lit("")).groupBy("initial").agg(F.count(F.lit(1)).alias("contacts"))


def search_page(results: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """(contact_id, position, total): one page of results by trimmed, case-folded sort name,
    then id. Spark keeps only the best page*size rows per partition (a top-k), so only one page
    worth of rows is ever ranked together."""
    key = F.lower(trimmed("sort_name"))
    top = results.select("contact_id", key.alias("_k")).orderBy(F.col("_k").asc_nulls_first(), "contact_id").limit(
        page * size
    )
    ranked = top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("_k").asc_nulls_first(), "contact_id"))
    ).filter(F.col("position") > F.lit((page - 1) * size))
    total = results.select(F.count(F.lit(1))).scalar()
    return ranked.select("contact_id", "position", total.cast("bigint").alias("total"))


def acl_search_counts(
    principal: DataFrame,
    contact: DataFrame,
    group_contact: DataFrame,
    reach: DataFrame,
    contact_type: str = "Individual",
    group_id: int = 2,
    include_deleted: bool = False,
) -> DataFrame:
    """(user_id, matches): matching contacts each user may view.

    A contact matches with the exact contact type and an Added row in the group; deleted ones
    only with include_deleted and for users with access-deleted. Global viewers count all
    matches (two scalars), users with assigned access count matches in their access set.
    """
    added = group_contact.filter((F.col("group_id") == F.lit(group_id)) & (F.col("status") == "Added")).select(
        F.col("contact_id").alias("id")
    )
    m = contact.filter(F.col("contact_type") == F.lit(contact_type)).join(added, "id", "left_semi").select(
        F.col("id").alias("contact_id"), "is_deleted"
    )
    if not include_deleted:
        m = m.filter(F.col("is_deleted") == F.lit(False))
    live_total = m.select(F.count_if(F.col("is_deleted") == F.lit(False))).scalar()
    all_total = m.select(F.count(F.lit(1))).scalar()
    per_user = (
        reach.select("user_id", "contact_id")
        .join(m, "contact_id")
        .join(principal.select("user_id", "capabilities"), "user_id")
        .filter((F.col("is_deleted") == F.lit(False)) | has_cap(ACCESS_DELETED))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    users = principal.select("user_id", "capabilities").join(per_user, "user_id", "left")
    is_global = has_cap(VIEW_ALL) | has_cap(EDIT_ALL)
    assigned = has_cap(VIEW_ASSIGNED) | has_cap(EDIT_ASSIGNED)
    return users.select(
        "user_id",
        F.when(is_global, F.when(has_cap(ACCESS_DELETED), all_total).otherwise(live_total))
        .when(assigned, F.coalesce(F.col("_n"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("matches"),
    )


def by_initial(results: DataFrame, letter: str, name_col: str = "sort_name") -> DataFrame:
    """Results whose name starts with the given initial, as alphabet_index computes it."""
    return results.filter(initial(name_col) == F.lit(letter.upper()[:1]))
