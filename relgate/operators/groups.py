"""Groups, their nesting, member status and the subscription history log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgate.functions.predicates import flag, is_true
from relgate.operators.common import max_id, number_rows, upsert
from relgate.operators.graph import live_contact_ids
from relgate.session import cut_lineage

ADDED, REMOVED, PENDING, DELETED = "Added", "Removed", "Pending", "Deleted"


def active_groups(contact_group: DataFrame) -> DataFrame:
    return contact_group.filter(is_true("is_active"))


def group_descendants(contact_group: DataFrame, include_children: bool = True) -> DataFrame:
    """(group_id, member_group_id): each group with itself and all groups nested below it.

    contact_group is a small lookup table, so the closure is grown by repeated joins on it;
    cycles end the search because only new pairs are kept.
    """
    ids = contact_group.select(F.col("id").alias("group_id"))
    pairs = ids.select("group_id", F.col("group_id").alias("member_group_id"))
    if not include_children:
        return pairs
    child = contact_group.select(
        F.col("id").alias("child"), F.explode("parents").alias("parent")
    ).join(ids.withColumnRenamed("group_id", "parent"), "parent", "left_semi").distinct()
    reached = pairs
    frontier = pairs
    while True:
        step = cut_lineage(
            frontier.join(child, frontier["member_group_id"] == child["parent"])
            .select("group_id", F.col("child").alias("member_group_id"))
            .distinct()
            .join(reached, ["group_id", "member_group_id"], "left_anti")
        )
        if step.isEmpty():
            return reached
        frontier = step
        reached = reached.unionByName(frontier)


def group_members(
    contact_group: DataFrame,
    group_contact: DataFrame,
    contact: DataFrame,
    advanced_search: bool = False,
) -> DataFrame:
    """(group_id, contact_id): Added in an active group or its descendants, less those Removed
    in the group itself and deleted contacts. Smart groups contribute only their rows."""
    nest = group_descendants(contact_group, include_children=not advanced_search)
    nest = nest.join(active_groups(contact_group).select(F.col("id").alias("group_id")), "group_id", "left_semi")
    added = group_contact.filter(F.col("status") == ADDED).select(
        F.col("group_id").alias("member_group_id"), "contact_id"
    )
    removed = group_contact.filter(F.col("status") == REMOVED).select("group_id", "contact_id")
    return (
        added.join(nest, "member_group_id")
        .select("group_id", "contact_id")
        .distinct()
        .join(removed, ["group_id", "contact_id"], "left_anti")
        .join(live_contact_ids(contact, "contact_id"), "contact_id", "left_semi")
    )


def is_in_group(subscription_history: DataFrame, members: DataFrame) -> DataFrame:
    pairs = subscription_history.select("contact_id", "group_id").distinct()
    m = members.select("contact_id", "group_id", F.lit(True).alias("_m"))
    return pairs.join(m, ["contact_id", "group_id"], "left").select(
        "contact_id",
        "group_id",
        (
            F.coalesce(F.col("_m"), F.lit(False))
            & (F.col("contact_id") > 0)
            & (F.col("group_id") > 0)
        ).alias("in_group"),
    )


def group_member_counts(group_contact: DataFrame, contact: DataFrame) -> DataFrame:
    live = group_contact.join(live_contact_ids(contact, "contact_id"), "contact_id", "left_semi")
    return live.groupBy("group_id").agg(
        F.count_if(F.col("status") == ADDED).alias("added"),
        F.count_if(F.col("status") == REMOVED).alias("removed"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
    )


def group_list(group_contact: DataFrame, contact_group: DataFrame, public_only: bool = False) -> DataFrame:
    groups = active_groups(contact_group)
    if public_only:
        groups = groups.filter(F.col("visibility") == "Public Pages")
    return (
        group_contact.select("contact_id", "group_id")
        .distinct()
        .join(groups.select(F.col("id").alias("group_id"), "title"), "group_id")
        .select("contact_id", "group_id", "title")
    )


def latest_history(subscription_history: DataFrame) -> DataFrame:
    """(contact_id, group_id, date, method): each pair's latest log row by date, then id.
    Repeated deliveries of a row cannot change a maximum, so no deduplication is needed."""
    return subscription_history.groupBy("contact_id", "group_id").agg(
        F.max_by(F.struct("date", "method"), F.struct("date", "id")).alias("_h")
    ).select("contact_id", "group_id", "_h.date", "_h.method")


def contact_groups(group_contact: DataFrame, contact_group: DataFrame, subscription_history: DataFrame) -> DataFrame:
    groups = active_groups(contact_group).filter(
        ~flag("is_hidden") & F.col("saved_search_id").isNull()
    ).select(F.col("id").alias("group_id"), "title")
    prefix = (
        F.when(F.col("status") == ADDED, "in")
        .when(F.col("status") == REMOVED, "out")
        .otherwise("pending")
    )
    return (
        group_contact.select("contact_id", "group_id", "status")
        .join(groups, "group_id")
        .join(latest_history(subscription_history), ["contact_id", "group_id"], "left")
        .select("contact_id", "group_id", "title", "status", prefix.alias("prefix"), "date", "method")
    )


def contact_group_summary(group_contact: DataFrame, contact_group: DataFrame) -> DataFrame:
    """(contact_id, added_groups, first_titles): Added groups that are active and not hidden,
    with the first three trimmed titles by case-insensitive title, then group id. A contact's
    list is bounded by the fixed number of groups."""
    groups = active_groups(contact_group).filter(~flag("is_hidden")).select(
        F.col("id").alias("group_id"), F.trim("title").alias("title")
    )
    rows = (
        group_contact.filter(F.col("status") == ADDED)
        .select("contact_id", "group_id")
        .distinct()
        .join(groups, "group_id")
    )
    return rows.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("added_groups"),
        F.transform(
            F.slice(
                F.array_sort(F.collect_list(F.struct(F.lower("title").alias("k"), "group_id", "title"))),
                1,
                3,
            ),
            lambda s: s["title"],
        ).alias("first_titles"),
    )


def public_group_choices(
    principal: DataFrame,
    contact_group: DataFrame,
    group_contact: DataFrame,
    subscription_history: DataFrame,
    status: str | None = None,
    include_hidden: bool = False,
    include_smart: bool = False,
) -> DataFrame:
    """(user_id, group_id, title, status, changed_at, method): every public group for every user,
    with the user's own status and its latest change; null where the user has no row in it.

    The groups are few, so each user row is spread over them in place, without a join.
    """
    groups = active_groups(contact_group).filter(F.col("visibility") != F.lit("User and User Admin Only"))
    if not include_hidden:
        groups = groups.filter(~flag("is_hidden"))
    if not include_smart:
        groups = groups.filter(F.col("saved_search_id").isNull())
    offered = groups.agg(F.collect_list(F.struct(F.col("id").alias("group_id"), "title"))).scalar()
    users = principal.select("user_id", F.inline(offered))
    own = group_contact.join(principal.select(F.col("user_id").alias("contact_id")), "contact_id", "left_semi")
    own = own.select("contact_id", "group_id", "status")
    log = subscription_history.join(own, ["contact_id", "group_id"], "left_semi")
    own = own.join(latest_history(log), ["contact_id", "group_id"], "left").select(
        F.col("contact_id").alias("user_id"), "group_id", "status", F.col("date").alias("changed_at"), "method"
    )
    choices = users.join(own, ["user_id", "group_id"], "left")
    if status is not None:
        choices = choices.filter(F.col("status") == F.lit(status))
    return choices.select("user_id", "group_id", "title", "status", "changed_at", "method")


def _month_changes(subscription_history: DataFrame) -> DataFrame:
    """(contact_id, group_id, month, is_in, was_in): whether each contact is in a group at the end of
    every month with log rows for it, and was before.

    Of a month's rows the last one (by date, then id) decides, so rows logged late or delivered twice
    change nothing.
    """
    ends = subscription_history.groupBy("contact_id", "group_id", F.trunc("date", "month").alias("month")).agg(
        (F.max_by("status", F.struct("date", "id")) == ADDED).alias("is_in")
    )
    return ends.withColumn("was_in", F.lag("is_in", 1, False).over(Window.partitionBy("contact_id", "group_id").orderBy("month")))


def _by_month(changes: DataFrame, first: DataFrame, subscription_history: DataFrame) -> DataFrame:
    """joined, departed and members for each month from the first one of a key to the log's last one.

    changes hold joined and departed by key and month. Only they are summed, never the members.
    """
    key = [c for c in first.columns if c != "first"]
    last = subscription_history.select(F.trunc(F.max("date"), "month")).scalar()
    calendar = first.select(*key, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    months = calendar.join(changes, [*key, "month"], "left").fillna(0, ["joined", "departed"])
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("members", F.sum(F.col("joined") - F.col("departed")).over(so_far))


def _counted() -> tuple[Column, Column]:
    is_in, was_in = F.col("is_in"), F.col("was_in")
    return F.count_if(is_in & ~was_in).alias("joined"), F.count_if(~is_in & was_in).alias("departed")


def group_size_history(subscription_history: DataFrame) -> DataFrame:
    """(group_id, month, members, joined, departed): the size of every group at each month's end, from
    its first month in the log on. Joining and leaving within a month counts as neither."""
    changes = _month_changes(subscription_history).groupBy("group_id", "month").agg(*_counted())
    first = changes.groupBy("group_id").agg(F.min("month").alias("first"))
    return _by_month(changes, first, subscription_history).select("group_id", "month", "members", "joined", "departed")


def subscription_cohorts(subscription_history: DataFrame) -> DataFrame:
    """(group_id, cohort, month, joined, members): of the contacts first Added to a group in one month
    (their cohort), how many are members at that month's end and each later one."""
    added = subscription_history.filter(F.col("status") == ADDED)
    cohorts = added.groupBy("contact_id", "group_id").agg(F.trunc(F.min("date"), "month").alias("cohort"))
    key = ["group_id", "cohort"]
    changes = _month_changes(subscription_history).join(cohorts, ["contact_id", "group_id"]).groupBy(*key, "month").agg(*_counted())
    sizes = cohorts.groupBy(*key).agg(F.count("*").alias("size"), F.first("cohort").alias("first"))
    months = _by_month(changes, sizes.select(*key, "first"), subscription_history)
    return months.join(sizes, key).select(*key, "month", F.col("size").alias("joined"), "members")


def last_added_date(group_contact: DataFrame, subscription_history: DataFrame) -> DataFrame:
    added = (
        subscription_history.filter(F.col("status") == ADDED)
        .groupBy("contact_id", "group_id")
        .agg(F.max_by("date", "id").alias("date_added"))
    )
    return (
        group_contact.filter(F.col("status") == REMOVED)
        .select("contact_id", "group_id")
        .join(added, ["contact_id", "group_id"], "left")
    )


def membership_detail(group_contact: DataFrame, subscription_history: DataFrame, method: str = "Email") -> DataFrame:
    newest = (
        subscription_history.filter(F.col("method") == F.lit(method))
        .groupBy("contact_id", "group_id")
        .agg(F.max_by(F.struct("id", "status", "date"), "id").alias("_h"))
    )
    return group_contact.select("contact_id", "group_id", "status").join(
        newest, ["contact_id", "group_id"]
    ).select(
        "contact_id", "group_id", "status",
        F.col("_h.id").alias("history_id"), F.col("_h.status").alias("history_status"),
        F.col("_h.date").alias("date"),
    )


def group_hierarchy(contact_group: DataFrame) -> DataFrame:
    """(path, group_id, depth, title): one row per path from a top-level group down the nesting.

    Grown one level per round over the small group table; a path never revisits a group, so
    cycles end it, and groups reachable only through a cycle never appear. Parents that are null or
    unknown don't count: a group with no others is a top-level group.
    """
    groups = contact_group.select("id", F.trim("title").alias("title"), "parents")
    child = groups.select(F.col("id").alias("child"), F.explode("parents").alias("parent")).join(
        groups.select(F.col("id").alias("parent")), "parent", "left_semi"
    ).distinct()
    top = groups.join(child.select(F.col("child").alias("id")), "id", "left_anti").select(
        F.array("id").alias("path"), F.col("id").alias("group_id")
    )
    level = top
    levels = [top]
    while True:
        nxt = (
            level.join(child, level["group_id"] == child["parent"])
            .filter(~F.array_contains("path", F.col("child")))
            .select(F.concat("path", F.array("child")).alias("path"), F.col("child").alias("group_id"))
        )
        level = cut_lineage(nxt)
        if level.isEmpty():
            break
        levels.append(level)
    paths = levels[0]
    for lv in levels[1:]:
        paths = paths.unionByName(lv)
    return paths.join(groups.select(F.col("id").alias("group_id"), "title"), "group_id").select(
        "path", "group_id", (F.size("path") - 1).alias("depth"), "title"
    )


def set_group_status(
    group_contact: DataFrame,
    subscription_history: DataFrame,
    changes: DataFrame,
    method: str,
    at: Column,
    tracking: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply status changes (contact_id, group_id, status) and log one history row for each.

    Returns the new group_contact table (existing rows change status in place, new rows are
    numbered after the largest stored id, status Deleted removes the row) and the new history
    rows, numbered after the largest stored history id.
    """
    key = ["group_id", "contact_id"]
    changes = changes.select("contact_id", F.col("group_id").cast("bigint"), "status").dropDuplicates(key)
    kept = changes.filter(F.col("status") != F.lit(DELETED))
    existing = group_contact.select("id", *key).join(kept, key)
    fresh = number_rows(
        kept.join(group_contact.select(*key), key, "left_anti"), key, "id", max_id(group_contact) + 1
    )
    new_gc = upsert(
        group_contact.join(changes.filter(F.col("status") == F.lit(DELETED)).select(*key), key, "left_anti"),
        existing.unionByName(fresh.select(*existing.columns)),
        key,
    )
    log = number_rows(changes, key, "id", max_id(subscription_history) + 1).select(
        "id", "contact_id", "group_id",
        at.cast("timestamp_ntz").alias("date"),
        F.lit(method).alias("method"),
        "status",
        F.lit(tracking).cast("string").alias("tracking"),
    )
    return new_gc, log


def group_add_changes(group_contact: DataFrame, members: DataFrame, group_id: int, status: str) -> DataFrame:
    """Contacts of a set that do not already hold the status in the group."""
    same = group_contact.filter((F.col("group_id") == F.lit(group_id)) & (F.col("status") == F.lit(status)))
    return members.select("contact_id").distinct().join(same.select("contact_id"), "contact_id", "left_anti")


def group_add_summary(members: DataFrame, added: DataFrame) -> DataFrame:
    total = members.select(F.count_distinct("contact_id")).scalar()
    n = added.select(F.count(F.lit(1))).scalar()
    return members.sparkSession.range(1).select(
        total.cast("bigint").alias("total"), n.cast("bigint").alias("added"), (total - n).cast("bigint").alias("not_added")
    )


def group_remove_summary(
    group_contact: DataFrame, contact_group: DataFrame, members: DataFrame, group_id: int, status: str
) -> DataFrame:
    """total, removed (had a row before, or every contact of a smart group), not_removed.
    Deleted rows count in neither tally."""
    m = members.select("contact_id").distinct()
    had = m.join(
        group_contact.filter(F.col("group_id") == F.lit(group_id)).select("contact_id"), "contact_id", "left_semi"
    )
    smart = contact_group.filter((F.col("id") == F.lit(group_id)) & F.col("saved_search_id").isNotNull())
    total = m.select(F.count(F.lit(1))).scalar()
    is_smart = smart.select(F.count(F.lit(1)) > 0).scalar()
    had_n = had.select(F.count(F.lit(1))).scalar()
    removed = F.when(F.lit(status == DELETED), F.lit(0)).when(is_smart, total).otherwise(had_n)
    not_removed = F.when(F.lit(status == DELETED), F.lit(0)).otherwise(total - removed)
    return members.sparkSession.range(1).select(
        total.cast("bigint").alias("total"),
        removed.cast("bigint").alias("removed"),
        not_removed.cast("bigint").alias("not_removed"),
    )


def group_sync_plan(
    wanted: DataFrame, group_contact: DataFrame, contact_group: DataFrame, public_only: bool = False
) -> DataFrame:
    """(contact_id, group_id, action) bringing each contact of `wanted` (contact_id, group_id)
    in line: 'add' for wanted groups it is not Added to, 'remove' for Added groups it no longer
    wants. Only active (optionally public) groups count; hidden and smart groups are never removed."""
    groups = active_groups(contact_group)
    if public_only:
        groups = groups.filter(F.col("visibility") == "Public Pages")
    g = groups.select(F.col("id").alias("group_id"), "is_hidden", "saved_search_id")
    scope = wanted.select("contact_id").distinct()
    want = wanted.select("contact_id", "group_id").distinct().join(g, "group_id", "left_semi")
    have = (
        group_contact.filter(F.col("status") == ADDED)
        .select("contact_id", "group_id")
        .join(scope, "contact_id", "left_semi")
        .join(g, "group_id")
    )
    add = want.join(have, ["contact_id", "group_id"], "left_anti").select(
        "contact_id", "group_id", F.lit("add").alias("action")
    )
    remove = (
        have.filter(~flag("is_hidden") & F.col("saved_search_id").isNull())
        .select("contact_id", "group_id")
        .join(want, ["contact_id", "group_id"], "left_anti")
        .select("contact_id", "group_id", F.lit("remove").alias("action"))
    )
    return add.unionByName(remove)
