"""Access decisions, allow lists, the stored access cache and access-filtered counts.

Users holding a global capability are split off before any join with contacts, so a job never
expands users x contacts; their answers are a scalar (a total) attached to each such user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import (
    ACCESS_DELETED,
    EDIT,
    EDIT_ALL,
    EDIT_ASSIGNED,
    EDIT_MY_CONTACT,
    VIEW,
    VIEW_ALL,
    VIEW_MY_CONTACT,
    assigned_for,
    flag,
    global_for,
    has_cap,
    is_true,
    not_ended,
    operations,
)
from relgate.operators.graph import (
    direct_access,
    inherited_access,
    pairs_joined_by_two_path,
    permission_arcs,
    relationship_allow_list,
)


def related_candidates(principal: DataFrame, relationship: DataFrame, contact: DataFrame) -> DataFrame:
    """(user_id, contact_id, is_deleted): each user with itself and every existing contact that
    shares any relationship with it, whatever the relationship's state."""
    users = principal.select("user_id")
    ends = relationship.select(
        F.inline(
            F.array(
                F.struct(F.col("contact_id_a").alias("user_id"), F.col("contact_id_b").alias("contact_id")),
                F.struct(F.col("contact_id_b").alias("user_id"), F.col("contact_id_a").alias("contact_id")),
            )
        )
    ).join(users, "user_id", "left_semi")
    pairs = ends.unionByName(users.select("user_id", F.col("user_id").alias("contact_id"))).distinct()
    state = contact.select(F.col("id").alias("contact_id"), "is_deleted")
    return pairs.join(state, "contact_id").select("user_id", "contact_id", "is_deleted")


def decision_arcs(relationship: DataFrame) -> DataFrame:
    """Arcs (s, c, op) of active relationships, dates ignored, for the last rule of a decision:
    Edit needs the a->b edit flag; View takes either flag in either direction."""
    rel = relationship.filter(is_true("is_active")).select(
        "contact_id_a", "contact_id_b",
        "is_permission_a_b", "is_permission_a_b_v", "is_permission_b_a", "is_permission_b_a_v",
    )
    arcs = rel.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("contact_id_a").alias("s"), F.col("contact_id_b").alias("c"),
                    F.lit(EDIT).alias("op"), flag("is_permission_a_b").alias("on"),
                ),
                F.struct(
                    F.col("contact_id_a").alias("s"), F.col("contact_id_b").alias("c"),
                    F.lit(VIEW).alias("op"),
                    (flag("is_permission_a_b") | flag("is_permission_a_b_v")).alias("on"),
                ),
                F.struct(
                    F.col("contact_id_b").alias("s"), F.col("contact_id_a").alias("c"),
                    F.lit(VIEW).alias("op"),
                    (flag("is_permission_b_a") | flag("is_permission_b_a_v")).alias("on"),
                ),
            )
        )
    )
    return arcs.filter("on").select("s", "c", "op").distinct()


def access_decision(
    principal: DataFrame,
    relationship: DataFrame,
    contact: DataFrame,
    reach: DataFrame,
    second_degree: bool = False,
    heavy_threshold: int = 16,
    permissioned: DataFrame | None = None,
    strict_edit_reach: DataFrame | None = None,
) -> DataFrame:
    """Allow or deny View and Edit for each user against itself and each related contact.

    `reach` is the user's access set (inherited, or transitive with second_degree). Rules, the
    first match deciding: own record with the matching my-contact capability; deleted target
    with access-deleted; edit-all, or view-all on View; Edit without edit-assigned is denied;
    target in the relationship allow list; a live target with an active relationship (dates
    ignored) from the user or its access set carrying the operation's flag; otherwise deny.
    `permissioned` (the active, flagged relationships) may be passed already materialized;
    candidates always come from every relationship.

    Strict mode (strict_edit_reach given): the last rule allows View only for targets in the
    user's access set `reach` and Edit only for targets in `strict_edit_reach` (the access set
    grown over edit arcs alone); nothing one hop beyond the access set is granted. The caller
    passes date-checked relationships as `permissioned` so the allow list checks every hop.
    """
    flagged = permissioned if permissioned is not None else relationship
    caps = principal.select("user_id", "capabilities")
    cand = related_candidates(principal, relationship, contact).withColumn("operation", operations())

    allow5 = relationship_allow_list(principal, flagged, contact, second_degree).select(
        "user_id", "contact_id", F.lit(True).alias("_r5")
    )
    start = reach.select(F.col("user_id").alias("u"), F.col("contact_id").alias("s")).unionByName(
        principal.select(F.col("user_id").alias("u"), F.col("user_id").alias("s"))
    ).distinct()
    live_pairs = cand.filter(F.col("is_deleted") == F.lit(False)).select(
        F.col("user_id").alias("u"), F.col("contact_id").alias("c"), F.col("operation").alias("op")
    )
    if strict_edit_reach is None:
        allow6 = pairs_joined_by_two_path(
            start, decision_arcs(flagged), live_pairs, heavy_threshold
        ).select(
            F.col("u").alias("user_id"), F.col("c").alias("contact_id"),
            F.col("op").alias("operation"), F.lit(True).alias("_r6"),
        )
    else:
        allow6 = (
            reach.select("user_id", "contact_id", F.lit(VIEW).alias("operation"))
            .unionByName(strict_edit_reach.select("user_id", "contact_id", F.lit(EDIT).alias("operation")))
            .distinct()
            .withColumn("_r6", F.lit(True))
        )

    d = (
        cand.join(caps, "user_id")
        .join(allow5, ["user_id", "contact_id"], "left")
        .join(allow6, ["user_id", "contact_id", "operation"], "left")
    )
    op = F.col("operation")
    is_view = op == F.lit(VIEW)
    own = (F.col("contact_id") == F.col("user_id")) & (
        (is_view & has_cap(VIEW_MY_CONTACT)) | (~is_view & has_cap(EDIT_MY_CONTACT))
    )
    allowed = (
        F.when(own, True)
        .when(F.col("is_deleted") & has_cap(ACCESS_DELETED), True)
        .when(global_for(op), True)
        .when(~is_view & ~has_cap(EDIT_ASSIGNED), False)
        .when(F.coalesce(F.col("_r5"), F.lit(False)), True)
        .when(F.coalesce(F.col("_r6"), F.lit(False)) & ~F.col("is_deleted"), True)
        .otherwise(False)
    )
    return d.select("user_id", "contact_id", "operation", allowed.alias("allowed"))


def allow_list(
    principal: DataFrame, relationship: DataFrame, contact: DataFrame, permissioned: DataFrame | None = None
) -> DataFrame:
    """(user_id, operation, contact_id) each user may act on among its candidates.

    Global users get every candidate (deleted ones only with access-deleted). Others get
    themselves, plus the one-hop relationship allow list when they hold edit-assigned.
    """
    caps = principal.select("user_id", "capabilities")
    cand = related_candidates(principal, relationship, contact).withColumn("operation", operations())
    cand = cand.join(caps, "user_id")
    op = F.col("operation")
    globals_ = cand.filter(global_for(op)).filter(
        ~F.col("is_deleted") | has_cap(ACCESS_DELETED)
    ).select("user_id", "operation", "contact_id")
    rest = principal.select("user_id", "capabilities").withColumn("operation", operations()).filter(
        ~global_for(F.col("operation"))
    )
    selves = rest.select("user_id", "operation", F.col("user_id").alias("contact_id"))
    editors = rest.filter(has_cap(EDIT_ASSIGNED)).select("user_id", "operation")
    # One-hop allow-list targets always share a relationship with the user, so they are
    # candidates already.
    assigned = (
        relationship_allow_list(principal, permissioned if permissioned is not None else relationship, contact, False)
        .join(editors, "user_id")
        .select("user_id", "operation", "contact_id")
    )
    return globals_.unionByName(selves).unionByName(assigned).distinct()


def acl_cache(principal: DataFrame, reach: DataFrame) -> DataFrame:
    """The stored access cache (user_id, contact_id, operation) for users without a global grant.

    Per operation: the user's access set when it holds edit-assigned (or view-assigned on View);
    itself when it holds edit-my-contact (or view-my-contact on View). A view-only relationship
    thus also grants Edit, as in the access filter the cache serves.
    """
    ops = principal.select("user_id", "capabilities").withColumn("operation", operations())
    ops = ops.filter(~global_for(F.col("operation")))
    op = F.col("operation")
    assigned = ops.filter(assigned_for(op)).select("user_id", "operation")
    from_reach = reach.select("user_id", "contact_id").join(assigned, "user_id")
    own = ops.filter(
        has_cap(EDIT_MY_CONTACT) | ((op == F.lit(VIEW)) & has_cap(VIEW_MY_CONTACT))
    ).select("user_id", F.col("user_id").alias("contact_id"), "operation")
    return from_reach.select("user_id", "contact_id", "operation").unionByName(own).distinct()


def _count_per_user_or_total(
    principal: DataFrame, per_user: DataFrame, total: DataFrame, is_global, name: str
) -> DataFrame:
    """One row per user: the scalar total for global users, else its own count (zero if none)."""
    users = principal.select("user_id", is_global.alias("_global"))
    out = users.join(per_user, "user_id", "left").select(
        "user_id",
        F.when(F.col("_global"), total.scalar())
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)))
        .cast("bigint")
        .alias(name),
    )
    return out


def visible_row_counts(
    principal: DataFrame, rows: DataFrame, reach: DataFrame, contact_col: str = "contact_id"
) -> DataFrame:
    """(user_id, operation, visible_rows): rows of a contact-keyed table each user's access
    filter returns. Rows are pre-counted per contact before meeting the access sets."""
    per_contact = rows.groupBy(F.col(contact_col).alias("contact_id")).agg(F.count(F.lit(1)).alias("_rows"))
    total = rows.select(F.count(F.lit(1)))
    per_user = (
        reach.select("user_id", "contact_id")
        .join(per_contact, "contact_id")
        .groupBy("user_id")
        .agg(F.sum("_rows").alias("_n"))
    )
    ops = principal.select("user_id", "capabilities").withColumn("operation", operations())
    op = F.col("operation")
    return ops.join(per_user, "user_id", "left").select(
        "user_id",
        "operation",
        F.when(global_for(op), total.scalar())
        .when(assigned_for(op), F.coalesce(F.col("_n"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("visible_rows"),
    )


def any_global(caps: str = "capabilities"):
    return has_cap(VIEW_ALL, caps) | has_cap(EDIT_ALL, caps)


def cache_filtered_relationship_counts(
    principal: DataFrame,
    relationship: DataFrame,
    contact: DataFrame,
    view_cache: DataFrame,
    heavy_threshold: int = 10_000,
) -> DataFrame:
    """(user_id, visible_relationships): relationships whose two ends both pass the user's
    View cache and are not deleted; global users count every relationship with live ends.

    Each user's cache meets a relationship from its lighter end: relationships whose a side
    has more than heavy_threshold relationships are reached from the b side, so a hub contact
    in many caches is never expanded into all of its relationships per user.
    """
    live = contact.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias("contact_id"))
    cache = view_cache.select("user_id", "contact_id").join(live, "contact_id", "left_semi")
    rel = relationship.select("id", "contact_id_a", "contact_id_b")
    total = (
        rel.join(live.withColumnRenamed("contact_id", "contact_id_a"), "contact_id_a", "left_semi")
        .join(live.withColumnRenamed("contact_id", "contact_id_b"), "contact_id_b", "left_semi")
        .select(F.count(F.lit(1)))
    )
    degree = rel.groupBy("contact_id_a").agg((F.count(F.lit(1)) > F.lit(heavy_threshold)).alias("_heavy"))
    marked = rel.join(degree, "contact_id_a")
    cache_a = cache.withColumnRenamed("contact_id", "contact_id_a")
    cache_b = cache.withColumnRenamed("contact_id", "contact_id_b")
    from_a = (
        cache_a.join(marked.filter(~F.col("_heavy")), "contact_id_a")
        .join(cache_b, ["user_id", "contact_id_b"], "left_semi")
        .select("user_id", "id")
    )
    from_b = (
        cache_b.join(marked.filter(F.col("_heavy")), "contact_id_b")
        .join(cache_a, ["user_id", "contact_id_a"], "left_semi")
        .select("user_id", "id")
    )
    per_user = from_a.unionByName(from_b).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return _count_per_user_or_total(principal, per_user, total, any_global(), "visible_relationships")


def cache_subquery_counts(
    principal: DataFrame, rows: DataFrame, view_cache: DataFrame, name: str
) -> DataFrame:
    """(user_id, name): rows whose contact_id is in the user's View cache, without a deletion
    test; global users count every row."""
    per_contact = rows.groupBy("contact_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = rows.select(F.count(F.lit(1)))
    per_user = (
        view_cache.select("user_id", "contact_id")
        .join(per_contact, "contact_id")
        .groupBy("user_id")
        .agg(F.sum("_rows").alias("_n"))
    )
    return _count_per_user_or_total(principal, per_user, total, any_global(), name)


def permissioned_contacts(
    relationship: DataFrame,
    contact: DataFrame,
    relationship_type: DataFrame,
    as_of,
    relationship_type_id=None,
    contact_type=None,
    name=None,
) -> DataFrame:
    """(contact_id, permissioned_id, sort_name): live b contacts that a may edit through
    active, unended a->b edit relationships; start dates are ignored."""
    rel = relationship.filter(is_true("is_active") & is_true("is_permission_a_b") & not_ended(as_of))
    if relationship_type_id is not None:
        rel = rel.filter(F.col("relationship_type_id") == F.lit(relationship_type_id))
    if contact_type is not None:
        types = relationship_type.filter(F.col("contact_type_b") == F.lit(contact_type)).select(
            F.col("id").alias("relationship_type_id")
        )
        rel = rel.join(types, "relationship_type_id", "left_semi")
    b = contact.filter(F.col("is_deleted") == F.lit(False)).select(
        F.col("id").alias("contact_id_b"), "sort_name"
    )
    if name:
        b = b.filter(F.lower(F.col("sort_name")).contains(name.lower()))
    return (
        rel.select("contact_id_a", "contact_id_b")
        .join(b, "contact_id_b")
        .select(
            F.col("contact_id_a").alias("contact_id"),
            F.col("contact_id_b").alias("permissioned_id"),
            "sort_name",
        )
        .dropDuplicates(["contact_id", "permissioned_id"])
    )


def _user_caps(principal: DataFrame, user_id: int) -> DataFrame:
    return principal.filter(F.col("user_id") == F.lit(user_id)).select("capabilities")


def acl_row_filter(
    rows: DataFrame,
    principal: DataFrame,
    reach: DataFrame,
    user_id: int,
    operation: str = VIEW,
    contact_col: str = "contact_id",
    existing=None,
) -> DataFrame:
    """The rows of a contact-keyed table one user's access filter returns.

    Global users (edit-all, or view-all on View) get every row; users with assigned access get
    rows whose contact is in their access set, or that match an `existing` access predicate
    (a boolean Column) when one is given; everyone else gets none.
    """
    caps = _user_caps(principal, user_id)
    is_global = caps.select(F.coalesce(F.max(global_for(F.lit(operation)).cast("int")), F.lit(0)) > 0).scalar()
    assigned = caps.select(F.coalesce(F.max(assigned_for(F.lit(operation)).cast("int")), F.lit(0)) > 0).scalar()
    mine = reach.filter(F.col("user_id") == F.lit(user_id)).select(
        F.col("contact_id").alias(contact_col), F.lit(True).alias("_reach")
    ).distinct()
    marked = rows.join(mine, contact_col, "left")
    granted = F.coalesce(F.col("_reach"), F.lit(False))
    if existing is not None:
        granted = granted | F.coalesce(existing, F.lit(False))
    return marked.filter(is_global | (assigned & granted)).drop("_reach")


def acl_join_filter(
    rows: DataFrame,
    principal: DataFrame,
    cache: DataFrame,
    contact: DataFrame,
    user_id: int,
    contact_cols: list[str],
    operation: str = VIEW,
) -> DataFrame:
    """Rows whose every contact column is in the user's cached grants for the operation and
    names a live contact; global viewers get the deletion test only."""
    caps = _user_caps(principal, user_id)
    is_global = caps.select(F.coalesce(F.max(any_global().cast("int")), F.lit(0)) > 0).scalar()
    live = contact.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias("_c"))
    mine = cache.filter((F.col("user_id") == F.lit(user_id)) & (F.col("operation") == F.lit(operation))).select(
        F.col("contact_id").alias("_c")
    ).join(live, "_c", "left_semi")
    out = rows
    for col in contact_cols:
        allowed = live.select(F.col("_c").alias(col), F.lit(True).alias("_live")).join(
            mine.select(F.col("_c").alias(col), F.lit(True).alias("_cached")), col, "left"
        )
        out = out.join(allowed, col).filter(is_global | F.coalesce(F.col("_cached"), F.lit(False))).drop(
            "_live", "_cached"
        )
    return out


def acl_subquery_filter(
    rows: DataFrame,
    principal: DataFrame,
    cache: DataFrame,
    user_id: int,
    contact_col: str = "contact_id",
    operation: str = VIEW,
) -> DataFrame:
    """Rows whose contact is among the user's cached grants, without a deletion test; global
    viewers are not filtered."""
    caps = _user_caps(principal, user_id)
    is_global = caps.select(F.coalesce(F.max(any_global().cast("int")), F.lit(0)) > 0).scalar()
    mine = cache.filter((F.col("user_id") == F.lit(user_id)) & (F.col("operation") == F.lit(operation))).select(
        F.col("contact_id").alias(contact_col), F.lit(True).alias("_cached")
    ).distinct()
    return rows.join(mine, contact_col, "left").filter(is_global | F.coalesce(F.col("_cached"), F.lit(False))).drop(
        "_cached"
    )


def fill_acl_cache(existing: DataFrame, computed: DataFrame, force: bool = False) -> DataFrame:
    """Add computed grants (user_id, contact_id, operation) to a stored cache.

    Without force, a user who already has rows for an operation keeps them and gets nothing
    new for that operation; each operation is filled on its own. With force, every missing
    grant is added. Repeated grants are never stored twice.
    """
    key = ["user_id", "contact_id", "operation"]
    new = computed.select(*key).join(existing.select(*key), key, "left_anti")
    if not force:
        filled = existing.select("user_id", "operation").distinct()
        new = new.join(filled, ["user_id", "operation"], "left_anti")
    return existing.select(*key).unionByName(new.distinct())


def refreshed_cache(
    principal: DataFrame,
    contact: DataFrame,
    old_rel: DataFrame,
    new_rel: DataFrame,
    old_cache: DataFrame,
    as_of,
) -> DataFrame:
    """The access cache (one-hop inherited access) after relationships change from old_rel to
    new_rel.

    Only users whose access set can differ are recomputed: the sources of arcs that appeared or
    vanished, and the users holding such a source in their direct set. Every other user keeps
    its cached rows.
    """
    old_arcs = permission_arcs(old_rel, contact, as_of).select("src", "dst")
    new_arcs = permission_arcs(new_rel, contact, as_of)
    changed = (
        old_arcs.join(new_arcs.select("src", "dst"), ["src", "dst"], "left_anti")
        .unionByName(new_arcs.select("src", "dst").join(old_arcs, ["src", "dst"], "left_anti"))
        .select(F.col("src").alias("contact_id"))
        .distinct()
    )
    direct = direct_access(principal, new_arcs)
    users = principal.select("user_id")
    affected = (
        users.join(changed.select(F.col("contact_id").alias("user_id")), "user_id", "left_semi")
        .unionByName(direct.join(changed, "contact_id", "left_semi").select("user_id"))
        .distinct()
    )
    reach = inherited_access(direct.join(affected, "user_id", "left_semi"), new_arcs, contact)
    fresh = acl_cache(principal.join(affected, "user_id", "left_semi"), reach)
    return old_cache.select("user_id", "contact_id", "operation").join(affected, "user_id", "left_anti").unionByName(fresh)
