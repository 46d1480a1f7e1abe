"""Access jobs: arcs, reach sets, decisions, allow lists, the access cache and filtered counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate import DEFAULT_AS_OF
from relgate.functions.predicates import VIEW
from relgate.operators import access as acc
from relgate.operators import access_conflicts as conflicts
from relgate.operators import access_paths as paths
from relgate.operators import graph
from relgate.operators.contact_details import primary_rows, user_contacts, with_details
from relgate.session import cut_lineage, scratch_path
from relgate.sources.snapshots import write_snapshot
from relgate.sources.tables import Tables


def permissioned(t: Tables) -> DataFrame:
    """The active, flagged relationships, materialized once per catalog: every arc set of a
    job is derived from them, so the relationship table is scanned once."""
    return t.memo("permissioned", lambda: cut_lineage(graph.permissioned_relationships(t.relationship)))


def _arcs(t: Tables, as_of) -> DataFrame:
    return graph.permission_arcs(permissioned(t), t.contact, as_of)


def reach_sets(t: Tables, as_of=DEFAULT_AS_OF, second_degree: bool = False) -> DataFrame:
    """The access set each user's filter uses: inherited, or transitive with second_degree."""
    arcs = _arcs(t, as_of)
    direct = graph.direct_access(t.principal, arcs)
    if second_degree:
        return graph.transitive_access(direct, arcs, t.contact)
    return graph.inherited_access(direct, arcs, t.contact)


def permission_arcs(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct directed access arcs (src, dst, can_edit) of the relationships live at as_of."""
    return _arcs(Tables(spark, path), as_of)


def direct_access(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(user_id, contact_id): contacts granted to each user by one live relationship."""
    t = Tables(spark, path)
    return graph.direct_access(t.principal, _arcs(t, as_of))


def inherited_access(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(user_id, contact_id): direct grants plus one hop through live intermediaries."""
    return reach_sets(Tables(spark, path), as_of, second_degree=False)


def transitive_access(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, max_rounds: int = 1000
) -> DataFrame:
    """(user_id, contact_id): everything reachable through chains of live arcs."""
    t = Tables(spark, path)
    arcs = _arcs(t, as_of)
    return graph.transitive_access(graph.direct_access(t.principal, arcs), arcs, t.contact, max_rounds)


def access_paths(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, max_rounds: int = 1000) -> DataFrame:
    """(user_id, contact_id, hops, via_contact_id, relationship_id): the shortest chain of
    relationships behind everything a user can reach."""
    t = Tables(spark, path)
    return paths.access_paths(t.principal, t.relationship, t.contact, as_of, max_rounds)


def access_calendar(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """(user_id, contact_id, change_date, change): contacts each user gains or loses, day by day."""
    t = Tables(spark, path)
    return paths.access_calendar(t.principal, permissioned(t), t.contact, as_of, days)


def relationship_impact(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(relationship_id, lost_grants, lost_users): the access that rests on each relationship alone."""
    t = Tables(spark, path)
    return paths.relationship_impact(t.principal, t.relationship, t.contact, as_of)


def relationship_allow_list(spark: SparkSession, path: str, second_degree: bool = False) -> DataFrame:
    """(user_id, contact_id) reachable over active edit relationships, dates ignored."""
    t = Tables(spark, path)
    return graph.relationship_allow_list(t.principal, permissioned(t), t.contact, second_degree)


def access_decision(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, second_degree: bool = False, strict: bool = False
) -> DataFrame:
    """(user_id, contact_id, operation, allowed) for each user against itself and related contacts.

    strict=True grants less than the default rules: relationship dates are checked on every
    hop, Edit passes only along edit arcs (in either direction), and nothing beyond the user's
    access set is granted.
    """
    t = Tables(spark, path)
    reach = reach_sets(t, as_of, second_degree)
    if not strict:
        return acc.access_decision(
            t.principal, t.relationship, t.contact, reach, second_degree, permissioned=permissioned(t)
        )
    from relgate.functions.predicates import live_at

    arcs = _arcs(t, as_of)
    edit_arcs = arcs.filter("can_edit")
    edit_direct = graph.direct_access(t.principal, edit_arcs)
    edit_reach = (
        graph.transitive_access(edit_direct, edit_arcs, t.contact)
        if second_degree
        else graph.inherited_access(edit_direct, edit_arcs, t.contact)
    )
    return acc.access_decision(
        t.principal, t.relationship, t.contact, reach, second_degree,
        permissioned=permissioned(t).filter(live_at(as_of)), strict_edit_reach=edit_reach,
    )


def access_rule_conflicts(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, second_degree: bool = False
) -> DataFrame:
    """(user_id, contact_id, operation, granted_by): live contacts that a user finds in searches but may
    not open ('search'), or may open but never finds ('record')."""
    t = Tables(spark, path)
    reach = cut_lineage(reach_sets(t, as_of, second_degree))
    search = acc.acl_cache(t.principal, reach).join(graph.live_contact_ids(t.contact, "contact_id"), "contact_id", "left_semi")
    record = conflicts.record_grants(t.principal, permissioned(t), t.contact, reach, second_degree)
    return conflicts.rule_conflicts(search, record)


def allow_list(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, operation, contact_id): the candidates each user may act on, in bulk."""
    t = Tables(spark, path)
    return acc.allow_list(t.principal, t.relationship, t.contact, permissioned(t))


def visible_membership_counts(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, second_degree: bool = False
) -> DataFrame:
    """(user_id, operation, visible_rows): membership rows an access-filtered query returns."""
    t = Tables(spark, path)
    return acc.visible_row_counts(t.principal, t.membership, reach_sets(t, as_of, second_degree))


def build_acl_cache(t: Tables, as_of=DEFAULT_AS_OF, second_degree: bool = False) -> DataFrame:
    return acc.acl_cache(t.principal, reach_sets(t, as_of, second_degree))


def acl_cache_refresh(
    spark: SparkSession,
    path: str,
    as_of=DEFAULT_AS_OF,
    second_degree: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """(user_id, contact_id, operation): the stored access cache for all users.

    In out_dir (a fresh folder unless given), the cache is written as a new snapshot of table acl_contact_cache that
    replaces the previous one as a whole; a restarted run writes a fresh version.
    """
    t = Tables(spark, path, out_dir)
    cache = build_acl_cache(t, as_of, second_degree)
    return write_snapshot(cache, out_dir or scratch_path(spark, "snapshots"), "acl_contact_cache")


def user_contact_export(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, second_degree: bool = False, user_id: int | None = None
) -> DataFrame:
    """(user_id, contact_id, may_edit, display_name, email, phone, city): the contacts each user may
    see, with their details. Users who may see all contacts are only exported when named."""
    t = Tables(spark, path)
    seen = user_contacts(t.principal, t.contact, build_acl_cache(t, as_of, second_degree), user_id)
    details = [primary_rows(t.email, email="email"), primary_rows(t.phone, phone="phone"), primary_rows(t.address, city="city")]
    return with_details(seen, "contact_id", *details).select(
        "user_id", "contact_id", "may_edit", "display_name", "email", "phone", "city"
    )


def _view_cache(t: Tables) -> DataFrame:
    return build_acl_cache(t).filter(F.col("operation") == F.lit(VIEW))


def acl_cache_filter(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, visible_relationships): relationships whose both ends pass the View cache."""
    t = Tables(spark, path)
    return acc.cache_filtered_relationship_counts(t.principal, t.relationship, t.contact, _view_cache(t))


def acl_cache_subquery_filter(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, visible_emails): e-mail rows whose contact is in the user's View cache."""
    t = Tables(spark, path)
    return acc.cache_subquery_counts(t.principal, t.email, _view_cache(t), "visible_emails")


def permissioned_contacts(
    spark: SparkSession,
    path: str,
    as_of=DEFAULT_AS_OF,
    relationship_type_id=None,
    contact_type=None,
    name=None,
) -> DataFrame:
    """(contact_id, permissioned_id, sort_name): live contacts each contact may edit."""
    t = Tables(spark, path)
    return acc.permissioned_contacts(
        t.relationship, t.contact, t.relationship_type, as_of, relationship_type_id, contact_type, name
    )


def acl_grant_changes(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(user_id, contact_id, operation, change): cache grants the batch of relationship
    requests adds or removes. Only users the changed arcs can affect are recomputed."""
    from relgate.operators import requests as req

    t = Tables(spark, path)
    before = cut_lineage(build_acl_cache(t, as_of))
    decided = req.outcomes(t.relationship_request, t.relationship, t.relationship_type, t.contact)
    after_rel = cut_lineage(req.upsert_relationships(t.relationship, req.written_rows(decided, t.relationship_type)))
    after = acc.refreshed_cache(t.principal, t.contact, t.relationship, after_rel, before, as_of)
    return cache_diff(before, after)


def cache_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    key = ["user_id", "contact_id", "operation"]
    added = after.join(before, key, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(after, key, "left_anti").withColumn("change", F.lit("removed"))
    return added.select(*key, "change").unionByName(removed.select(*key, "change"))


def strict_access_decision(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The access decision under the strict rules (see access_decision)."""
    return access_decision(spark, path, as_of, strict=True)
