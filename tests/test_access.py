import pytest

from relgate.operators import graph
from relgate.plans import access, access_sql
from tests.oracle import assert_same

CASES = [
    (access.permission_arcs, access_sql.PERMISSION_ARCS_SQL),
    (access.direct_access, access_sql.DIRECT_ACCESS_SQL),
    (access.inherited_access, access_sql.INHERITED_ACCESS_SQL),
    (access.transitive_access, access_sql.TRANSITIVE_ACCESS_SQL),
    (access.relationship_allow_list, access_sql.RELATIONSHIP_ALLOW_LIST_SQL),
    (access.access_decision, access_sql.ACCESS_DECISION_SQL),
    (access.allow_list, access_sql.ALLOW_LIST_SQL),
    (access.visible_membership_counts, access_sql.VISIBLE_MEMBERSHIP_COUNTS_SQL),
    (access.acl_cache_refresh, access_sql.ACL_CACHE_REFRESH_SQL),
    (access.acl_cache_filter, access_sql.ACL_CACHE_FILTER_SQL),
    (access.acl_cache_subquery_filter, access_sql.ACL_CACHE_SUBQUERY_FILTER_SQL),
    (access.permissioned_contacts, access_sql.PERMISSIONED_CONTACTS_SQL),
    (access.access_paths, access_sql.ACCESS_PATHS_SQL),
    (access.access_calendar, access_sql.ACCESS_CALENDAR_SQL),
    (access.user_contact_export, access_sql.USER_CONTACT_EXPORT_SQL),
    (access.relationship_impact, access_sql.RELATIONSHIP_IMPACT_SQL),
    (access.access_rule_conflicts, access_sql.ACCESS_RULE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_access_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_hot_contact_paths_give_the_same_answer(spark, odd):
    """Matching from the lighter side (threshold 1 sends every contact through the heavy
    path) must not change any result."""
    from pyspark.sql import functions as F

    from relgate.operators import access as acc
    from relgate.plans.access import build_acl_cache, reach_sets
    from relgate.sources.tables import Tables

    t = Tables(spark, odd)
    view_cache = build_acl_cache(t).filter(F.col("operation") == "View")
    light = acc.cache_filtered_relationship_counts(t.principal, t.relationship, t.contact, view_cache)
    heavy = acc.cache_filtered_relationship_counts(t.principal, t.relationship, t.contact, view_cache, heavy_threshold=1)
    assert light.exceptAll(heavy).count() == 0 and heavy.exceptAll(light).count() == 0
    reach = reach_sets(t)
    d1 = acc.access_decision(t.principal, t.relationship, t.contact, reach)
    d2 = acc.access_decision(t.principal, t.relationship, t.contact, reach, heavy_threshold=1)
    assert d1.exceptAll(d2).count() == 0 and d2.exceptAll(d1).count() == 0


def test_single_user_filters_agree_with_counts(spark, odd):
    from pyspark.sql import functions as F

    from relgate.operators import access as acc
    from relgate.plans.access import build_acl_cache, reach_sets
    from relgate.sources.tables import Tables

    t = Tables(spark, odd)
    reach = reach_sets(t)
    counts = {(r.user_id, r.operation): r.visible_rows for r in acc.visible_row_counts(t.principal, t.membership, reach).collect()}
    cache = build_acl_cache(t)
    emails = {r.user_id: r.visible_emails for r in acc.cache_subquery_counts(
        t.principal, t.email, cache.filter(F.col("operation") == "View"), "visible_emails").collect()}
    rels = {r.user_id: r.visible_relationships for r in acc.cache_filtered_relationship_counts(
        t.principal, t.relationship, t.contact, cache.filter(F.col("operation") == "View")).collect()}
    users = [r.user_id for r in t.principal.orderBy("user_id").limit(12).collect()]
    for u in users:
        for op in ("View", "Edit"):
            got = acc.acl_row_filter(t.membership, t.principal, reach, u, op).count()
            assert got == counts[(u, op)], (u, op)
        assert acc.acl_subquery_filter(t.email, t.principal, cache, u).count() == emails[u]
        joined = acc.acl_join_filter(
            t.relationship.dropDuplicates(["id"]), t.principal, cache, t.contact, u, ["contact_id_a", "contact_id_b"]
        )
        assert joined.count() == rels[u]


def test_fill_cache_skips_filled_users_unless_forced(spark):
    from relgate.operators.access import fill_acl_cache

    schema = "user_id bigint, contact_id bigint, operation string"
    existing = spark.createDataFrame([(1, 5, "View"), (1, 5, "View")], schema).dropDuplicates()
    computed = spark.createDataFrame([(1, 6, "View"), (1, 6, "Edit"), (2, 7, "View"), (1, 5, "View")], schema)
    lazy = {tuple(r) for r in fill_acl_cache(existing, computed).collect()}
    assert lazy == {(1, 5, "View"), (1, 6, "Edit"), (2, 7, "View")}
    forced = fill_acl_cache(existing, computed, force=True)
    assert forced.count() == 4 and {tuple(r) for r in forced.collect()} == lazy | {(1, 6, "View")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_strict_decision_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(access.access_decision(spark, path, strict=True), access_sql.STRICT_ACCESS_DECISION_SQL, path)


def test_every_chain_reads_back_to_its_user(spark, odd):
    rows = {(r.user_id, r.contact_id): r for r in access.access_paths(spark, odd).collect()}
    for r in rows.values():
        if r.hops == 1:
            assert r.via_contact_id == r.user_id
        else:
            assert rows[r.user_id, r.via_contact_id].hops == r.hops - 1
    pairs = {k for k, r in rows.items() if r.hops <= 2}
    assert pairs == {(r.user_id, r.contact_id) for r in access.inherited_access(spark, odd).collect()}


def test_calendar_leads_to_the_last_day(spark, odd):
    now, later = ({(r.user_id, r.contact_id) for r in access.inherited_access(spark, odd, d).collect()} for d in ("2026-01-15", "2026-04-15"))
    changes = access.access_calendar(spark, odd).orderBy("change_date").collect()
    assert {r.change for r in changes} == {"gained", "lost"}
    for r in changes:
        pair = (r.user_id, r.contact_id)
        assert (pair in now) == (r.change == "lost")
        (now.discard if r.change == "lost" else now.add)(pair)
    assert now == later


def test_paths_stop_with_an_error_at_the_round_limit(spark, sf001):
    from relgate.operators.graph import RoundLimitExceeded

    with pytest.raises(RoundLimitExceeded):
        access.access_paths(spark, sf001, max_rounds=1)


def test_export_of_named_users(spark, odd):
    from relgate.sources.tables import Tables

    t = Tables(spark, odd)
    everyone = {}
    for r in access.user_contact_export(spark, odd).collect():
        everyone.setdefault(r.user_id, set()).add(r)
    live = t.contact.filter("not is_deleted").count()
    caps = {r.user_id: set(r.capabilities or []) for r in t.principal.collect()}
    sees_all = [u for u, c in caps.items() if "view all contacts" in c and "edit all contacts" not in c][:1]
    edits_all = [u for u, c in caps.items() if "edit all contacts" in c][:1]
    limited = next(iter(everyone))
    assert set(access.user_contact_export(spark, odd, user_id=limited).collect()) == everyone[limited]
    for user in sees_all + edits_all:
        assert user not in everyone
        rows = access.user_contact_export(spark, odd, user_id=user).collect()
        assert len(rows) == live
        assert user in sees_all or all(r.may_edit for r in rows)


def _network(spark):
    """Two users, of whom one reaches itself through the other (made up for the test)."""
    principal = spark.createDataFrame([(1, ["edit assigned contacts", "edit my contact"]), (2, ["edit my contact"])], "user_id bigint, capabilities array<string>")
    contact = spark.createDataFrame([(i, False) for i in range(1, 6)], "id bigint, is_deleted boolean")
    arcs = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (1, 3), (3, 4), (4, 5)], "src bigint, dst bigint")
    return principal, contact, arcs


def test_access_pairs_are_made_distinct_once(spark):
    principal, contact, arcs = _network(spark)
    inherited = graph.inherited_access(graph.direct_access(principal, arcs), arcs, contact)
    plan = inherited._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate(keys=[user_id") == 2  # within partitions and over all
    assert sorted(map(tuple, inherited.collect())) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4)]


def test_known_inherited_access_spares_a_round(spark):
    principal, contact, arcs = _network(spark)
    direct = graph.direct_access(principal, arcs)
    inherited = graph.inherited_access(direct, arcs, contact)
    known = graph.transitive_access(direct, arcs, contact, inherited=inherited)
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, graph.transitive_access(direct, arcs, contact).collect()))
