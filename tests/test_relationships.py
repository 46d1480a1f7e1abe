import pytest
from pyspark.sql import functions as F

from relgate.operators import access, graph
from relgate.operators import relationships as rel
from relgate.operators.common import joined_evenly
from relgate.plans import relationships as jobs
from relgate.plans import relationships_sql as sql
from relgate.sources.ingest import split_references
from tests.oracle import assert_same

CASES = [
    (jobs.relationship_status, sql.RELATIONSHIP_STATUS_SQL),
    (jobs.relationship_list, sql.RELATIONSHIP_LIST_SQL),
    (jobs.relationship_details, sql.RELATIONSHIP_DETAILS_SQL),
    (jobs.relationship_count, sql.RELATIONSHIP_COUNT_SQL),
    (jobs.relationship_page, sql.RELATIONSHIP_PAGE_SQL),
    (jobs.eligible_types, sql.ELIGIBLE_TYPES_SQL),
    (jobs.dedupe_type_labels, sql.DEDUPE_TYPE_LABELS_SQL),
    (jobs.types_for_target, sql.TYPES_FOR_TARGET_SQL),
    (jobs.current_employer, sql.CURRENT_EMPLOYER_SQL),
    (jobs.orphan_references, sql.ORPHAN_REFERENCES_SQL),
    (jobs.relationship_tab, sql.RELATIONSHIP_TAB_SQL),
    (jobs.relationship_page_sorted, sql.RELATIONSHIP_PAGE_SORTED_SQL),
    (jobs.relationship_type_suggestions, sql.RELATIONSHIP_TYPE_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_relationship_jobs_match_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), query, path)


def test_page_size_limits_rows_per_contact(spark, sf001):
    page = jobs.relationship_page(spark, sf001, page=2, size=3)
    assert page.filter("position < 4 or position > 6").count() == 0


def test_page_with_caller_sort_is_ordered(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    page = jobs.relationship_page(spark, odd, size=5, sort=[("counterpart_id", False)])
    listing = jobs.relationship_list(spark, odd)
    rows = page.join(listing, ["contact_id", "relationship_id"])
    w = Window.partitionBy("contact_id").orderBy("position")
    bad = rows.withColumn("_prev", F.lag("counterpart_id").over(w)).filter("_prev < counterpart_id")
    assert bad.count() == 0
    assert rows.groupBy("contact_id").count().filter("count > 5").count() == 0


@pytest.mark.parametrize("sort", rel.SORTS)
def test_pages_follow_every_sort(spark, odd, sort):
    for direction in ("asc", "desc"):
        lists = {}
        for r in jobs.relationship_page_sorted(spark, odd, sort, direction, size=7).collect():
            assert r.page == (r.position + 6) // 7
            lists.setdefault(r.contact_id, []).append(r)
        for rows in lists.values():
            assert sorted(r.position for r in rows) == list(range(1, rows[0].total + 1))
            filled = [r for r in rows if r[sort] is not None]
            fold = lambda r: r[sort].lower() if isinstance(r[sort], str) else r[sort]
            want = sorted(sorted(filled, key=lambda r: r.relationship_id), key=fold, reverse=direction == "desc")
            if direction == "desc":  # a reversed sort keeps equal rows in their order
                assert want == sorted(filled, key=lambda r: r.position)
            nulls = sorted((r for r in rows if r[sort] is None), key=lambda r: r.relationship_id)
            assert (nulls + want if direction == "asc" else want + nulls) == sorted(rows, key=lambda r: r.position)


def test_unknown_sorts_are_errors(spark, odd):
    for options in ({"sort": "id"}, {"direction": "up"}, {"size": 0}):
        with pytest.raises(ValueError):
            jobs.relationship_page_sorted(spark, odd, **options)


def test_taking_a_suggestion_makes_a_relationship_valid(spark, odd):
    from pyspark.sql import functions as F

    from relgate.operators.type_suggestions import type_suggestions
    from relgate.sources.tables import Tables

    t = Tables(spark, odd)
    found = jobs.relationship_type_suggestions(spark, odd)
    taken = t.relationship.join(found.select(F.col("relationship_id").alias("id"), F.col("relationship_type_id").alias("_t"), "direction"), "id")
    swap = F.col("direction") == "b_a"
    a, b = F.col("contact_id_a"), F.col("contact_id_b")
    taken = taken.withColumns(
        {"relationship_type_id": F.col("_t"), "contact_id_a": F.when(swap, b).otherwise(a), "contact_id_b": F.when(swap, a).otherwise(b)}
    )
    assert found.count() > 0 and type_suggestions(taken, t.relationship_type, t.contact).count() == 0
    narrow = jobs.relationship_type_suggestions(spark, odd, sub_type_only=True)
    types = {r.id: r for r in t.relationship_type.collect()}
    assert all(types[r.relationship_type_id][f"contact_sub_type_{r.direction[0]}"] for r in narrow.collect())
    assert narrow.count() < found.count()


def test_relationship_tab_of_users_around_a_hub(spark):
    # Users 1 to 60 are all related to contact 100; every third relationship lets its user view it.
    users = range(1, 61)
    flags = "is_permission_a_b boolean, is_permission_b_a boolean, is_permission_a_b_v boolean, is_permission_b_a_v boolean"
    relationship = spark.createDataFrame(
        [(u, u, 100, 1, None, None, True, False, False, u % 3 == 0, False) for u in users],
        f"id bigint, contact_id_a bigint, contact_id_b bigint, relationship_type_id bigint, start_date date, end_date date, is_active boolean, {flags}",
    )
    contact = spark.createDataFrame([(c, False) for c in [*users, 100]], "id bigint, is_deleted boolean")
    principal = spark.createDataFrame([(u, ["view assigned contacts"]) for u in users], "user_id bigint, capabilities array<string>")
    types = spark.createDataFrame([(1, "Works with", "Works with", "with", "of")], "id bigint, name_a_b string, name_b_a string, label_a_b string, label_b_a string")
    reach = spark.createDataFrame([(u, 100) for u in users if u % 3 == 0], "user_id bigint, contact_id bigint")
    met = graph.lighter_ends(
        reach.selectExpr("user_id u", "contact_id s").unionByName(principal.selectExpr("user_id u", "user_id s")),
        access.decision_arcs(relationship), principal.selectExpr("user_id u", "100L c", "'View' op"), 16,
    )
    assert met.filter("_by_pairs").count() == 0
    own = rel.own_current_relationships(principal, relationship, types, contact, "2026-01-15")
    tab = rel.relationship_tab(own, access.access_decision(principal, relationship, contact, reach))
    assert sorted(map(tuple, tab.collect())) == [(u, u, 100, "with", False, 1) for u in users if u % 3 == 0]


def test_a_list_sorted_by_its_own_column_is_numbered_before_details_are_added(spark, sf001, monkeypatch):
    seen = []
    add = jobs.with_details
    monkeypatch.setattr(jobs, "with_details", lambda rows, *rest: seen.append(rows.columns) or add(rows, *rest))
    jobs.relationship_page_sorted(spark, sf001, "end_date")
    jobs.relationship_page_sorted(spark, sf001, "city")
    assert ["position" in columns for columns in seen] == [True, False]


def test_broken_references_are_found_without_moving_relationships(spark):
    relationship = spark.createDataFrame([(1, 10, 11, 1), (2, 10, 99, 1)], "id long, contact_id_a long, contact_id_b long, relationship_type_id long")
    contact = spark.createDataFrame([(10,), (11,)], "id long")
    types = spark.createDataFrame([(1,)], "id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        accepted, rejected = split_references(relationship, contact, F.broadcast(types))
        assert [(r.id, r.failed_columns) for r in rejected.collect()] == [(2, ["contact_id_b"])]
        assert "Exchange hashpartitioning" not in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_of_a_frequent_value_are_dealt_to_many_tasks(spark):
    # 900 of 1,000 rows share one contact; one row has none.
    other = F.when(F.col("id") < 900, F.lit(7)).when(F.col("id") < 999, F.col("id"))
    rows = spark.range(1000).select("id", other.alias("other"))
    live = spark.createDataFrame([(7, "x"), (950, "y")], "other long, name string")
    joins = [(live.select("other"), "left_semi"), (live, "left")]
    for tables in (joins, joins[1:]):
        even = joined_evenly(rows, "other", *tables, small_rows=100)
        plain = joined_evenly(rows, "other", *tables)
        assert even.count() == plain.count() == (901 if len(tables) == 2 else 1000)
        assert even.select("id", "other", "name").exceptAll(plain.select("id", "other", "name")).isEmpty()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        largest = even.withColumn("task", F.spark_partition_id()).groupBy("task").count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert largest < 300
