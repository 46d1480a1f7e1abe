import pytest
from pyspark.sql import functions as F

from relgate.operators import analytics as operators
from relgate.plans import analytics as jobs
from relgate.plans import analytics_sql as sql
from relgate.plans.access_sql import INHERITED_ACCESS_SQL, TRANSITIVE_ACCESS_SQL
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize(
    "job,query",
    [(jobs.user_reach_counts, sql.USER_REACH_COUNTS_SQL), (jobs.most_exposed_contacts, sql.MOST_EXPOSED_CONTACTS_SQL)],
    ids=["user_reach_counts", "most_exposed_contacts"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_statistics_match_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), query, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_estimate_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(duck_rows(
        "SELECT p.user_id, count(r.contact_id) AS n FROM principal p LEFT JOIN (" + TRANSITIVE_ACCESS_SQL
        + ") r ON r.user_id = p.user_id GROUP BY p.user_id", path, ["user_id", "n"]))
    got = {r.user_id: r.estimated_reach for r in jobs.approx_reach_size(spark, path).collect()}
    assert set(got) == set(exact)
    for user, n in exact.items():
        assert abs(got[user] - n) <= 0.05 * n, (user, got[user], n)


def test_group_reach_estimate_within_five_percent(spark, odd):
    exact = dict(duck_rows(
        "SELECT group_id, count(DISTINCT contact_id) FILTER (WHERE status = 'Added') AS n "
        "FROM subscription_history GROUP BY group_id", odd, ["group_id", "n"]))
    got = {r.group_id: r.estimated_contacts for r in jobs.approx_group_reach(spark, odd).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_quantiles_are_members_with_close_rank(spark, odd):
    sizes = sorted(n for (_, n) in duck_rows(
        "SELECT p.user_id, count(r.contact_id) AS n FROM principal p LEFT JOIN (" + INHERITED_ACCESS_SQL
        + ") r ON r.user_id = p.user_id GROUP BY p.user_id", odd, ["user_id", "n"]))
    total = len(sizes)
    for row in jobs.reach_size_quantiles(spark, odd).collect():
        assert row.reach_size in sizes
        lo = sum(1 for s in sizes if s < row.reach_size) / total
        hi = sum(1 for s in sizes if s <= row.reach_size) / total
        assert lo - 0.01 <= row.q <= hi + 0.01, (row.q, lo, hi)


def test_sketches_are_stored_again_only_when_they_grow(spark, monkeypatch):
    stored = []
    cut = operators.cut_lineage
    monkeypatch.setattr(operators, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    arcs = spark.createDataFrame([(i, i + 1) for i in range(1, 9)], "src long, dst long")
    contact = spark.range(1, 10).withColumn("is_deleted", F.lit(False))
    got = operators.approx_transitive_reach(spark.createDataFrame([(1,)], "user_id long"), arcs, contact)
    assert round(got.first().estimated_reach) == 8
    # A chain of 8 arcs: 8 sketches at first, then 7, 6, ... grow.
    assert [df.count() for df in stored] == [8, 8, 7, 6, 5, 4, 3, 2, 1, 0]
