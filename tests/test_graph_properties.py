"""Reach sets against plain breadth-first search on small random graphs built by the test."""

import datetime as dt
import random

import pytest

from relgate.operators import graph
from relgate.operators.common import not_in

AS_OF = dt.date(2026, 1, 15)
REL_SCHEMA = (
    "id bigint, contact_id_a bigint, contact_id_b bigint, start_date date, end_date date, is_active boolean, "
    "is_permission_a_b boolean, is_permission_b_a boolean, is_permission_a_b_v boolean, is_permission_b_a_v boolean"
)


def random_network(seed, n=25, m=60):
    rnd = random.Random(seed)
    contacts = [(i, rnd.random() < 0.2) for i in range(1, n + 1)]
    dates = [None, AS_OF, AS_OF - dt.timedelta(days=1), AS_OF + dt.timedelta(days=1)]
    flags = [True, False, None]
    rels = []
    for rid in range(1, m + 1):
        a = rnd.randint(1, n + 2)  # ids above n are missing from contact
        b = a if rnd.random() < 0.05 else rnd.randint(1, n + 2)
        rels.append((rid, a, b, rnd.choice(dates), rnd.choice(dates), rnd.choice(flags),
                     *[rnd.choice(flags) for _ in range(4)]))
    users = rnd.sample(range(1, n + 1), 8)
    return contacts, rels, users


def brute_force(contacts, rels, users):
    exists = {c for c, _ in contacts}
    live = {c for c, deleted in contacts if not deleted}
    arcs = {}
    for _, a, b, start, end, active, pab, pba, pabv, pbav in rels:
        if not active or a not in exists or b not in exists:
            continue
        if (start is not None and start > AS_OF) or (end is not None and end < AS_OF):
            continue
        if pab or pabv:
            arcs.setdefault(a, set()).add(b)
        if pba or pbav:
            arcs.setdefault(b, set()).add(a)
    direct, inherited, transitive = set(), set(), set()
    for u in users:
        first = arcs.get(u, set())
        direct |= {(u, c) for c in first}
        inherited |= {(u, c) for c in first}
        inherited |= {(u, y) for x in first if x in live for y in arcs.get(x, set())}
        seen, frontier = set(first), list(first)
        while frontier:
            x = frontier.pop()
            if x not in live:
                continue
            for y in arcs.get(x, set()):
                if y not in seen:
                    seen.add(y)
                    frontier.append(y)
        transitive |= {(u, c) for c in seen}
    return direct, inherited, transitive


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reach_sets_equal_breadth_first_search(spark, seed):
    contacts, rels, users = random_network(seed)
    contact = spark.createDataFrame(contacts, "id bigint, is_deleted boolean")
    relationship = spark.createDataFrame(rels, REL_SCHEMA)
    principal = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    arcs = graph.permission_arcs(relationship, contact, AS_OF)
    direct = graph.direct_access(principal, arcs)
    got = [
        {(r.user_id, r.contact_id) for r in df.collect()}
        for df in (direct, graph.inherited_access(direct, arcs, contact), graph.transitive_access(direct, arcs, contact))
    ]
    want = brute_force(contacts, rels, users)
    assert got == list(want)
    assert want[0] <= want[1] <= want[2]


def test_round_limit_raises_instead_of_truncating(spark):
    chain = [(i, i, i + 1, None, None, True, True, False, False, False) for i in range(1, 8)]
    contact = spark.createDataFrame([(i, False) for i in range(1, 9)], "id bigint, is_deleted boolean")
    relationship = spark.createDataFrame(chain, REL_SCHEMA)
    principal = spark.createDataFrame([(1,)], "user_id bigint")
    arcs = graph.permission_arcs(relationship, contact, AS_OF)
    direct = graph.direct_access(principal, arcs)
    with pytest.raises(graph.RoundLimitExceeded):
        graph.transitive_access(direct, arcs, contact, max_rounds=3)
    assert graph.transitive_access(direct, arcs, contact).count() == 7


def test_two_paths_to_a_hub_are_not_expanded(spark):
    # Contact 0 has 300 arcs into it and 300 users related to it: from its side they make 90,000 rows.
    n = 300
    arcs = spark.createDataFrame([(i, 0, "View") for i in range(1, n + 1)], "s bigint, c bigint, op string")
    pairs = spark.createDataFrame([(i, 0, "View") for i in range(1, n + 1)], "u bigint, c bigint, op string")
    left = spark.createDataFrame([(i, i) for i in range(1, n + 1, 2)] + [(2, 1)], "u bigint, s bigint")
    met = graph.lighter_ends(left, arcs, pairs, 16)
    from_pairs = met.filter("_by_pairs").join(pairs, ["c", "op"]).count()
    from_left = met.filter("not _by_pairs").join(left, "s").count()
    assert from_pairs + from_left == left.count()
    got = {r.u for r in graph.pairs_joined_by_two_path(left, arcs, pairs).collect()}
    assert got == {2, *range(1, n + 1, 2)}


def test_few_new_pairs_are_looked_up_without_moving_the_known_ones(spark):
    new = spark.createDataFrame([(1, 2), (1, 3)], "u long, c long")
    known = spark.createDataFrame([(1, c) for c in range(1000) if c != 3], "u long, c long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = not_in(new, known, ["u", "c"])
        assert "BroadcastHashJoin [u" in got._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in got.collect()] == [(1, 3)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
