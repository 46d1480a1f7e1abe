"""Smart groups, group trees and group sizes on small made-up tables."""

import datetime as dt

import pytest

from relgate.operators import groups as grp
from relgate.operators.smart_groups import smart_group_members
from relgate.sources.schemas import SCHEMAS


def _table(spark, name, rows):
    """Rows given as dicts of the columns that matter; all others are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _members(spark, groups, searches, rows=(), tags=()):
    contacts = [{"id": i, "contact_type": "Individual" if i % 2 else "Household", "is_deleted": i == 9} for i in range(1, 10)]
    found = smart_group_members(
        _table(spark, "contact_group", [{"is_active": True} | g for g in groups]),
        _table(spark, "group_contact", [{"id": n, "group_id": g, "contact_id": c, "status": s} for n, (g, c, s) in enumerate(rows)]),
        _table(spark, "contact", contacts),
        _table(spark, "contact_tag", [{"id": n, "contact_id": c, "tag_id": t} for n, (c, t) in enumerate(tags)]),
        _table(spark, "saved_search", searches),
    )
    out = {}
    for r in found.collect():
        out.setdefault(r.group_id, []).append(r.contact_id)
    return {g: sorted(c) for g, c in out.items()}


def test_searches_in_a_circle_find_the_smallest_sets(spark):
    # Groups 1 and 2 ask for each other's members; only what enters from group 3 or by hand counts.
    groups = [{"id": 1, "saved_search_id": 11}, {"id": 2, "saved_search_id": 12}, {"id": 3}]
    searches = [{"id": 11, "group_ids": [2]}, {"id": 12, "group_ids": [1, 3], "contact_types": ["Individual"]}]
    assert _members(spark, groups, searches) == {}
    rows = [(3, 1, "Added"), (3, 2, "Added"), (1, 4, "Added"), (1, 5, "Added"), (2, 5, "Removed"), (3, 9, "Added")]
    assert _members(spark, groups, searches, rows) == {1: [1, 4, 5], 2: [1], 3: [1, 2]}


def test_criteria_operators_and_nesting(spark):
    groups = [
        {"id": 1, "saved_search_id": 11}, {"id": 2, "saved_search_id": 12}, {"id": 3, "saved_search_id": 13},
        {"id": 4, "saved_search_id": 99}, {"id": 5, "saved_search_id": 11, "is_active": False, "parents": [6, None, 77]}, {"id": 6},
        {"id": 7, "saved_search_id": 14},
    ]
    searches = [
        {"id": 11, "contact_types": ["Household"], "tag_ids": [1, 1, None]},
        {"id": 12, "contact_types": ["Household", "household"], "tag_ids": [1], "operator": "OR"},
        {"id": 13, "contact_types": [], "group_ids": None, "operator": "OR"},
        {"id": 14, "group_ids": [5]},
    ]
    found = _members(spark, groups, searches, [(6, 2, "Removed"), (3, 1, "Removed")], [(1, 1), (2, 1), (2, 1), (4, 1), (9, 1), (6, 2)])
    assert found == {1: [2, 4], 2: [1, 2, 4, 6, 8], 3: [2, 3, 4, 5, 6, 7, 8], 6: [4]}


def test_groups_with_unknown_parents_are_top_level(spark):
    groups = [{"id": 1, "parents": [None, 99]}, {"id": 2, "parents": [1, 1, 98]}, {"id": 3, "parents": [4]}, {"id": 4, "parents": [3]}, {"id": 5, "parents": []}]
    found = grp.group_hierarchy(_table(spark, "contact_group", [{"title": " t "} | g for g in groups]))
    assert sorted((r.path, r.depth, r.title) for r in found.collect()) == [([1], 0, "t"), ([1, 2], 1, "t"), ([5], 0, "t")]


def test_sizes_follow_late_and_repeated_rows(spark):
    log = [
        (1, 1, (2024, 1, 5), "Added"), (2, 1, (2024, 3, 31, 23, 59), "Removed"), (3, 2, (2024, 2, 1), "Added"), (4, 2, (2024, 2, 28), "Removed"),
        (5, 3, (2024, 5, 1), "Added"), (6, 1, (2024, 3, 1), "Added"), (6, 1, (2024, 3, 1), "Added"), (7, 4, (2024, 3, 2), "Pending"),
    ]
    rows = [{"id": i, "contact_id": c, "group_id": 1, "date": dt.datetime(*d), "status": s} for i, c, d, s in log]
    found = grp.group_size_history(_table(spark, "subscription_history", rows)).orderBy("month").collect()
    assert [(r.month.month, r.members, r.joined, r.departed) for r in found] == [(1, 1, 1, 0), (2, 1, 0, 0), (3, 0, 0, 1), (4, 0, 0, 0), (5, 1, 1, 0)]
    assert grp.group_size_history(_table(spark, "subscription_history", [])).count() == 0


@pytest.mark.parametrize("options, groups", [({}, [1]), ({"include_hidden": True}, [1, 2]), ({"include_smart": True}, [1, 3]), ({"status": "Added"}, [])])
def test_public_group_choice_options(spark, options, groups):
    public = {"is_active": True, "is_hidden": False, "visibility": "Public Pages"}
    table = [public | {"id": 1}, public | {"id": 2, "is_hidden": True}, public | {"id": 3, "saved_search_id": 5}, public | {"id": 4, "is_active": None}]
    found = grp.public_group_choices(
        _table(spark, "principal", [{"user_id": 8}]), _table(spark, "contact_group", table),
        _table(spark, "group_contact", [{"id": 1, "group_id": 1, "contact_id": 8, "status": "Pending"}]), _table(spark, "subscription_history", []), **options,
    )
    assert sorted(r.group_id for r in found.collect()) == groups
