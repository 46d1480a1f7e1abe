import pytest

from relgate.plans import search as jobs
from relgate.plans import search_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.contact_search, sql.CONTACT_SEARCH_SQL),
    (jobs.component_search, sql.COMPONENT_SEARCH_SQL),
    (jobs.related_contact_search, sql.RELATED_CONTACT_SEARCH_SQL),
    (jobs.alphabet_index, sql.ALPHABET_INDEX_SQL),
    (jobs.search_page, sql.SEARCH_PAGE_SQL),
    (jobs.selection_to_group, sql.SELECTION_TO_GROUP_SQL),
    (jobs.acl_search, sql.ACL_SEARCH_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_jobs_match_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), query, path)


def test_or_search_is_union_of_criteria(spark, odd):
    both = jobs.contact_search(spark, odd, operator="OR").select("contact_id")
    by_type = jobs.contact_search(spark, odd, group_id=None).select("contact_id")
    by_group = jobs.contact_search(spark, odd, contact_type=None).select("contact_id")
    assert both.exceptAll(by_type.union(by_group).distinct()).count() == 0
    assert by_type.union(by_group).distinct().exceptAll(both).count() == 0


def test_alphabet_index_ignores_case(spark):
    # Made-up contacts: names differing only in case and leading blanks share an initial.
    rows = [(1, "  ada", False), (2, "Ada", False), (3, "\tbob", False), (4, "", False), (5, "ada", True)]
    contact = spark.createDataFrame(rows, "id bigint, sort_name string, is_deleted boolean")
    from relgate.operators.search import alphabet_index

    got = {r.initial: r.contacts for r in alphabet_index(contact).collect()}
    assert got == {"A": 2, "B": 1}


def test_tags_are_a_search_criterion(spark, odd):
    from relgate.plans import search as srch
    from relgate.sources.tables import Tables

    t = Tables(spark, odd)
    tagged = {r.contact_id for r in t.contact_tag.filter("tag_id = 3").collect()}
    live = {r.id: r.contact_type for r in t.contact.filter("not is_deleted").collect()}
    for operator, fits in (("AND", lambda a, b: a and b), ("OR", lambda a, b: a or b)):
        found = [r.contact_id for r in srch.contact_search(spark, odd, "Household", None, operator, tag_id=3).collect()]
        assert sorted(found) == sorted(c for c, kind in live.items() if fits(kind == "Household", c in tagged))
