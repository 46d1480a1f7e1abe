import pytest
from pyspark.sql import functions as F

from relgate.plans import groups as jobs
from relgate.plans import groups_sql as sql
from relgate.sources.snapshots import read_snapshot
from relgate.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (jobs.group_members, sql.GROUP_MEMBERS_SQL),
    (jobs.is_in_group, sql.IS_IN_GROUP_SQL),
    (jobs.group_member_counts, sql.GROUP_MEMBER_COUNTS_SQL),
    (jobs.group_list, sql.GROUP_LIST_SQL),
    (jobs.contact_groups, sql.CONTACT_GROUPS_SQL),
    (jobs.contact_group_summary, sql.CONTACT_GROUP_SUMMARY_SQL),
    (jobs.last_added_date, sql.LAST_ADDED_DATE_SQL),
    (jobs.membership_detail, sql.MEMBERSHIP_DETAIL_SQL),
    (jobs.group_hierarchy, sql.GROUP_HIERARCHY_SQL),
    (jobs.group_members_smart, sql.GROUP_MEMBERS_SMART_SQL),
    (jobs.mailing_recipients, sql.MAILING_RECIPIENTS_SQL),
    (jobs.public_group_choices, sql.PUBLIC_GROUP_CHOICES_SQL),
    (jobs.group_size_history, sql.GROUP_SIZE_HISTORY_SQL),
    (jobs.subscription_cohorts, sql.SUBSCRIPTION_COHORTS_SQL),
    (jobs.saved_search_export, sql.SAVED_SEARCH_EXPORT_SQL),
    (jobs.group_sync, sql.GROUP_SYNC_SQL),
    (jobs.group_add, sql.GROUP_ADD_SQL),
    (jobs.group_remove, sql.GROUP_REMOVE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_jobs_match_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), query, path)


def test_group_add_is_idempotent(spark, odd, scratch):
    out = f"{scratch}/group_add"
    first = jobs.group_add(spark, odd, out_dir=out).first()
    assert first.added > 0
    gc = read_snapshot(spark, out, "group_contact")
    log = read_snapshot(spark, out, "subscription_history_appended")
    assert log.count() == first.added
    assert gc.groupBy("group_id", "contact_id").count().filter("count > 1").count() == 0
    t = Tables(spark, odd).with_table("group_contact", gc)
    members = t.contact.filter("employer_id = 1 and not is_deleted").select(F.col("id").alias("contact_id"))
    again = jobs.add_to_group(t, members, 7).first()
    assert (again.total, again.added) == (first.total, 0)


def test_group_remove_writes_opt_outs(spark, odd, scratch):
    out = f"{scratch}/group_remove"
    summary = jobs.group_remove(spark, odd, out_dir=out).first()
    gc = read_snapshot(spark, out, "group_contact")
    removed = gc.filter("group_id = 2 and status = 'Removed'")
    deceased = Tables(spark, odd).contact.filter("is_deceased").select("id")
    assert deceased.join(removed, deceased.id == removed.contact_id, "left_anti").count() == 0
    assert read_snapshot(spark, out, "subscription_history_appended").count() == summary.total


def test_history_keeps_all_changes(spark, odd, scratch):
    out = f"{scratch}/group-history"
    added = jobs.group_add(spark, odd, out_dir=out).first()
    removed = jobs.group_remove(spark, odd, out_dir=out).first()
    tables = Tables(spark, odd)
    log = tables.with_changes(out).subscription_history
    stored = tables.subscription_history
    assert log.count() == stored.count() + added.added + removed.total
    new = log.join(stored.select("id"), "id", "left_anti")
    assert new.count() == new.select("id").distinct().count() == added.added + removed.total
