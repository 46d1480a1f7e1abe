"""Search jobs: contact search, access-filtered counts, components, related contacts, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate import DEFAULT_AS_OF
from relgate.operators import groups as grp
from relgate.operators import relationships as rel
from relgate.operators import search as srch
from relgate.plans.access import reach_sets
from relgate.plans.groups import add_to_group
from relgate.sources.tables import Tables


def matches(
    t: Tables,
    contact_type: str | None = "Individual",
    group_id: int | None = 5,
    operator: str = "AND",
    include_deleted: bool = False,
    tag_id: int | None = None,
) -> DataFrame:
    tagged = t.contact_tag.filter(F.col("tag_id") == F.lit(tag_id)) if tag_id is not None else None
    members = grp.group_members(t.contact_group, t.group_contact, t.contact) if group_id is not None else None
    return srch.contact_search(t.contact, members, contact_type, group_id, operator, include_deleted, tagged)


def contact_search(
    spark: SparkSession,
    path: str,
    contact_type: str | None = "Individual",
    group_id: int | None = 5,
    operator: str = "AND",
    include_deleted: bool = False,
    tag_id: int | None = None,
) -> DataFrame:
    """(contact_id, sort_name) of contacts matching type, group and tag criteria."""
    return matches(Tables(spark, path), contact_type, group_id, operator, include_deleted, tag_id)


def component_search(spark: SparkSession, path: str) -> DataFrame:
    """Current memberships of the contacts a default contact search matches."""
    t = Tables(spark, path)
    return srch.component_search(matches(t), t.membership, t.membership_status)


def related_contact_search(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(contact_id, related_matches): contacts related to the matches of a contact search."""
    t = Tables(spark, path)
    listing = rel.relationship_list(t.relationship, t.relationship_type, t.contact, as_of, "ALL")
    return srch.related_contact_search(matches(t), listing)


def alphabet_index(spark: SparkSession, path: str) -> DataFrame:
    """(initial, contacts) over live contacts."""
    return srch.alphabet_index(Tables(spark, path).contact)


def search_page(spark: SparkSession, path: str, page: int = 1, size: int = 50) -> DataFrame:
    """(contact_id, position, total): one sorted page of contact search results."""
    return srch.search_page(matches(Tables(spark, path)), page, size)


def selection_to_group(
    spark: SparkSession,
    path: str,
    group_id: int = 9,
    selection: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Add the results of a contact search (all, or those in `selection`, a DataFrame of
    contact_id) to a group as one bulk group add; returns (total, added, not_added)."""
    t = Tables(spark, path, out_dir)
    chosen = matches(t).select("contact_id")
    if selection is not None:
        chosen = chosen.join(selection.select("contact_id"), "contact_id", "left_semi")
    return add_to_group(t, chosen, group_id, out_dir=out_dir)


def acl_search(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, second_degree: bool = False, include_deleted: bool = False
) -> DataFrame:
    """(user_id, matches): how many contacts of a search each user may see."""
    t = Tables(spark, path)
    reach = reach_sets(t, as_of, second_degree)
    return srch.acl_search_counts(t.principal, t.contact, t.group_contact, reach, include_deleted=include_deleted)
