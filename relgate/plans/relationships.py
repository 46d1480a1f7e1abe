"""Relationship listing jobs: status, lists, details, counts, pages, types and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate import DEFAULT_AS_OF
from relgate.operators import access as acc
from relgate.operators import memberships as mem
from relgate.operators import relationships as rel
from relgate.operators.contact_details import primary_rows, with_details
from relgate.operators.type_suggestions import type_suggestions
from relgate.plans.access import permissioned, reach_sets
from relgate.sources.tables import Tables


def relationship_status(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(id, is_current, is_past, is_disabled, is_inactive) for every relationship."""
    return rel.relationship_status(Tables(spark, path).relationship, as_of)


def relationship_list(
    spark: SparkSession,
    path: str,
    status: str = "ALL",
    as_of=DEFAULT_AS_OF,
    relationship_ids: list[int] | None = None,
    relationship_type_ids: list[int] | None = None,
) -> DataFrame:
    """Every contact's relationships from both sides, with counterpart and label; only those with
    the given ids or types, if any are given."""
    t = Tables(spark, path)
    chosen = rel.chosen_relationships(t.relationship, relationship_ids, relationship_type_ids)
    return rel.relationship_list(chosen, t.relationship_type, t.contact, as_of, status)


def relationship_details(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listing rows with the counterpart's names, job title and primary e-mail."""
    t = Tables(spark, path)
    listing = rel.relationship_list(t.relationship, t.relationship_type, t.contact, as_of, "ALL")
    return rel.relationship_details(listing, t.contact, t.email)


def relationship_count(spark: SparkSession, path: str, status: str = "ALL", as_of=DEFAULT_AS_OF) -> DataFrame:
    """(contact_id, relationship_count) for the relationship tab."""
    t = Tables(spark, path)
    return rel.relationship_count(t.relationship, t.contact, as_of, status)


def relationship_page(
    spark: SparkSession,
    path: str,
    page: int = 1,
    size: int = 25,
    status: str = "ALL",
    as_of=DEFAULT_AS_OF,
    sort: list[tuple[str, bool]] | None = None,
) -> DataFrame:
    """(contact_id, relationship_id, position) of one page of every contact's listing, in the
    listing order or a caller-chosen sort such as [("sort_name", False)]."""
    t = Tables(spark, path)
    listing = rel.relationship_list(t.relationship, t.relationship_type, t.contact, as_of, status, people=rel.folded_names(t.contact))
    return rel.relationship_page(listing, page, size, sort)


def relationship_page_sorted(
    spark: SparkSession,
    path: str,
    sort: str = "end_date",
    direction: str = "desc",
    size: int = 25,
    status: str = "ALL",
    relationship_ids: list[int] | None = None,
    relationship_type_ids: list[int] | None = None,
    membership_type_id: int | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """All pages of every contact's relationship list under a chosen sort (one of rel.SORTS), with
    the counterpart's details and the contact's total. membership_type_id keeps the relationships
    along which that membership type passes."""
    t = Tables(spark, path)
    chosen = rel.chosen_relationships(t.relationship, relationship_ids, relationship_type_ids)
    if membership_type_id is not None:
        passing = mem.inheriting_relationships(t.relationship, t.membership_type, membership_type_id)
        chosen = chosen.join(passing.select(F.col("relationship_id").alias("id")), "id", "left_semi")
    listing = rel.relationship_list(chosen, t.relationship_type, t.contact, as_of, status, ("start_date", "end_date"))
    listing = listing.withColumnRenamed("label", "relation")
    # Positions are found on the narrowest rows that have the sort column.
    by_own_column = sort in listing.columns
    if by_own_column:
        listing = rel.sorted_pages(listing, sort, direction, size)
    listing = with_details(
        listing,
        "counterpart_id",
        t.contact.select(F.col("id").alias("contact_id"), "sort_name"),
        primary_rows(t.address, city="city", state="state_province"),
        primary_rows(t.email, email="email"),
        primary_rows(t.phone, phone="phone"),
    )
    if not by_own_column:
        listing = rel.sorted_pages(listing, sort, direction, size)
    return listing.select(
        "contact_id", "relationship_id", "page", "position", "total", "counterpart_id", "relation", "sort_name",
        "start_date", "end_date", "city", "state", "email", "phone",
    )


def relationship_type_suggestions(spark: SparkSession, path: str, sub_type_only: bool = False) -> DataFrame:
    """(relationship_id, relationship_type_id, direction, label): types that fit both ends of every
    relationship whose own type doesn't."""
    t = Tables(spark, path)
    return type_suggestions(t.relationship, t.relationship_type, t.contact, sub_type_only)


def eligible_types(spark: SparkSession, path: str) -> DataFrame:
    """Active directed relationship types each contact may take part in."""
    t = Tables(spark, path)
    return rel.eligible_types(t.contact, t.relationship_type)


def dedupe_type_labels(spark: SparkSession, path: str, preferred: str = "a_b") -> DataFrame:
    """Eligible types with repeated labels reduced to the preferred direction."""
    t = Tables(spark, path)
    return rel.dedupe_type_labels(rel.eligible_types(t.contact, t.relationship_type), preferred)


def types_for_target(spark: SparkSession, path: str) -> DataFrame:
    """(target_type, relationship_type_id, label_a_b) whose b side is exactly that contact type."""
    return rel.types_for_target(Tables(spark, path).relationship_type)


def current_employer(spark: SparkSession, path: str) -> DataFrame:
    """(contact_id, employer_id, organization_name) as stored on each contact."""
    return rel.current_employer(Tables(spark, path).contact)


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """(relationship_id, column, missing_id) for broken declared references."""
    t = Tables(spark, path)
    return rel.orphan_references(t.relationship, t.contact, t.relationship_type)


def relationship_tab(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's own current relationships it may view, with may_edit and a total."""
    t = Tables(spark, path)
    own = rel.own_current_relationships(t.principal, t.relationship, t.relationship_type, t.contact, as_of)
    decisions = acc.access_decision(
        t.principal, t.relationship, t.contact, reach_sets(t, as_of), permissioned=permissioned(t)
    )
    return rel.relationship_tab(own, decisions)


def relationship_ingest(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed relationship rows whose references resolve; broken ones are set aside."""
    from relgate.sources.ingest import relationship_ingest as ingest

    return ingest(spark, path, out_dir=out_dir)
