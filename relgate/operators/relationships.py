"""Relationship listings, counts, pages, eligible types and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgate.functions.predicates import ended, is_true, not_ended
from relgate.operators.common import joined_evenly, number_within
from relgate.operators.graph import live_contact_ids

STATUSES = ("ALL", "CURRENT", "PAST", "DISABLED", "INACTIVE")


def status_flags(as_of) -> dict[str, F.Column]:
    """Listing predicates at as_of. A null is_active is neither active nor disabled."""
    is_on = F.coalesce(F.col("is_active") == F.lit(True), F.lit(False))
    is_off = F.coalesce(F.col("is_active") == F.lit(False), F.lit(False))
    over = ended(as_of)
    return {
        "ALL": F.lit(True),
        "CURRENT": is_on & ~over,
        "PAST": is_on & over,
        "DISABLED": is_off,
        "INACTIVE": over | is_off,
    }


def relationship_status(relationship: DataFrame, as_of) -> DataFrame:
    s = status_flags(as_of)
    return relationship.select(
        "id",
        s["CURRENT"].alias("is_current"),
        s["PAST"].alias("is_past"),
        s["DISABLED"].alias("is_disabled"),
        s["INACTIVE"].alias("is_inactive"),
    )


def relationship_list(
    relationship: DataFrame,
    relationship_type: DataFrame,
    contact: DataFrame,
    as_of,
    status: str = "ALL",
    extra: tuple[str, ...] = (),
    people: DataFrame | None = None,
) -> DataFrame:
    """Each relationship seen from both ends, with the counterpart and the label of that side.

    A self-loop is listed once, with the b->a label and direction a_b. Rows whose counterpart
    is missing or deleted are dropped; the focal contact's own state is not checked. `extra` names
    further relationship columns to return; `people` (counterpart_id and more) adds its columns for
    the counterpart.
    """
    rel = relationship.filter(status_flags(as_of)[status]).select(
        "id", "contact_id_a", "contact_id_b", "relationship_type_id", *extra
    )
    types = relationship_type.select(
        F.col("id").alias("relationship_type_id"), "label_a_b", "label_b_a"
    )
    loop = F.col("contact_id_a") == F.col("contact_id_b")
    sides = rel.join(types, "relationship_type_id").select(
        "id",
        "relationship_type_id",
        *extra,
        F.inline(
            F.array(
                F.struct(
                    F.col("contact_id_a").alias("contact_id"),
                    F.col("contact_id_b").alias("counterpart_id"),
                    F.when(loop, F.col("label_b_a")).otherwise(F.col("label_a_b")).alias("label"),
                    F.lit("a_b").alias("direction"),
                    F.lit(True).alias("_keep"),
                ),
                F.struct(
                    F.col("contact_id_b").alias("contact_id"),
                    F.col("contact_id_a").alias("counterpart_id"),
                    F.col("label_b_a").alias("label"),
                    F.lit("b_a").alias("direction"),
                    (~loop).alias("_keep"),
                ),
            )
        ),
    )
    tables = [(live_contact_ids(contact, "counterpart_id"), "left_semi")]
    if people is not None:
        tables.append((people, "left"))
    return joined_evenly(sides.filter("_keep").drop("_keep"), "counterpart_id", *tables).select(
        "contact_id",
        F.col("id").alias("relationship_id"),
        "counterpart_id",
        "relationship_type_id",
        "label",
        "direction",
        *extra,
        *([c for c in people.columns if c != "counterpart_id"] if people is not None else []),
    )


def chosen_relationships(
    relationship: DataFrame, relationship_ids: list[int] | None = None, relationship_type_ids: list[int] | None = None
) -> DataFrame:
    """The relationships with one of the ids and one of the types; None asks for all."""
    if relationship_ids is not None:
        relationship = relationship.filter(F.col("id").isin(list(relationship_ids)))
    if relationship_type_ids is not None:
        relationship = relationship.filter(F.col("relationship_type_id").isin(list(relationship_type_ids)))
    return relationship


SORTS = ("relation", "sort_name", "start_date", "end_date", "city", "state", "email", "phone")


def sorted_pages(listing: DataFrame, sort: str, direction: str, size: int) -> DataFrame:
    """listing with the page, position and total of every row in its contact's list.

    Text sorts without regard to case. Nulls come first ascending and last descending; ties go by
    relationship id. A contact with very many relationships is numbered by many tasks.
    """
    if sort not in SORTS or direction not in ("asc", "desc"):
        raise ValueError(f"cannot sort by {sort} {direction}")
    if size < 1:
        raise ValueError("a page holds at least one row")
    value = F.col(sort) if sort in ("start_date", "end_date") else F.lower(sort)
    order = [value.asc_nulls_first() if direction == "asc" else value.desc_nulls_last(), F.col("relationship_id").asc()]
    numbered = number_within(listing, ["contact_id"], order, "position", "total")
    return numbered.withColumn("page", F.ceil(F.col("position") / size).cast("int"))


def primary_emails(email: DataFrame) -> DataFrame:
    """(contact_id, email): the primary address with the smallest id, one row per contact."""
    return (
        email.filter(is_true("is_primary"))
        .groupBy("contact_id")
        .agg(F.min_by("email", "id").alias("email"))
    )


def relationship_details(listing: DataFrame, contact: DataFrame, email: DataFrame) -> DataFrame:
    """Listing rows with the counterpart's names, job title and primary e-mail, never multiplied."""
    people = contact.select(
        F.col("id").alias("counterpart_id"), "sort_name", "display_name", "job_title"
    )
    mails = primary_emails(email).withColumnRenamed("contact_id", "counterpart_id")
    return listing.join(people, "counterpart_id", "left").join(mails, "counterpart_id", "left").select(
        "contact_id", "relationship_id", "counterpart_id", "label",
        "sort_name", "display_name", "job_title", "email",
    )


def relationship_count(relationship: DataFrame, contact: DataFrame, as_of, status: str = "ALL") -> DataFrame:
    """(contact_id, relationship_count): relationships per side whose other end is live; a live
    self-loop counts on both sides."""
    rel = relationship.filter(status_flags(as_of)[status])
    sides = rel.select(
        "id",
        F.inline(
            F.array(
                F.struct(F.col("contact_id_a").alias("contact_id"), F.col("contact_id_b").alias("other"), F.lit("a").alias("side")),
                F.struct(F.col("contact_id_b").alias("contact_id"), F.col("contact_id_a").alias("other"), F.lit("b").alias("side")),
            )
        ),
    )
    sides = joined_evenly(sides, "other", (live_contact_ids(contact, "other"), "left_semi"))
    # Relationship ids are unique, so each (id, side) row is counted once without a distinct.
    return sides.groupBy("contact_id").agg(F.count(F.lit(1)).alias("relationship_count"))


def folded_names(contact: DataFrame) -> DataFrame:
    """(counterpart_id, _name): sort names without case, by which pages are ordered."""
    return contact.select(F.col("id").alias("counterpart_id"), F.lower("sort_name").alias("_name"))


def relationship_page(
    listing: DataFrame,
    page: int = 1,
    size: int = 25,
    sort: list[tuple[str, bool]] | None = None,
) -> DataFrame:
    """(contact_id, relationship_id, position) on one page of every contact's listing, which has the
    counterparts' folded_names.

    Ordered by type id, counterpart sort name without case, then relationship id. The filter on
    the row number lets Spark keep only the first page*size rows per contact before the
    shuffle, so a contact with very many relationships never lands whole in one task.
    """
    if sort:
        # A caller-chosen order (column, ascending) over listing columns or "sort_name";
        # relationship id breaks ties so positions are stable.
        keys = [
            (F.col("_name") if c == "sort_name" else F.col(c)).asc_nulls_first() if asc
            else (F.col("_name") if c == "sort_name" else F.col(c)).desc_nulls_last()
            for c, asc in sort
        ]
        w = Window.partitionBy("contact_id").orderBy(*keys, "relationship_id")
    else:
        w = Window.partitionBy("contact_id").orderBy(
            "relationship_type_id", F.col("_name").asc_nulls_first(), "relationship_id"
        )
    ranked = listing.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= F.lit(page * size)).filter(
        F.col("position") > F.lit((page - 1) * size)
    ).select("contact_id", "relationship_id", "position")


def _directed_types(relationship_type: DataFrame) -> DataFrame:
    """Active relationship types as (type, direction, label, required type and sub-type)."""
    return relationship_type.filter(is_true("is_active")).select(
        F.col("id").alias("relationship_type_id"),
        F.inline(
            F.array(
                F.struct(
                    F.lit("a_b").alias("direction"), F.col("label_a_b").alias("label"),
                    F.col("contact_type_a").alias("need_type"), F.col("contact_sub_type_a").alias("need_sub"),
                ),
                F.struct(
                    F.lit("b_a").alias("direction"), F.col("label_b_a").alias("label"),
                    F.col("contact_type_b").alias("need_type"), F.col("contact_sub_type_b").alias("need_sub"),
                ),
            )
        ),
    )


def eligible_types(contact: DataFrame, relationship_type: DataFrame) -> DataFrame:
    """(contact_id, relationship_type_id, direction, label) whose side constraints a contact meets.

    The type-level match is resolved on the small set of distinct contact types first, so the
    contact table meets the types through an equi-join on contact_type.
    """
    directed = _directed_types(relationship_type)
    kinds = contact.select("contact_type").distinct()
    per_kind = F.broadcast(
        kinds.join(
            F.broadcast(directed),
            F.col("need_type").isNull() | (F.col("need_type") == F.col("contact_type")),
        )
    )
    return (
        contact.select(F.col("id").alias("contact_id"), "contact_type", "contact_sub_type")
        .join(per_kind, "contact_type")
        .filter(
            F.col("need_sub").isNull()
            | F.coalesce(F.array_contains("contact_sub_type", F.col("need_sub")), F.lit(False))
        )
        .select("contact_id", "relationship_type_id", "direction", "label")
    )


def dedupe_type_labels(eligible: DataFrame, preferred: str = "a_b") -> DataFrame:
    """Drop, where a label repeats within a contact, the entries not in the preferred direction."""
    w = Window.partitionBy("contact_id", "label")
    return (
        eligible.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter((F.col("_n") < 2) | (F.col("direction") == F.lit(preferred)))
        .drop("_n")
    )


TARGET_TYPES = ("Individual", "Organization", "Household")


def types_for_target(relationship_type: DataFrame) -> DataFrame:
    return relationship_type.filter(F.col("contact_type_b").isin(*TARGET_TYPES)).select(
        F.col("contact_type_b").alias("target_type"),
        F.col("id").alias("relationship_type_id"),
        "label_a_b",
    )


def current_employer(contact: DataFrame) -> DataFrame:
    return contact.filter(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("contact_id"), "employer_id", "organization_name"
    )


def orphan_references(relationship: DataFrame, contact: DataFrame, relationship_type: DataFrame) -> DataFrame:
    """(relationship_id, column, missing_id) for every declared key with no matching row."""
    ids = contact.select(F.col("id").alias("_ref"))
    type_ids = relationship_type.select(F.col("id").alias("_ref"))

    def broken(col: str, ref: DataFrame) -> DataFrame:
        return (
            relationship.select(F.col("id").alias("relationship_id"), F.col(col).alias("_ref"))
            .filter(F.col("_ref").isNotNull())
            .join(ref, "_ref", "left_anti")
            .select("relationship_id", F.lit(col).alias("column"), F.col("_ref").alias("missing_id"))
        )

    return (
        broken("contact_id_a", ids)
        .unionByName(broken("contact_id_b", ids))
        .unionByName(broken("relationship_type_id", type_ids))
    )


def own_current_relationships(
    principal: DataFrame, relationship: DataFrame, relationship_type: DataFrame, contact: DataFrame, as_of
) -> DataFrame:
    """(user_id, relationship_id, counterpart_id, label) of each user's active, unended
    relationships whose counterpart is live; a self-loop once, with the b->a label."""
    rel = relationship.filter(is_true("is_active") & not_ended(as_of))
    listing = relationship_list(rel, relationship_type, contact, as_of, "ALL")
    return listing.join(
        principal.select(F.col("user_id").alias("contact_id")), "contact_id", "left_semi"
    ).select(
        F.col("contact_id").alias("user_id"), "relationship_id", "counterpart_id", "label"
    )


def relationship_tab(own: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of own_current_relationships the user may view, with may_edit and a per-user total.

    The total is counted after access filtering and joined back, instead of a window over the
    user, so a user with very many relationships is aggregated partially before the shuffle.
    """
    d = decisions.groupBy("user_id", "contact_id").agg(
        F.bool_or((F.col("operation") == "View") & F.col("allowed")).alias("_view"),
        F.bool_or((F.col("operation") == "Edit") & F.col("allowed")).alias("may_edit"),
    ).withColumnRenamed("contact_id", "counterpart_id")
    kept = own.join(d, ["user_id", "counterpart_id"]).filter("_view").drop("_view")
    totals = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return kept.join(totals, "user_id").select(
        "user_id", "relationship_id", "counterpart_id", "label", "may_edit", "total"
    )
