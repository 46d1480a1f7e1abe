"""Inherited memberships over time: who gains or loses one as carrying relationships begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgate.functions.predicates import flag, is_true
from relgate.operators.common import within_limit
from relgate.operators.memberships import DECEASED, carrying_arcs, owner_memberships
from relgate.operators.spans import merged_spans, span_changes, span_of_dates
from relgate.session import cut_lineage

PAIR = ["owner_membership_id", "contact_id"]


def membership_calendar(
    membership: DataFrame,
    membership_type: DataFrame,
    membership_status: DataFrame,
    relationship: DataFrame,
    relationship_type: DataFrame,
    contact: DataFrame,
    as_of,
    days: int,
) -> DataFrame:
    """(owner_membership_id, contact_id, change_date, change) for the days after as_of.

    Only the date moves; statuses, flags and the memberships' own dates stay as stored. A copy without
    a cap holds as long as any relationship carries it. Copies under a cap are ranked anew whenever a
    relationship that can matter to their owner begins or ends, not once for each day.
    """
    offers = cut_lineage(
        _offers(membership, membership_type, membership_status, relationship, relationship_type, contact, as_of, days)
    )
    free = offers.filter("room is null").select(*PAIR, "first", "last")
    held = free.unionByName(_held_under_cap(offers.filter("room > 0"), days))
    return span_changes(merged_spans(held, PAIR), PAIR, as_of, days)


def _offers(
    membership, membership_type, membership_status, relationship, relationship_type, contact, as_of, days
) -> DataFrame:
    """(owner_membership_id, contact_id, relationship_id, room, first, last): each relationship that
    would carry a membership to a contact, and when. room is the owner's cap, null where none applies."""
    status = membership_status.select(F.col("id").alias("status_id"), flag("is_current_member").alias("current"))
    owners = owner_memberships(membership, membership_status).join(status, "status_id").select(
        F.col("id").alias("owner_membership_id"), "membership_type_id", F.col("contact_id").alias("giver"), "current", "max_related"
    )
    carriers = (
        carrying_arcs(relationship, relationship_type, membership_type)
        .filter(is_true("is_active"))
        .select("membership_type_id", "giver", "recipient", "relationship_id", *span_of_dates(as_of, days))
        .filter("first <= last")
    )
    people = contact.select(F.col("id").alias("recipient"), flag("is_deceased").alias("dead"))
    deceased = membership_status.filter(F.col("name") == F.lit(DECEASED)).orderBy("id").limit(1)
    deceased_counts = F.coalesce(deceased.select(flag("is_current_member")).scalar(), F.lit(False))
    counts = F.when(F.col("dead"), deceased_counts).otherwise(F.col("current"))
    return (
        owners.join(carriers, ["membership_type_id", "giver"])
        .filter(F.col("recipient") != F.col("giver"))
        .join(people, "recipient")
        .select(
            "owner_membership_id", F.col("recipient").alias("contact_id"), "relationship_id",
            F.when(counts, F.col("max_related")).alias("room"), "first", "last",
        )
    )


def _held_under_cap(offers: DataFrame, days: int) -> DataFrame:
    """The spans in which each contact is among the first `room` of its owner, by relationship id.

    Contacts whose relationship holds throughout and that fill the cap shut out everything after them.
    What is left of an owner is at most its cap and the changing relationships before that point, and
    it is ranked once for each day on which one of them begins or ends.
    """
    owner, order = ["owner_membership_id"], ["relationship_id", "contact_id"]
    steady = (F.col("first") == 0) & (F.col("last") == days)
    lasting = offers.filter(steady).groupBy(*PAIR, "room").agg(F.min("relationship_id").alias("relationship_id"))
    full = (
        within_limit(lasting, owner, order, "room", "granted")
        .filter("granted")
        .groupBy(*owner, "room")
        .agg(F.count("*").alias("n"), F.max(F.struct(*order)).alias("last_place"))
        .filter("n = room")
        .select(*owner, "last_place")
    )
    rivals = offers.join(full, owner, "left").filter(
        F.col("last_place").isNull() | (F.struct(*order) <= F.col("last_place"))
    )
    rivals = cut_lineage(rivals.drop("last_place"))
    changing = rivals.filter(~steady).select(*owner).distinct()
    rivals = rivals.join(changing, owner, "left_semi")

    turns = rivals.select(*owner, F.explode(F.array("first", F.col("last") + 1)).alias("day")).filter(F.col("day") <= days).distinct()
    following = F.lead("day").over(Window.partitionBy(*owner).orderBy("day"))
    turns = turns.withColumn("until", F.coalesce(following - 1, F.lit(days)))
    ranked = (
        rivals.join(turns, owner)
        .filter(F.col("day").between(F.col("first"), F.col("last")))
        .groupBy(*PAIR, "day", "until", "room")
        .agg(F.min("relationship_id").alias("relationship_id"))
    )
    held = within_limit(ranked, [*owner, "day"], order, "room", "granted").filter("granted")
    return held.select(*PAIR, F.col("day").alias("first"), F.col("until").alias("last"))
