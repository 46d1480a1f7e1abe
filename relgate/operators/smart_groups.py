"""Smart groups, filled by their saved searches, and the recipients of mailings to groups.

A search may ask for members of other groups, smart ones included, even in a circle. Members are
therefore found in rounds: the first holds everybody that needs no other group, and each later one
only those who qualify through the members new in the round before. The sets grow to the smallest
ones that satisfy all searches, and each membership is followed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import flag, is_true
from relgate.functions.text import folded
from relgate.operators.graph import live_contact_ids
from relgate.operators.groups import ADDED, REMOVED, active_groups, group_descendants
from relgate.session import cut_lineage

MAILING_LIST = "Mailing List"


def _is_set(values: Column) -> Column:
    return F.coalesce(F.size(values) > 0, F.lit(False))


def search_hits(saved_search: DataFrame, contact: DataFrame, contact_tag: DataFrame) -> DataFrame:
    """(search_id, contact_id, found) for live contacts, by contact types and tags.

    found is true where a search finds the contact whatever groups it is in, and false where it only
    does so for a member of one of its groups. Searches that ask for nothing but a group have no rows
    of the second kind, as every member passes.
    """
    searches = saved_search.agg(
        F.collect_list(
            F.struct("id", "contact_types", "tag_ids", "group_ids", (F.upper("operator") == "OR").alias("either"))
        )
    ).scalar()
    tags = contact_tag.groupBy(F.col("contact_id").alias("id")).agg(F.collect_set("tag_id").alias("tags"))
    people = contact.filter(F.col("is_deleted") == F.lit(False)).select("id", "contact_type").join(tags, "id", "left")
    people = people.withColumn("searches", searches)

    def test(s: Column) -> Column:
        typed, tagged, grouped = (_is_set(s[c]) for c in ("contact_types", "tag_ids", "group_ids"))
        fits_type = typed & F.coalesce(F.array_contains(s["contact_types"], F.col("contact_type")), F.lit(False))
        fits_tag = tagged & F.coalesce(F.arrays_overlap(s["tag_ids"], F.col("tags")), F.lit(False))
        either = F.coalesce(s["either"], F.lit(False))
        fits_all = (fits_type | ~typed) & (fits_tag | ~tagged)
        found = F.when(either, fits_type | fits_tag | ~(typed | tagged | grouped)).otherwise(fits_all & ~grouped)
        by_group = ~either & grouped & (typed | tagged) & fits_all
        return F.struct(s["id"].alias("search_id"), found.alias("found"), by_group.alias("by_group"))

    tests = F.filter(F.transform("searches", test), lambda t: t["found"] | t["by_group"])
    return people.select(F.col("id").alias("contact_id"), F.inline(tests)).select("search_id", "contact_id", "found")


def _group_criteria(saved_search: DataFrame) -> DataFrame:
    """(search_id, group_id, tested): the groups each search asks for, and whether their members must
    also pass its other criteria."""
    joined_by_and = F.coalesce(F.upper("operator"), F.lit("AND")) != "OR"
    tested = joined_by_and & (_is_set(F.col("contact_types")) | _is_set(F.col("tag_ids")))
    return saved_search.select(F.col("id").alias("search_id"), F.explode("group_ids").alias("group_id"), tested.alias("tested")).distinct()


def _found_through_groups(members: DataFrame, criteria: DataFrame, hits: DataFrame) -> DataFrame:
    """The columns of criteria and contact_id, for members of the groups that searches ask for."""
    through = members.join(F.broadcast(criteria), "group_id").drop("group_id").distinct()
    passing = hits.filter(~F.col("found")).select("search_id", "contact_id")
    return through.filter(~F.col("tested")).unionByName(
        through.filter("tested").join(passing, ["search_id", "contact_id"], "left_semi").select(*through.columns)
    )


def saved_search_contacts(saved_search: DataFrame, contact: DataFrame, contact_tag: DataFrame, members: DataFrame) -> DataFrame:
    """(search_id, contact_id): the live contacts every saved search finds, given all group members."""
    hits = cut_lineage(search_hits(saved_search, contact, contact_tag))
    through = _found_through_groups(members, cut_lineage(_group_criteria(saved_search)), hits)
    return hits.filter("found").select("search_id", "contact_id").unionByName(through.select("search_id", "contact_id")).distinct()


def smart_group_members(
    contact_group: DataFrame,
    group_contact: DataFrame,
    contact: DataFrame,
    contact_tag: DataFrame,
    saved_search: DataFrame,
) -> DataFrame:
    """(group_id, contact_id): current members of every active group, smart and nested ones included.

    A group's own contacts are those Added to it and those its search finds, less those Removed from
    it. Its members are its own contacts and those of the groups below it, less those Removed from the
    group itself and deleted contacts.
    """
    removed = cut_lineage(group_contact.filter(F.col("status") == REMOVED).select("group_id", "contact_id").distinct())
    active = active_groups(contact_group).select(F.col("id").alias("group_id"))
    above = cut_lineage(
        group_descendants(contact_group).join(active, "group_id", "left_semi").withColumnRenamed("member_group_id", "own_id")
    )
    smart = contact_group.select(F.col("id").alias("own_id"), F.col("saved_search_id").alias("search_id")).dropna()
    hits = cut_lineage(search_hits(saved_search, contact, contact_tag).join(F.broadcast(smart), "search_id", "left_semi"))

    def members_through(own: DataFrame) -> DataFrame:
        """The members that groups get from own contacts (own_id, contact_id) of theirs or below."""
        own = own.join(removed.withColumnRenamed("group_id", "own_id"), ["own_id", "contact_id"], "left_anti")
        found = own.join(F.broadcast(above), "own_id").select("group_id", "contact_id").distinct()
        return found.join(removed, ["group_id", "contact_id"], "left_anti")

    asks = cut_lineage(_group_criteria(saved_search).join(smart, "search_id"))

    added = group_contact.filter(F.col("status") == ADDED).select(F.col("group_id").alias("own_id"), "contact_id")
    added = added.join(live_contact_ids(contact, "contact_id"), "contact_id", "left_semi")
    found = hits.filter("found").join(F.broadcast(smart), "search_id").select("own_id", "contact_id")
    new = reached = cut_lineage(members_through(added.unionByName(found)))
    while not new.isEmpty():
        through = _found_through_groups(new, asks, hits)
        new = cut_lineage(
            members_through(through.select("own_id", "contact_id")).join(reached, ["group_id", "contact_id"], "left_anti")
        )
        reached = reached.unionByName(new)
    return reached


def mailing_recipients(contact_group: DataFrame, members: DataFrame, contact: DataFrame, email: DataFrame) -> DataFrame:
    """(group_id, email, contact_id): whom a mailing to each active mailing group reaches.

    Each living member counts with its primary address only, and only if that is usable: not on hold
    and holding an @. Of members that share an address, the one with the smallest id gets the mail.
    """
    groups = active_groups(contact_group).filter(F.array_contains("group_type", MAILING_LIST)).select(F.col("id").alias("group_id"))
    primary = email.filter(is_true("is_primary")).groupBy("contact_id").agg(F.min_by(F.struct("email", "on_hold"), "id").alias("m"))
    usable = (
        primary.select("contact_id", "m.*")
        .filter(~flag("on_hold") & F.col("email").contains("@"))
        .select("contact_id", folded("email").alias("email"))
    )
    living = contact.filter(~flag("is_deceased")).select(F.col("id").alias("contact_id"))
    return (
        members.join(F.broadcast(groups), "group_id", "left_semi")
        .join(living, "contact_id", "left_semi")
        .join(usable, "contact_id")
        .groupBy("group_id", "email")
        .agg(F.min("contact_id").alias("contact_id"))
    )
