"""Relationship types that fit the two ends of a relationship better than its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import flag
from relgate.session import cut_lineage


def _kind() -> F.Column:
    """Stands for a contact's type and set of sub-types, which is all that constraints look at."""
    return F.xxhash64("contact_type", F.array_sort(F.array_distinct(F.coalesce("contact_sub_type", F.array().cast("array<string>")))))


def _fits(kinds: DataFrame, relationship_type: DataFrame) -> DataFrame:
    """(kind, relationship_type_id, side): the sides of relationship types a kind of contact may take."""
    sides = relationship_type.select(
        F.col("id").alias("relationship_type_id"),
        F.inline(
            F.array(*(
                F.struct(F.lit(s).alias("side"), F.col(f"contact_type_{s}").alias("need"), F.col(f"contact_sub_type_{s}").alias("need_sub"))
                for s in ("a", "b")
            ))
        ),
    )
    meets = (F.col("need").isNull() | (F.col("need") == F.col("contact_type"))) & (
        F.col("need_sub").isNull() | F.coalesce(F.array_contains("contact_sub_type", F.col("need_sub")), F.lit(False))
    )
    return kinds.join(F.broadcast(sides), meets).select("kind", "relationship_type_id", "side")


def type_suggestions(
    relationship: DataFrame, relationship_type: DataFrame, contact: DataFrame, sub_type_only: bool = False
) -> DataFrame:
    """(relationship_id, relationship_type_id, direction, label): active types that fit both ends of
    each relationship whose own type is unknown or doesn't.

    Contacts fall into few kinds by their type and sub-types. Every kind is compared with the types
    once, and every pair of kinds that a relationship joins is decided once, however many
    relationships join it. With sub_type_only, only types that ask for a sub-type on the side that
    contact_id_a takes are suggested. Relationships with an end missing from contact are left out.
    """
    people = contact.select("id", "contact_type", "contact_sub_type", _kind().alias("kind"))
    kinds = people.groupBy("kind").agg(F.first(F.struct("contact_type", "contact_sub_type")).alias("k")).select("kind", "k.*")
    fits = cut_lineage(_fits(kinds, relationship_type))
    as_a, as_b = (
        fits.filter(F.col("side") == s).select(F.col("relationship_type_id").alias("type_id"), F.col("kind").alias(f"kind_{s}"))
        for s in ("a", "b")
    )
    ends = relationship.select("id", F.col("relationship_type_id").alias("type_id"), "contact_id_a", "contact_id_b")
    for s in ("a", "b"):
        ends = ends.join(people.select(F.col("id").alias(f"contact_id_{s}"), F.col("kind").alias(f"kind_{s}")), f"contact_id_{s}")
    ends = cut_lineage(ends.select(F.col("id").alias("relationship_id"), "type_id", "kind_a", "kind_b"))

    met = ends.select("type_id", "kind_a", "kind_b").distinct()
    pair = ["kind_a", "kind_b"]
    broken = met.join(as_a, ["type_id", "kind_a"], "left_semi").join(as_b, ["type_id", "kind_b"], "left_semi")
    broken = cut_lineage(met.join(broken, ["type_id", *pair], "left_anti"))
    offered = relationship_type.filter(flag("is_active")).select(
        F.col("id").alias("type_id"), "label_a_b", "label_b_a",
        F.col("contact_sub_type_a").isNotNull().alias("sub_a"), F.col("contact_sub_type_b").isNotNull().alias("sub_b"),
    )
    pairs = broken.select(*pair).distinct()
    swapped = as_b.withColumnRenamed("kind_b", "kind_a"), as_a.withColumnRenamed("kind_a", "kind_b")
    found = [
        pairs.join(first, "kind_a").join(second, ["type_id", "kind_b"]).join(F.broadcast(offered), "type_id")
        .filter(F.lit(not sub_type_only) | F.col(f"sub_{direction[0]}"))
        .select(*pair, F.col("type_id").alias("relationship_type_id"), F.lit(direction).alias("direction"), F.col(f"label_{direction}").alias("label"))
        for direction, (first, second) in (("a_b", (as_a, as_b)), ("b_a", swapped))
    ]
    suggestions = broken.join(found[0].unionByName(found[1]), pair)
    return ends.join(suggestions, ["type_id", *pair]).select("relationship_id", "relationship_type_id", "direction", "label")
