"""Access over the relationship graph: arcs, direct, inherited and transitive reach.

Relationships are unpivoted into directed arcs so that every later step is an equi-join on a
single contact key; Catalyst can then push filters to the scan, prune columns and let adaptive
execution pick broadcast or sort-merge joins per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import ACCESS_DELETED, flag, has_cap, is_true, live_at
from relgate.operators.common import materialized, not_in
from relgate.session import cut_lineage


def contact_ids(contact: DataFrame, alias: str = "id") -> DataFrame:
    """Ids of existing contacts (soft-deleted ones included)."""
    return contact.select(F.col("id").alias(alias))


def live_contact_ids(contact: DataFrame, alias: str = "id") -> DataFrame:
    """Ids of contacts that are not soft-deleted."""
    return contact.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias(alias))


def missing_contacts(relationship: DataFrame, contact: DataFrame) -> DataFrame:
    """(id): contacts that relationships name but that have no row.

    There are few in a sound table, so broken relationships are found without moving all of them.
    """
    named = relationship.select(F.explode(F.array("contact_id_a", "contact_id_b")).alias("id"))
    return materialized(named.filter(F.col("id").isNotNull()).distinct().join(contact_ids(contact), "id", "left_anti"))


def with_existing_ends(relationship: DataFrame, contact: DataFrame) -> DataFrame:
    """Relationships whose two contact ends both exist."""
    return relationship.join(
        contact_ids(contact, "contact_id_a"), "contact_id_a", "left_semi"
    ).join(contact_ids(contact, "contact_id_b"), "contact_id_b", "left_semi")


PERMISSION_COLUMNS = [
    "contact_id_a", "contact_id_b", "start_date", "end_date", "is_active",
    "is_permission_a_b", "is_permission_b_a", "is_permission_a_b_v", "is_permission_b_a_v",
]


def permissioned_relationships(relationship: DataFrame) -> DataFrame:
    """Active relationships carrying any access flag, with only the columns access needs.

    Every access rule starts from these rows, so a job can materialize them once and derive
    all of its arc sets from this much smaller table instead of scanning relationships again.
    """
    return relationship.filter(
        is_true("is_active")
        & (
            is_true("is_permission_a_b") | is_true("is_permission_a_b_v")
            | is_true("is_permission_b_a") | is_true("is_permission_b_a_v")
        )
    ).select(*PERMISSION_COLUMNS)


def permission_arcs(relationship: DataFrame, contact: DataFrame, as_of) -> DataFrame:
    """Distinct directed access arcs (src, dst, can_edit) of live relationships.

    A live relationship gives a->b when it carries the a_b edit or view flag and b->a when it
    carries the b_a one; can_edit is set when any giving relationship has the edit flag.
    """
    rel = relationship.filter(
        live_at(as_of)
        & (
            is_true("is_permission_a_b") | is_true("is_permission_a_b_v")
            | is_true("is_permission_b_a") | is_true("is_permission_b_a_v")
        )
    ).select(
        "contact_id_a", "contact_id_b",
        "is_permission_a_b", "is_permission_a_b_v", "is_permission_b_a", "is_permission_b_a_v",
    )
    rel = with_existing_ends(rel, contact)
    arcs = rel.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("contact_id_a").alias("src"),
                    F.col("contact_id_b").alias("dst"),
                    flag("is_permission_a_b").alias("can_edit"),
                    (flag("is_permission_a_b") | flag("is_permission_a_b_v")).alias("grants"),
                ),
                F.struct(
                    F.col("contact_id_b").alias("src"),
                    F.col("contact_id_a").alias("dst"),
                    flag("is_permission_b_a").alias("can_edit"),
                    (flag("is_permission_b_a") | flag("is_permission_b_a_v")).alias("grants"),
                ),
            )
        )
    )
    return (
        arcs.filter("grants")
        .groupBy("src", "dst")
        .agg(F.bool_or("can_edit").alias("can_edit"))
    )


def user_ids(principal: DataFrame, alias: str = "user_id") -> DataFrame:
    return principal.select(F.col("user_id").alias(alias))


def direct_access(principal: DataFrame, arcs: DataFrame) -> DataFrame:
    """(user_id, contact_id) for every arc leaving a user."""
    return arcs.join(user_ids(principal, "src"), "src", "left_semi").select(
        F.col("src").alias("user_id"), F.col("dst").alias("contact_id")
    )


def relay_arcs(arcs: DataFrame, contact: DataFrame) -> DataFrame:
    """Arcs whose source may pass access on: an existing contact that is not deleted."""
    return arcs.join(live_contact_ids(contact, "src"), "src", "left_semi").select("src", "dst")


def one_hop(reach: DataFrame, relay: DataFrame) -> DataFrame:
    """Extend (user_id, contact_id) pairs by one relay arc; a pair comes once for each way to it."""
    return reach.join(relay, reach["contact_id"] == relay["src"]).select("user_id", F.col("dst").alias("contact_id"))


def inherited_access(direct: DataFrame, arcs: DataFrame, contact: DataFrame) -> DataFrame:
    """Direct grants plus exactly one more hop through live, non-deleted intermediaries."""
    return direct.unionByName(one_hop(direct, relay_arcs(arcs, contact))).distinct()


class RoundLimitExceeded(RuntimeError):
    """A fixpoint did not converge within the allowed number of rounds."""


def transitive_access(
    direct: DataFrame, arcs: DataFrame, contact: DataFrame, max_rounds: int = 1000, inherited: DataFrame | None = None
) -> DataFrame:
    """All contacts reachable by chains of arcs whose intermediaries are live contacts.

    Breadth-first from every user at once: each round extends only the pairs found in the
    previous round (the frontier) and removes pairs already reached. A small frontier is sent to
    the arcs and to the pairs reached, which then stay where they are. Each frontier is
    checkpointed to the shared checkpoint folder, so lineage stays one round deep and a lost
    executor recomputes at most one round. `inherited`, the access over one more hop, spares the
    first round if it is known already. Raises RoundLimitExceeded instead of returning a truncated
    result.
    """
    relay = cut_lineage(relay_arcs(arcs, contact))
    frontier = materialized(direct.select("user_id", "contact_id").distinct())
    parts = [frontier]
    for done in range(max_rounds):
        reached = _union_all(parts)
        found = one_hop(frontier, relay).distinct() if done or inherited is None else inherited
        new = materialized(not_in(found, reached, ["user_id", "contact_id"]))
        if new.isEmpty():
            return reached
        parts.append(new)
        frontier = new
    raise RoundLimitExceeded(f"transitive access did not converge in {max_rounds} rounds")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def edit_arcs(relationship: DataFrame, contact: DataFrame) -> DataFrame:
    """Arcs of active relationships carrying an edit flag, dates ignored; view flags don't count."""
    rel = relationship.filter(
        is_true("is_active") & (is_true("is_permission_a_b") | is_true("is_permission_b_a"))
    ).select("contact_id_a", "contact_id_b", "is_permission_a_b", "is_permission_b_a")
    rel = with_existing_ends(rel, contact)
    return (
        rel.select(
            F.inline(
                F.array(
                    F.struct(
                        F.col("contact_id_a").alias("src"),
                        F.col("contact_id_b").alias("dst"),
                        flag("is_permission_a_b").alias("on"),
                    ),
                    F.struct(
                        F.col("contact_id_b").alias("src"),
                        F.col("contact_id_a").alias("dst"),
                        flag("is_permission_b_a").alias("on"),
                    ),
                )
            )
        )
        .filter("on")
        .select("src", "dst")
        .distinct()
    )


def _ends_allowed(df: DataFrame, contact: DataFrame, col: str) -> DataFrame:
    """Keep rows whose contact `col` is not deleted, unless the user may access deleted ones."""
    state = contact.select(F.col("id").alias(col), F.col("is_deleted").alias("_del"))
    return df.join(state, col).filter(
        (F.col("_del") == F.lit(False)) | F.col("_may_deleted")
    ).drop("_del")


def relationship_allow_list(
    principal: DataFrame, relationship: DataFrame, contact: DataFrame, second_degree: bool = False
) -> DataFrame:
    """Contacts each user reaches over active edit arcs in one hop, or two with second_degree.

    Dates are ignored. Every contact on the path after the user must be live unless the user
    holds the access-deleted capability.
    """
    arcs = edit_arcs(relationship, contact)
    users = principal.select(
        F.col("user_id"), has_cap(ACCESS_DELETED).alias("_may_deleted")
    )
    first = users.join(arcs, users["user_id"] == arcs["src"]).select(
        "user_id", "_may_deleted", F.col("dst").alias("contact_id")
    )
    first = _ends_allowed(first, contact, "contact_id")
    out = first.select("user_id", "contact_id")
    if second_degree:
        second = first.join(arcs, first["contact_id"] == arcs["src"]).select(
            "user_id", "_may_deleted", F.col("dst").alias("contact_id")
        )
        second = _ends_allowed(second, contact, "contact_id")
        out = out.unionByName(second.select("user_id", "contact_id"))
    return out.distinct()


def lighter_ends(left: DataFrame, arcs: DataFrame, pairs: DataFrame, heavy_threshold: int) -> DataFrame:
    """The arcs (s, c, op) that meet rows at both ends, with _by_pairs: whether the pairs at c are
    no more than the left rows at s, or than heavy_threshold."""
    at_s = left.groupBy("s").agg(F.count(F.lit(1)).alias("_left"))
    at_c = pairs.groupBy("c", "op").agg(F.count(F.lit(1)).alias("_pairs"))
    by_pairs = F.col("_pairs") <= F.greatest(F.col("_left"), F.lit(heavy_threshold))
    return arcs.join(at_s, "s").join(at_c, ["c", "op"]).select("s", "c", "op", by_pairs.alias("_by_pairs"))


def pairs_joined_by_two_path(
    left: DataFrame, arcs: DataFrame, pairs: DataFrame, heavy_threshold: int = 16
) -> DataFrame:
    """The rows (u, c, op) of `pairs` for which some s has (u, s) in `left` and (s, c, op) in `arcs`.

    A triangle test that never expands a hot contact: each arc is matched from whichever of its
    ends meets fewer rows, the pairs at c or the left rows at s. Ends with at most heavy_threshold
    pairs are not compared. Both branches are equi-joins; no pair is produced twice.
    """
    marked = lighter_ends(left, arcs, pairs, heavy_threshold)
    from_pairs = (
        pairs.join(marked.filter("_by_pairs"), ["c", "op"])
        .join(left, ["u", "s"], "left_semi")
        .select("u", "c", "op")
    )
    from_left = (
        left.join(marked.filter("not _by_pairs"), "s")
        .select("u", "c", "op")
        .join(pairs, ["u", "c", "op"], "left_semi")
    )
    return from_pairs.unionByName(from_left).distinct()
