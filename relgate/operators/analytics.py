"""Reach statistics: counts per user, most exposed contacts, sketches and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgate.operators.common import materialized
from relgate.operators.graph import relay_arcs
from relgate.session import cut_lineage


def reach_counts(principal: DataFrame, **sets: DataFrame) -> DataFrame:
    """One row per user with the row count of each named (user_id, contact_id) set, zeros included."""
    out = principal.select("user_id")
    for name, df in sets.items():
        counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "user_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def most_exposed(reach: DataFrame, k: int = 100) -> DataFrame:
    """(contact_id, users, rank): the k contacts in the most users' access sets; ties by id.
    Spark takes a top-k per partition before merging, so only k rows are ranked together."""
    # Access sets hold distinct (user, contact) pairs, so a plain count is a distinct count.
    users = reach.groupBy("contact_id").agg(F.count(F.lit(1)).alias("users"))
    top = users.orderBy(F.col("users").desc(), "contact_id").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("users").desc(), "contact_id")))


def approx_transitive_reach(
    principal: DataFrame, arcs: DataFrame, contact: DataFrame, lg_k: int = 14, max_rounds: int = 1000
) -> DataFrame:
    """(user_id, estimated_reach): the size of each user's transitive access set, estimated
    without materializing it.

    Every live contact carries a HyperLogLog sketch of the contacts it reaches; each round a
    contact's sketch takes in the sketches of the targets that changed in the previous round,
    until no estimate changes. Sketches only grow, so a round stores those that changed, and the
    union of all that were stored for a contact is its current one. A user's estimate is the union over its own arcs. Memory
    per contact is bounded by the sketch size (2^lg_k registers), whatever the reach; with
    lg_k = 14 the relative standard error is about 0.8%.
    """
    relay = cut_lineage(relay_arcs(arcs, contact))
    relay_sources = relay.select(F.col("src").alias("dst")).distinct()
    base = relay.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    sketches = moved = cut_lineage(base.select("src", "sk", F.hll_sketch_estimate("sk").alias("est"), F.lit(0).alias("round")))
    for round_ in range(1, max_rounds + 1):
        # Only contacts with an arc into a contact whose sketch changed can change.
        grew = materialized(moved.select(F.col("src").alias("dst")))
        affected = materialized(relay.join(grew, "dst", "left_semi").select("src").distinct())
        fed = relay.join(moved.select(F.col("src").alias("dst"), F.col("sk").alias("child")), "dst")
        own = sketches.join(affected, "src", "left_semi")
        grown = (
            fed.select("src", "child", F.lit(None).cast("double").alias("est"), F.lit(-1).alias("round"))
            .unionByName(own.select("src", F.col("sk").alias("child"), "est", "round"))
            .groupBy("src")
            .agg(F.hll_union_agg("child", True).alias("sk"), F.max_by("est", "round").alias("_old"))
            .select("src", "sk", F.hll_sketch_estimate("sk").alias("est"), F.lit(round_).alias("round"), "_old")
        )
        moved = cut_lineage(grown.filter(F.col("est") != F.col("_old")).drop("_old"))
        if moved.isEmpty():
            break
        sketches = sketches.unionByName(moved)
    else:
        raise RuntimeError(f"reach sketches did not converge in {max_rounds} rounds")

    users = principal.select(F.col("user_id").alias("src"))
    own = arcs.join(users, "src", "left_semi").select("src", "dst")
    first = own.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("child"))
    beyond = own.join(relay_sources, "dst", "left_semi").join(
        sketches.select(F.col("src").alias("dst"), F.col("sk").alias("child")), "dst"
    ).select("src", "child")
    per_user = first.unionByName(beyond).groupBy("src").agg(F.hll_union_agg("child", True).alias("sk"))
    est = per_user.select(F.col("src").alias("user_id"), F.hll_sketch_estimate("sk").cast("double").alias("estimated_reach"))
    return principal.select("user_id").join(est, "user_id", "left").select(
        "user_id", F.coalesce(F.col("estimated_reach"), F.lit(0.0)).alias("estimated_reach")
    )


def approx_group_reach(subscription_history: DataFrame, lg_k: int = 14) -> DataFrame:
    """(group_id, estimated_contacts): distinct contacts ever Added per group.

    A HyperLogLog sketch per group is built with partial aggregation, so a group holding a
    large share of the log never gathers its rows in one task. Small groups stay in the
    sketch's exact list mode; large ones have a relative standard error near 0.8% at lg_k 14.
    """
    sketches = subscription_history.groupBy("group_id").agg(
        F.hll_sketch_agg(F.when(F.col("status") == "Added", F.col("contact_id")), lg_k).alias("_sk")
    )
    return sketches.select("group_id", F.hll_sketch_estimate("_sk").cast("double").alias("estimated_contacts"))


def size_quantiles(sizes: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(q, reach_size): approximate percentiles of a size column; each result is a member of the
    population with rank error at most 1/accuracy."""
    agg = sizes.agg(F.percentile_approx("size", list(qs), accuracy).alias("_p"))
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("reach_size")))
    ).select(F.col("q").cast("double"), F.col("reach_size").cast("bigint"))
