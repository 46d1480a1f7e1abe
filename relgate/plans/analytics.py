"""Reach statistics jobs: per-user counts, most exposed contacts, estimates and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relgate import DEFAULT_AS_OF
from relgate.operators import analytics as an
from relgate.operators import graph
from relgate.session import cut_lineage
from relgate.sources.tables import Tables


def user_reach_counts(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(user_id, direct, inherited, transitive) access set sizes, zeros included."""
    t = Tables(spark, path)
    arcs = cut_lineage(graph.permission_arcs(t.relationship, t.contact, as_of))
    direct = graph.direct_access(t.principal, arcs)
    inherited = cut_lineage(graph.inherited_access(direct, arcs, t.contact))
    transitive = graph.transitive_access(direct, arcs, t.contact, inherited=inherited)
    return an.reach_counts(t.principal, direct=direct, inherited=inherited, transitive=transitive)


def most_exposed_contacts(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """(contact_id, users, rank): the k contacts the most users reach (inherited access)."""
    t = Tables(spark, path)
    arcs = graph.permission_arcs(t.relationship, t.contact, as_of)
    inherited = graph.inherited_access(graph.direct_access(t.principal, arcs), arcs, t.contact)
    return an.most_exposed(inherited, k)


def approx_reach_size(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, lg_k: int = 14) -> DataFrame:
    """(user_id, estimated_reach): estimated transitive access set size per user."""
    t = Tables(spark, path)
    arcs = graph.permission_arcs(t.relationship, t.contact, as_of)
    return an.approx_transitive_reach(t.principal, arcs, t.contact, lg_k)


def approx_group_reach(spark: SparkSession, path: str, lg_k: int = 14) -> DataFrame:
    """(group_id, estimated_contacts): estimated distinct contacts ever added per group."""
    return an.approx_group_reach(Tables(spark, path).subscription_history, lg_k)


def reach_size_quantiles(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(q, reach_size) for the median, 90th and 99th percentile of inherited access set sizes."""
    t = Tables(spark, path)
    arcs = graph.permission_arcs(t.relationship, t.contact, as_of)
    inherited = graph.inherited_access(graph.direct_access(t.principal, arcs), arcs, t.contact)
    sizes = an.reach_counts(t.principal, size=inherited)
    return an.size_quantiles(sizes)
