"""Where the two access rules disagree: the search filter and the decision on one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import (
    EDIT,
    EDIT_ASSIGNED,
    EDIT_MY_CONTACT,
    VIEW,
    VIEW_MY_CONTACT,
    global_for,
    has_cap,
    operations,
)
from relgate.operators.access import decision_arcs
from relgate.operators.graph import live_contact_ids, relationship_allow_list

GRANT = ["user_id", "contact_id", "operation"]


def record_grants(
    principal: DataFrame, relationship: DataFrame, contact: DataFrame, reach: DataFrame, second_degree: bool = False
) -> DataFrame:
    """(user_id, contact_id, operation) that the decision on a single record allows, over all live
    contacts and not only those related to the user; rows may repeat. `reach` is each user's access set.

    Users who may view or edit all contacts are left out for that operation. For the others a grant
    comes from the own record, from the relationship allow list, or from an active relationship that
    begins at the user or in its access set, so contacts are found by joins along relationships.
    """
    live = live_contact_ids(contact, "contact_id")
    ops = principal.select("user_id", "capabilities").withColumn("operation", operations())
    op = F.col("operation")
    ops = ops.filter(~global_for(op))
    own = ops.filter(
        ((op == F.lit(VIEW)) & has_cap(VIEW_MY_CONTACT)) | ((op == F.lit(EDIT)) & has_cap(EDIT_MY_CONTACT))
    ).select("user_id", F.col("user_id").alias("contact_id"), "operation")
    asked = ops.filter((op == F.lit(VIEW)) | has_cap(EDIT_ASSIGNED)).groupBy("user_id").agg(
        F.collect_set("operation").alias("asked")
    )

    listed = relationship_allow_list(principal, relationship, contact, second_degree).join(asked, "user_id").select(
        "user_id", "contact_id", F.explode("asked").alias("operation")
    )
    start = reach.select("user_id", F.col("contact_id").alias("s")).unionByName(
        principal.select("user_id", F.col("user_id").alias("s"))
    )
    arcs = decision_arcs(relationship).withColumnsRenamed({"c": "contact_id", "op": "operation"})
    beyond = (
        start.distinct()
        .join(asked, "user_id")
        .join(arcs.join(live, "contact_id", "left_semi"), "s")
        .filter(F.array_contains("asked", F.col("operation")))
        .select(*GRANT)
    )
    return own.unionByName(listed).join(live, "contact_id", "left_semi").select(*GRANT).unionByName(beyond)


def rule_conflicts(search: DataFrame, record: DataFrame) -> DataFrame:
    """(user_id, contact_id, operation, granted_by) for each grant that only one of the two has."""
    both = search.select(*GRANT, F.lit("search").alias("rule")).unionByName(record.select(*GRANT, F.lit("record").alias("rule")))
    grants = both.groupBy(*GRANT).agg(F.min("rule").alias("granted_by"), F.max("rule").alias("other"))
    return grants.filter(F.col("granted_by") == F.col("other")).drop("other")
