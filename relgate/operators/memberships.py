"""Memberships passed along relationships: carrying edges, owed copies, caps and revocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.functions.predicates import flag, is_true, live_at, not_ended
from relgate.operators.common import within_limit

DECEASED, EXPIRED, PENDING = "Deceased", "Expired", "Pending"


def inheriting_relationships(relationship: DataFrame, membership_type: DataFrame, membership_type_id: int) -> DataFrame:
    """(relationship_id, direction) along which one membership type passes; when the type lists
    no relationship types, every relationship qualifies with a null direction."""
    mt = membership_type.filter(F.col("id") == F.lit(membership_type_id))
    via = mt.select(F.explode("inherit_via").alias("v")).select(
        F.col("v.relationship_type_id").alias("relationship_type_id"), F.col("v.direction").alias("direction")
    ).distinct()
    listed = relationship.join(via, "relationship_type_id").select(F.col("id").alias("relationship_id"), "direction")
    unlisted = relationship.select(F.col("id").alias("relationship_id"), F.lit(None).cast("string").alias("direction"))
    n_listed = mt.select(F.coalesce(F.size("inherit_via"), F.lit(0))).scalar()
    return listed.unionByName(unlisted.filter(F.coalesce(n_listed, F.lit(0)) <= 0))


def carrying_arcs(relationship: DataFrame, relationship_type: DataFrame, membership_type: DataFrame) -> DataFrame:
    """(membership_type_id, relationship_id, giver, recipient, rel columns) for every relationship
    whose type a membership type lists: a_b passes from a to b, b_a from b to a, and a
    symmetric type passes both ways."""
    via = membership_type.select(
        F.col("id").alias("membership_type_id"), F.explode("inherit_via").alias("v")
    ).select(
        "membership_type_id",
        F.col("v.relationship_type_id").alias("relationship_type_id"),
        F.col("v.direction").alias("direction"),
    )
    sym = relationship_type.select(
        F.col("id").alias("relationship_type_id"), (F.col("name_a_b") == F.col("name_b_a")).alias("_sym")
    )
    dirs = via.join(sym, "relationship_type_id", "left").select(
        "membership_type_id",
        "relationship_type_id",
        F.explode(
            F.when(F.coalesce(F.col("_sym"), F.lit(False)), F.array(F.lit("a_b"), F.lit("b_a"))).otherwise(
                F.array("direction")
            )
        ).alias("direction"),
    ).distinct()
    rel = relationship.select(
        F.col("id").alias("relationship_id"), "relationship_type_id", "contact_id_a", "contact_id_b",
        "is_active", "start_date", "end_date",
    )
    a_to_b = F.col("direction") == F.lit("a_b")
    return F.broadcast(dirs).join(rel, "relationship_type_id").select(
        "membership_type_id", "relationship_id", "relationship_type_id",
        F.when(a_to_b, F.col("contact_id_a")).otherwise(F.col("contact_id_b")).alias("giver"),
        F.when(a_to_b, F.col("contact_id_b")).otherwise(F.col("contact_id_a")).alias("recipient"),
        "is_active", "start_date", "end_date",
    )


def owner_memberships(membership: DataFrame, membership_status: DataFrame) -> DataFrame:
    """Own memberships (no owner) whose status is current or Pending."""
    ok = membership_status.filter(is_true("is_current_member") | (F.col("name") == F.lit(PENDING))).select(
        F.col("id").alias("status_id")
    )
    return membership.filter(F.col("owner_membership_id").isNull()).join(ok, "status_id", "left_semi")


def desired_copies(
    membership: DataFrame,
    membership_type: DataFrame,
    membership_status: DataFrame,
    relationship: DataFrame,
    relationship_type: DataFrame,
    contact: DataFrame,
    as_of,
) -> DataFrame:
    """(owner_membership_id, contact_id, status_id, max_related, carrier_id): one copy per owner
    and recipient over carrying relationships live at as_of, before any cap. carrier_id is the
    smallest carrying relationship id; a deceased recipient gets the Deceased status."""
    owners = owner_memberships(membership, membership_status).select(
        F.col("id").alias("owner_membership_id"), "membership_type_id",
        F.col("contact_id").alias("giver"), "status_id", "max_related",
    )
    arcs = carrying_arcs(relationship, relationship_type, membership_type).filter(live_at(as_of))
    people = contact.select(F.col("id").alias("recipient"), F.coalesce("is_deceased", F.lit(False)).alias("_dead"))
    deceased = membership_status.filter(F.col("name") == F.lit(DECEASED)).select(F.min("id")).scalar()
    copies = (
        owners.join(arcs.select("membership_type_id", "giver", "recipient", "relationship_id"), ["membership_type_id", "giver"])
        .filter(F.col("recipient") != F.col("giver"))
        .join(people, "recipient")
        .groupBy("owner_membership_id", "recipient")
        .agg(
            F.first("status_id").alias("_owner_status"),
            F.first("max_related").alias("max_related"),
            F.bool_or("_dead").alias("_dead"),
            F.min("relationship_id").alias("carrier_id"),
        )
    )
    return copies.select(
        "owner_membership_id",
        F.col("recipient").alias("contact_id"),
        F.when(F.col("_dead"), deceased).otherwise(F.col("_owner_status")).alias("status_id"),
        "max_related",
        "carrier_id",
    )


def _with_current(df: DataFrame, membership_status: DataFrame) -> DataFrame:
    cur = membership_status.select(F.col("id").alias("status_id"), flag("is_current_member").alias("_current"))
    return df.join(cur, "status_id", "left").withColumn("_current", F.coalesce("_current", F.lit(False)))


def capped_copies(desired: DataFrame, membership_status: DataFrame, existing_current: DataFrame | None = None) -> DataFrame:
    """Desired copies with `granted`: current copies fill each owner's max_related (less the
    owner's existing current copies) by carrier id, then contact id; others always pass."""
    d = _with_current(desired, membership_status)
    if existing_current is not None:
        d = d.join(existing_current, "owner_membership_id", "left").withColumn(
            "_room", F.col("max_related") - F.coalesce(F.col("_existing"), F.lit(0))
        )
    else:
        d = d.withColumn("_room", F.col("max_related"))
    current = within_limit(
        d.filter("_current"), ["owner_membership_id"], ["carrier_id", "contact_id"], "_room", "granted"
    )
    rest = d.filter(~F.col("_current")).withColumn("granted", F.lit(True))
    return current.unionByName(rest).drop("_current", "_room", "_existing")


def current_copy_counts(membership: DataFrame, membership_status: DataFrame) -> DataFrame:
    """(owner_membership_id, _existing): stored copies with a current status per owner."""
    return (
        _with_current(membership.filter(F.col("owner_membership_id").isNotNull()), membership_status)
        .filter("_current")
        .groupBy("owner_membership_id")
        .agg(F.count(F.lit(1)).alias("_existing"))
    )


def owed_copies(desired: DataFrame, membership: DataFrame) -> DataFrame:
    """Desired copies not stored yet under the same owner, whatever the stored status."""
    stored = membership.filter(F.col("owner_membership_id").isNotNull()).select("owner_membership_id", "contact_id")
    return desired.join(stored, ["owner_membership_id", "contact_id"], "left_anti")


def revoke_inherited(
    membership: DataFrame,
    membership_type: DataFrame,
    relationship: DataFrame,
    relationship_type: DataFrame,
    as_of,
) -> DataFrame:
    """(membership_id, owner_membership_id, contact_id) of stored copies that no active, unended
    carrying relationship supports, or whose owner row is gone."""
    copies = membership.filter(F.col("owner_membership_id").isNotNull()).select(
        F.col("id").alias("membership_id"), "owner_membership_id", F.col("contact_id").alias("recipient")
    )
    owners = membership.select(
        F.col("id").alias("owner_membership_id"), "membership_type_id", F.col("contact_id").alias("giver")
    )
    arcs = carrying_arcs(relationship, relationship_type, membership_type).filter(
        is_true("is_active") & not_ended(as_of)
    ).select("membership_type_id", "giver", "recipient").distinct()
    with_owner = copies.join(owners, "owner_membership_id", "left")
    supported = with_owner.join(arcs, ["membership_type_id", "giver", "recipient"], "left_semi").select("membership_id")
    return with_owner.join(supported, "membership_id", "left_anti").select(
        "membership_id", "owner_membership_id", F.col("recipient").alias("contact_id")
    )


def symmetric_ends(changed: DataFrame) -> DataFrame:
    """(giver, recipient) both ways for the two ends of each changed relationship."""
    a, b = F.col("contact_id_a"), F.col("contact_id_b")
    both = F.array(F.struct(a.alias("giver"), b.alias("recipient")), F.struct(b.alias("giver"), a.alias("recipient")))
    return changed.select(F.inline(both)).distinct()


def copies_between(membership: DataFrame, ends: DataFrame) -> DataFrame:
    """Inherited copies held by a recipient of ends from a membership of its giver."""
    owners = membership.select(F.col("id").alias("owner_membership_id"), F.col("contact_id").alias("giver"))
    copies = membership.join(ends.select(F.col("recipient").alias("contact_id")).distinct(), "contact_id", "left_semi")
    return (
        copies.join(owners, "owner_membership_id")
        .join(ends.withColumnRenamed("recipient", "contact_id"), ["giver", "contact_id"], "left_semi")
        .select(*membership.columns)
    )


def families_of(membership: DataFrame, contacts: DataFrame) -> DataFrame:
    """The own memberships of the given contacts (contact_id), and all copies inherited from them."""
    own = membership.filter(F.col("owner_membership_id").isNull()).join(contacts, "contact_id", "left_semi")
    copies = membership.join(own.select(F.col("id").alias("owner_membership_id")), "owner_membership_id", "left_semi")
    return own.select(*membership.columns).unionByName(copies.select(*membership.columns))


def expire_inherited(
    membership: DataFrame, membership_type: DataFrame, membership_status: DataFrame, relationship: DataFrame
) -> DataFrame:
    """(membership_id, old_status_id, new_status_id) for copies no relationship of a carrying
    type links to their owner in any state; the new status is Expired."""
    expired = membership_status.filter(F.col("name") == F.lit(EXPIRED)).select(F.min("id")).scalar()
    owners = membership.select(
        F.col("id").alias("owner_membership_id"), "membership_type_id", F.col("contact_id").alias("owner_contact")
    )
    copies = membership.filter(F.col("owner_membership_id").isNotNull()).drop("membership_type_id").join(
        owners, "owner_membership_id"
    )
    copies = copies.filter(~F.col("status_id").eqNullSafe(expired))
    via = membership_type.select(
        F.col("id").alias("membership_type_id"), F.explode("inherit_via.relationship_type_id").alias("relationship_type_id")
    ).distinct()
    links = F.broadcast(via).join(relationship, "relationship_type_id").select(
        "membership_type_id",
        F.least("contact_id_a", "contact_id_b").alias("_lo"),
        F.greatest("contact_id_a", "contact_id_b").alias("_hi"),
    ).distinct()
    keyed = copies.select(
        "id", "status_id", "membership_type_id",
        F.least("owner_contact", "contact_id").alias("_lo"),
        F.greatest("owner_contact", "contact_id").alias("_hi"),
    )
    return keyed.join(links, ["membership_type_id", "_lo", "_hi"], "left_anti").select(
        F.col("id").alias("membership_id"), F.col("status_id").alias("old_status_id"),
        expired.cast("bigint").alias("new_status_id"),
    )


def cap_audit(membership: DataFrame, membership_status: DataFrame) -> DataFrame:
    """Owner memberships whose current stored copies exceed max_related."""
    counts = current_copy_counts(membership, membership_status)
    owners = membership.filter(F.col("owner_membership_id").isNull() & F.col("max_related").isNotNull()).select(
        F.col("id").alias("owner_membership_id"), "max_related"
    )
    return (
        owners.join(counts, "owner_membership_id")
        .filter(F.col("_existing") > F.col("max_related"))
        .select(
            "owner_membership_id", "max_related",
            F.col("_existing").cast("bigint").alias("current_copies"),
            (F.col("_existing") - F.col("max_related")).cast("bigint").alias("excess"),
        )
    )


def membership_diff(desired: DataFrame, membership: DataFrame) -> DataFrame:
    """(owner_membership_id, contact_id, membership_id, action): keep the smallest stored copy
    of each desired (owner, contact), add missing ones and remove the rest."""
    key = ["owner_membership_id", "contact_id"]
    want = desired.select(*key).distinct().withColumn("_want", F.lit(True))
    stored = membership.filter(F.col("owner_membership_id").isNotNull()).select(*key, F.col("id").alias("membership_id"))
    first = stored.groupBy(*key).agg(F.min("membership_id").alias("_first"))
    s = stored.join(first, key).join(want, key, "left")
    kept = F.coalesce(F.col("_want"), F.lit(False)) & (F.col("membership_id") == F.col("_first"))
    from_stored = s.select(*key, "membership_id", F.when(kept, "keep").otherwise("remove").alias("action"))
    adds = want.join(stored.select(*key), key, "left_anti").select(
        *key, F.lit(None).cast("bigint").alias("membership_id"), F.lit("add").alias("action")
    )
    return from_stored.unionByName(adds)
