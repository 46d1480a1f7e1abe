"""Declared schemas of the contact-network tables.

Tables are read with these schemas instead of inferring them, so every job sees the same
types whatever the files carry; a column absent from the files reads as null.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ID = LongType()
STR = StringType()
BOOL = BooleanType()
DATE = DateType()
TS = TimestampNTZType()

CUSTOM_VALUES = ArrayType(_s(("custom_field_id", ID), ("value", STR)))

RELATIONSHIP_VALUE_FIELDS = [
    ("start_date", DATE),
    ("end_date", DATE),
    ("is_active", BOOL),
    ("description", STR),
    ("is_permission_a_b", BOOL),
    ("is_permission_b_a", BOOL),
    ("is_permission_a_b_v", BOOL),
    ("is_permission_b_a_v", BOOL),
    ("case_id", ID),
    ("custom_values", CUSTOM_VALUES),
]

# Value columns a relationship change request may supply.
RELATIONSHIP_VALUE_COLUMNS = [n for n, _ in RELATIONSHIP_VALUE_FIELDS]

# Columns of the stored relationship table, in order (custom values excluded).
RELATIONSHIP_COLUMNS = [
    "id", "contact_id_a", "contact_id_b", "relationship_type_id",
    "start_date", "end_date", "is_active", "description",
    "is_permission_a_b", "is_permission_b_a", "is_permission_a_b_v", "is_permission_b_a_v",
    "case_id",
]

SCHEMAS = {
    "contact": _s(
        ("id", ID), ("contact_type", STR), ("contact_sub_type", ArrayType(STR)),
        ("sort_name", STR), ("display_name", STR), ("organization_name", STR),
        ("job_title", STR), ("employer_id", ID), ("primary_contact_id", ID),
        ("is_deleted", BOOL), ("is_deceased", BOOL),
        ("created_date", TS), ("modified_date", TS),
    ),
    "relationship": _s(
        ("id", ID), ("contact_id_a", ID), ("contact_id_b", ID), ("relationship_type_id", ID),
        *RELATIONSHIP_VALUE_FIELDS,
    ),
    "relationship_type": _s(
        ("id", ID), ("name_a_b", STR), ("label_a_b", STR), ("name_b_a", STR),
        ("label_b_a", STR), ("contact_type_a", STR), ("contact_type_b", STR),
        ("contact_sub_type_a", STR), ("contact_sub_type_b", STR), ("is_active", BOOL),
        ("always_permission_a_b", BOOL), ("always_permission_b_a", BOOL),
    ),
    "principal": _s(("user_id", ID), ("capabilities", ArrayType(STR))),
    "relationship_request": _s(
        ("request_id", ID), ("submitted_at", TS), ("relationship_id", ID),
        ("contact_id", ID), ("other_contact_id", ID), ("relationship_type_key", STR),
        *RELATIONSHIP_VALUE_FIELDS,
        ("supplied", ArrayType(STR)),
    ),
    "contact_group": _s(
        ("id", ID), ("name", STR), ("title", STR), ("visibility", STR),
        ("is_active", BOOL), ("is_hidden", BOOL), ("saved_search_id", ID),
        ("parents", ArrayType(ID)), ("group_type", ArrayType(STR)),
    ),
    "group_contact": _s(("id", ID), ("group_id", ID), ("contact_id", ID), ("status", STR)),
    "subscription_history": _s(
        ("id", ID), ("contact_id", ID), ("group_id", ID), ("date", TS),
        ("method", STR), ("status", STR), ("tracking", STR),
    ),
    "membership": _s(
        ("id", ID), ("contact_id", ID), ("membership_type_id", ID), ("status_id", ID),
        ("owner_membership_id", ID), ("max_related", IntegerType()),
        ("join_date", DATE), ("start_date", DATE), ("end_date", DATE), ("source", STR),
    ),
    "membership_type": _s(
        ("id", ID), ("name", STR), ("member_of_contact_id", ID), ("duration_unit", STR),
        ("max_related", IntegerType()),
        ("inherit_via", ArrayType(_s(("relationship_type_id", ID), ("direction", STR)))),
        ("is_active", BOOL),
    ),
    "membership_status": _s(
        ("id", ID), ("name", STR), ("label", STR), ("is_current_member", BOOL),
        ("is_active", BOOL),
    ),
    "email": _s(
        ("id", ID), ("contact_id", ID), ("location_type_id", ID), ("email", STR),
        ("is_primary", BOOL), ("on_hold", BOOL),
    ),
    "address": _s(
        ("id", ID), ("contact_id", ID), ("street_address", STR), ("city", STR), ("postal_code", STR),
        ("state_province", STR), ("country", STR), ("is_primary", BOOL),
    ),
    "phone": _s(("id", ID), ("contact_id", ID), ("phone", STR), ("phone_type", STR), ("is_primary", BOOL)),
    "contact_tag": _s(("id", ID), ("contact_id", ID), ("tag_id", ID)),
    "saved_search": _s(
        ("id", ID), ("contact_types", ArrayType(STR)), ("group_ids", ArrayType(ID)), ("tag_ids", ArrayType(ID)),
        ("operator", STR),
    ),
}

# Lookup tables of fixed size: safe to broadcast whatever the scale of the other tables.
FIXED_SIZE_TABLES = frozenset(
    {"relationship_type", "membership_type", "membership_status", "saved_search"}
)
