"""Predicates over relationships, flags and user capabilities.

Three notions of "live" exist and are kept apart on purpose: access arcs check both dates,
listings and expiry check only the end date, and the access decision checks neither.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capability names a principal may hold.
ACCESS_BACKEND = "access backend"
VIEW_MY_CONTACT = "view my contact"
EDIT_MY_CONTACT = "edit my contact"
VIEW_ASSIGNED = "view assigned contacts"
EDIT_ASSIGNED = "edit assigned contacts"
VIEW_ALL = "view all contacts"
EDIT_ALL = "edit all contacts"
ACCESS_DELETED = "access deleted contacts"

VIEW = "View"
EDIT = "Edit"


def as_date(as_of) -> Column:
    """A date literal from a string, date or Column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def flag(name: str) -> Column:
    """A boolean flag where null never grants."""
    return F.coalesce(F.col(name), F.lit(False))


def is_true(name: str) -> Column:
    """A filter condition on a boolean column that Parquet scans can evaluate (pushed down);
    a null row is dropped by the filter, so null never passes."""
    return F.col(name) == F.lit(True)


def started(as_of, start: str = "start_date") -> Column:
    return F.col(start).isNull() | (F.col(start) <= as_date(as_of))


def not_ended(as_of, end: str = "end_date") -> Column:
    """Null end means open; the end day itself still counts."""
    return F.col(end).isNull() | (F.col(end) >= as_date(as_of))


def ended(as_of, end: str = "end_date") -> Column:
    """Strictly before as_of; a null end date never ends."""
    return F.coalesce(F.col(end) < as_date(as_of), F.lit(False))


def live_at(as_of) -> Column:
    """Active, started and not ended: the filter access arcs and inheritance use."""
    return is_true("is_active") & started(as_of) & not_ended(as_of)


def has_cap(name: str, caps: str = "capabilities") -> Column:
    """True when the capability list holds name; null lists mean no capabilities."""
    return F.coalesce(F.array_contains(F.col(caps), F.lit(name)), F.lit(False))


def global_for(op: Column | str, caps: str = "capabilities") -> Column:
    """Users who bypass per-contact checks for an operation: edit-all, or view-all on View."""
    op = F.lit(op) if isinstance(op, str) else op
    return has_cap(EDIT_ALL, caps) | ((op == F.lit(VIEW)) & has_cap(VIEW_ALL, caps))


def assigned_for(op: Column | str, caps: str = "capabilities") -> Column:
    """Users whose grants come from relationships: edit-assigned, or view-assigned on View."""
    op = F.lit(op) if isinstance(op, str) else op
    return has_cap(EDIT_ASSIGNED, caps) | ((op == F.lit(VIEW)) & has_cap(VIEW_ASSIGNED, caps))


def operations() -> Column:
    """The two operations, to explode one row per user into one row per (user, operation)."""
    return F.explode(F.array(F.lit(VIEW), F.lit(EDIT)))
