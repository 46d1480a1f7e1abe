import datetime as dt

import pytest

from relgate.operators import memberships as mem
from relgate.operators.membership_calendar import membership_calendar


@pytest.mark.parametrize("cap", [0, 1, 2, None])
def test_calendar_leads_from_one_day_to_the_last(spark, cap):
    """Replaying the changes on the copies of the first day gives those of every later day."""
    rows = [
        # id, recipient, start, end: freed places, a newcomer with a smaller id, and two carriers for one contact
        (1, 11, "2026-02-01", "2026-02-10"),
        (2, 12, None, None),
        (3, 13, None, "2026-01-31"),
        (4, 14, None, None),
        (5, 13, "2026-02-05", "2026-02-20"),
        (6, 15, "2026-03-01", None),
        (7, 11, None, None),
    ]
    tables = {
        "relationship": ("id long, contact_id_b long, start_date string, end_date string", rows),
        "contact": ("id long, is_deceased boolean", [(10, None), *((i, False) for i in range(11, 16))]),
        "relationship_type": ("id long, name_a_b string, name_b_a string", [(1, "Employer of", "Employee of")]),
        "membership_status": (
            "id long, name string, is_current_member boolean", [(1, "Current", True), (2, "Deceased", False)]
        ),
        "membership_type": (
            "id long, inherit_via array<struct<relationship_type_id: long, direction: string>>", [(1, [(1, "a_b")])]
        ),
        "membership": (
            "id long, contact_id long, membership_type_id long, status_id long, owner_membership_id long, max_related int",
            [(1, 10, 1, 1, None, cap)],
        ),
    }
    t = {name: spark.createDataFrame(data, schema) for name, (schema, data) in tables.items()}
    t["relationship"] = t["relationship"].selectExpr(
        "id", "1L as relationship_type_id", "10L as contact_id_a", "contact_id_b", "true as is_active",
        "cast(start_date as date) start_date", "cast(end_date as date) end_date",
    )
    order = ["membership", "membership_type", "membership_status", "relationship", "relationship_type", "contact"]
    args = [t[name] for name in order]

    def copies(day):
        wanted = mem.capped_copies(mem.desired_copies(*args, day.isoformat()), t["membership_status"])
        return {r.contact_id for r in wanted.filter("granted").collect()}

    first = dt.date(2026, 1, 15)
    changes = membership_calendar(*args, first.isoformat(), 60).collect()
    held = copies(first)
    for day in (first + dt.timedelta(n) for n in range(1, 61)):
        today = [r for r in changes if r.change_date == day]
        lost, gained = ({r.contact_id for r in today if r.change == kind} for kind in ("lost", "gained"))
        assert lost <= held and not gained & held
        held = held - lost | gained
        if today or day == first + dt.timedelta(60):
            assert held == copies(day)
