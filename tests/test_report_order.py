"""Ranked reports come in their stated order: largest value first, missing values last."""

import pytest

from marquee.plans import events

RANKED = [(events.fees_by_activity_artist, "total_fee"), (events.average_fee, "average_fee"), (events.ticket_revenue, "revenue"),
          (events.attendance_by_activity, "attendees"), (events.shows_by_address, "shows"), (events.repeat_attendees, "shows")]


def falling(values: list) -> bool:
    known = [v for v in values if v is not None]
    return known == sorted(known, reverse=True) and values[:len(known)] == known


@pytest.mark.parametrize("job,value", RANKED, ids=[job.__name__ for job, _ in RANKED])
def test_largest_values_come_first(spark, odd_dir, job, value):
    values = [r[value] for r in job(spark, odd_dir).collect()]
    assert len(set(values)) > 1 and falling(values)


def test_balances_fall_within_each_year(spark, odd_dir):
    rows = events.show_balance(spark, odd_dir).collect()
    years = [r.year for r in rows]
    assert years == sorted(years)
    assert all(falling([r.balance for r in rows if r.year == year]) for year in set(years))
