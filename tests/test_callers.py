"""Customers per period from daily sketches. All calls are made up."""

from __future__ import annotations

import datetime as dt
import random

from billfold import jobs
from billfold.plans.callers import daily_callers, rolling_callers

SCHEMA = "user_id bigint, day date"
START = dt.date(2026, 2, 20)


def count_exactly(calls: list[tuple]) -> dict:
    calls = [c for c in calls if None not in c]
    first, last = min(d for _, d in calls), max(d for _, d in calls)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    return {day: [len({u for u, d in calls if 0 <= (day - d).days < p}) for p in (1, 7, 30)] for day in days}


def test_estimates_are_close_for_every_day(spark):
    rng = random.Random(6)
    days = [START + dt.timedelta(i) for i in range(45) if i not in (3, 4, 20, 21, 22, 23, 24, 25, 26, 27, 28)]
    calls = [(rng.randrange(4000), rng.choice(days)) for _ in range(20_000)] + [(1, days[0])] * 50
    calls += [(None, days[0]), (5, None), (7, days[-1])]
    found = jobs.rolling_active_callers(spark, spark.createDataFrame(calls, SCHEMA)).collect()
    expected = count_exactly(calls)
    assert sorted(r.day for r in found) == sorted(expected)
    for row in found:
        for estimate, exact in zip(row[1:], expected[row.day], strict=True):
            assert abs(estimate - exact) <= 0.03 * exact


def test_days_can_be_added_without_their_calls(spark):
    first = daily_callers(spark.createDataFrame([(1, START), (2, START)], SCHEMA))
    more = daily_callers(spark.createDataFrame([(2, START), (3, START), (3, START + dt.timedelta(2))], SCHEMA))
    found = {r.day: tuple(r[1:]) for r in rolling_callers(first.union(more)).collect()}
    assert found == {START: (3, 3, 3), START + dt.timedelta(1): (0, 3, 3), START + dt.timedelta(2): (1, 3, 3)}
    assert rolling_callers(daily_callers(spark.createDataFrame([], SCHEMA))).count() == 0
