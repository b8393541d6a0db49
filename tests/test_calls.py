"""Single calls priced, totalled into usage extracts, and counted while in progress. All calls are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from billfold import jobs
from billfold.layout import OUTBOUND, DIRECTORY
from billfold.plans.calls import peak_concurrency, rate_calls
from billfold.sources.tables import read_section

CALLS = "invoice_id string, extract string, bucket int, seconds bigint, charge double"


def test_calls_become_extracts_that_statements_read(spark):
    rows = [
        ("A", "outbound_usage", 1, 59, 0.1), ("A", "outbound_usage", 1, 62, 0.2), ("A", "outbound_usage", 3, 0, 0.005),
        ("A", "directory_usage", 1, 3600, 7.0), ("B", "outbound_usage", 2, 5, 1.0), ("B", "outbound_usage", 2, 5, 1.0),
        (None, "outbound_usage", 1, 1, 1.0), ("B", None, 1, 1, 1.0), ("B", "letters", 1, 1, 1.0), ("C", "ring_to_usage", 1, None, None),
    ]
    target = f"{tempfile.mkdtemp()}/usage"
    totals = jobs.write_usage_extracts(spark, spark.createDataFrame(rows, CALLS), target)
    assert {tuple(r) for r in totals.collect()} == {
        ("outbound_usage", "A", 2, "2:01", 0.3, 0, "0:00", 0.0, 1, "0:00", 0.01),
        ("outbound_usage", "B", 0, "0:00", 0.0, 2, "0:10", 2.0, 0, "0:00", 0.0),
        ("directory_usage", "A", 1, "60:00", 7.0, None, None, None, None, None, None),
        ("ring_to_usage", "C", 1, "0:00", 0.0, 0, "0:00", 0.0, 0, "0:00", 0.0),
    }
    rejected = spark.read.parquet(f"{target}/rejected_calls")
    assert {tuple(r) for r in rejected.collect()} == set(rows[6:9])
    assert {r.invoice_id: r.g1_minsec for r in read_section(spark, target, OUTBOUND).collect()} == {"A": "2:01", "B": "0:00"}
    assert [r.g1_charges for r in read_section(spark, target, DIRECTORY).collect()] == [7.0]
    with pytest.raises(FileExistsError):
        jobs.write_usage_extracts(spark, spark.createDataFrame(rows, CALLS), target)


def peaks_by_trying_every_moment(calls: list[tuple]) -> set[tuple]:
    by_user = defaultdict(list)
    for user, begins, ends in calls:
        if user is not None and begins is not None and ends is not None and begins < ends:
            by_user[user].append((begins, ends))
    found = set()
    for user, own in by_user.items():
        moments = sorted({t for call in own for t in call})
        level = {t: sum(a <= t < b for a, b in own) for t in moments}
        peak = max(level.values())
        seconds = sum((b - a).total_seconds() for a, b in zip(moments, moments[1:]) if level[a] == peak)
        found.add((user, len(own), peak, min(t for t in moments if level[t] == peak), round(seconds, 6)))
    return found


def test_peaks_equal_trying_every_moment(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 1, 22)
    calls = []
    for _ in range(400):
        begins = start + dt.timedelta(minutes=rng.randrange(0, 6000, 30), microseconds=rng.choice([0, 0, 500_001]))
        calls.append((rng.choice([1, 1, 1, 2, 3]), begins, begins + dt.timedelta(minutes=rng.choice([30, 60, 90, 4000]))))
    calls += [(4, start, start + dt.timedelta(days=40)), (4, start + dt.timedelta(days=20), start + dt.timedelta(days=21))]
    calls += [(5, start, start), (None, start, start + dt.timedelta(1)), (5, None, start), (5, start, None)]
    schema = "user_id bigint, begins timestamp_ntz, ends timestamp_ntz"
    found = peak_concurrency(spark.createDataFrame(calls, schema)).collect()
    assert {(*r[:4], round(r[4], 6)) for r in found} == peaks_by_trying_every_moment(calls)
    assert len(found) == 4
    assert peak_concurrency(spark.createDataFrame([], schema)).count() == 0


def test_rates_equal_looking_back_from_every_call(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)

    def moment():
        return rng.choice([None, *(start + dt.timedelta(minutes=20 * rng.randrange(400)) for _ in range(15))])

    users = [1, 1, 1, 1, 2, 3, None]
    calls = [(i, rng.choice(users), moment(), rng.choice([None, -3.0, 0.5, 59.9, 600.0])) for i in range(500)]
    calls += calls[:20] + [(0, 9, start, 60.0), (0, 9, start, 61.0)]
    rates = [(rng.choice(users), moment(), i // 2, rng.choice([None, 0.0, 5.0, 12.5])) for i in range(150)]
    rates += [(1, start + dt.timedelta(hours=5), 7, cents) for cents in (1.0, 3.0, 2.0)]
    expected = set()
    for call_id, user, begins, length in calls:
        set_before = [] if user is None or begins is None else [
            (at, rate_id, cents) for who, at, rate_id, cents in rates
            if who == user and at is not None and cents is not None and at <= begins
        ]
        seconds = int(max(length or 0, 0))
        at, _, cents = max(set_before, default=(None, None, None))
        rate = None if at is None else cents / 100
        expected.add((call_id, user, begins, seconds, length, rate, at, None if at is None else seconds / 60 * rate))
    call_schema = "call_id bigint, user_id bigint, begins timestamp_ntz, length double"
    rate_schema = "user_id bigint, set_at timestamp_ntz, rate_id bigint, cents double"
    given = spark.createDataFrame(rates, rate_schema)
    found = [tuple(r) for r in rate_calls(spark.createDataFrame(calls, call_schema), given).collect()]
    assert len(found) == len(expected)
    assert set(found) == {(*row[:4], *row[5:]) for row in expected}
    assert rate_calls(spark.createDataFrame([], call_schema), given).count() == 0
