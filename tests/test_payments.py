"""Payments matched to debts cent by cent. All amounts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from billfold.layout import SUMMARY_FIELDS
from billfold.plans.payments import match_payments

REGISTER = "invoice_no string, account_no string, cycle_end date, issued_at timestamp_ntz"
TOTALS = ", ".join([f"{SUMMARY_FIELDS[0]} string", *(f"{c} double" for c in SUMMARY_FIELDS[1:])])


def settle_cent_by_cent(register: list[tuple], totals: dict[str, tuple]) -> tuple[dict, dict]:
    accounts = defaultdict(list)
    for invoice, account, cycle, issued in register:
        accounts[account or ("alone", invoice)].append((cycle, issued, invoice, account))
    matched, unpaid = Counter(), {}
    for rows in accounts.values():
        rows.sort()
        account = rows[0][3]

        def cents(invoice, field, sign=1):
            value = totals.get(invoice, {}).get(field)
            return max(0, round(sign * (value or 0) * 100))

        debts = [[0, None, cents(rows[0][2], "PreviousBalance")]]
        debts += [[i, r[2], cents(r[2], "CurrentNetCharges")] for i, r in enumerate(rows, 1)]
        left = [d[2] for d in debts]
        for row in rows:
            for _ in range(cents(row[2], "PaymentsReceived", -1)):
                at = next((i for i, x in enumerate(left) if x), None)
                if at is None:
                    matched[account, row[2], len(debts), None] += 1
                else:
                    left[at] -= 1
                    matched[account, row[2], debts[at][0], debts[at][1]] += 1
        for (no, invoice, size), rest in zip(debts, left):
            unpaid[account, rows[0][2] if account is None else None, no, invoice] = (size, rest)
    return matched, unpaid


def test_matches_equal_settling_cent_by_cent(spark):
    rng = random.Random(4)
    register, totals = [], {}
    for i in range(160):
        account = rng.choice([None, "A", "B", "C", *[f"X{k}" for k in range(25)]])
        register.append((f"I{i:03}", account, dt.date(2026, rng.randrange(1, 4), 28), dt.datetime(2026, 4, 1, rng.randrange(2))))
        if rng.random() < 0.9:
            amounts = [rng.choice([None, 0.0, -0.5, 0.07, 0.1, 0.29, 1.15, 2.0]) for _ in range(2)]
            paid = rng.choice([None, 0.0, 0.3, -0.07, -0.1, -0.57, -1.15, -4.0])
            totals[f"I{i:03}"] = {"CurrentNetCharges": amounts[0], "PreviousBalance": amounts[1], "PaymentsReceived": paid}
    rows = [(k, *(v.get(c) for c in SUMMARY_FIELDS[1:])) for k, v in totals.items()]
    matched, unpaid = match_payments(spark.createDataFrame(register, REGISTER), spark.createDataFrame(rows, TOTALS))
    expected, rests = settle_cent_by_cent(register, totals)
    found = matched.collect()
    assert {tuple(r) for r in found} == {(*k, n / 100) for k, n in expected.items()} and len(found) == len(expected)
    assert Counter(map(tuple, unpaid.collect())) == Counter((k[0], k[2], k[3], a / 100, b / 100) for k, (a, b) in rests.items())
    assert match_payments(spark.createDataFrame([], REGISTER), spark.createDataFrame([], TOTALS))[0].count() == 0
