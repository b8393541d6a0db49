"""Billing figures and statement changes on small made-up invoices with expected rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from billfold import jobs
from tests.builders import write_tables

TS = dt.datetime(2026, 3, 1)
APRIL, MAY = dt.date(2026, 4, 30), dt.date(2026, 5, 31)
RAW_HEADER = (
    "InvoiceNumber,CurrentGrossCharges,DiscountsPromotionsFees,Taxes,CurrentNetCharges,"
    "PreviousBalance,PaymentsReceived,Adjustments,TotalBalance"
)

# Account A has three invoices, the last of them known from a raw delivery only. Two
# invoices have no account, and one invoice number is in no register.
TABLES = {
    "invoice_register": [
        ("A-2", "A", MAY, TS), ("A-1", "A", APRIL, TS), ("A-3", "A", MAY, dt.datetime(2026, 3, 2)),
        ("N-1", None, APRIL, TS), ("N-2", None, MAY, TS),
    ],
    "invoice_stats": [
        ("A-1", 10.0, -1.0, 2.0, 11.0, 0.0, 0.0, 0.0, 11.0, "stats/2026-03-01/a.csv", 2, TS),
        ("A-2", 20.0, 0.0, 1.0, 21.0, 11.0, -11.0, None, 22.0, "stats/2026-03-01/a.csv", 3, TS),
        ("A-2", 99.0, 0.0, 1.0, 99.0, 99.0, -99.0, 0.0, 99.0, "stats/2026-03-01/a.csv", 4, TS),
        ("N-1", 5.0, None, 0.0, 5.0, 0.0, 0.0, 0.0, 5.0, "stats/2026-03-01/a.csv", 5, TS),
        ("X-1", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "stats/2026-03-01/a.csv", 6, TS),
    ],
    "outbound_usage": [
        ("N-1", 1, "1:00", 1.5, 2, "2:00", None, 3, "3:00", 3.0, "outbound/2026-03-01/a.csv", 2, TS),
        ("A-1", 4, "4:00", 4.0, 5, "5:00", 5.0, 6, "6:00", 1.0, "outbound/2026-04-02/b.csv", 2, TS),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    folder = write_tables(spark, TABLES)
    lines = [RAW_HEADER, "A-3,7,0,0,7,22.5,0,0,29.5", "A-1,0,0,0,0,0,0,0,0", "N-2,x,0,0,0,0,0,0,0"]
    rows = [("stats", "raw/stats/2026-05-31/c.csv", n, line) for n, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, "extract string, src_file string, line_no int, line string").write.parquet(
        os.path.join(folder, "extract_lines.parquet"))
    return folder


def test_account_history(spark, folder):
    got = {r["invoice_id"]: r for r in jobs.account_billing_history(spark, folder).collect()}
    columns = ("account_no", "position", "TotalBalance", "prior_total", "carry_difference", "net_change")
    assert {k: tuple(r[c] for c in columns) for k, r in got.items()} == {
        "A-1": ("A", 1, 11.0, None, None, None),
        "A-2": ("A", 2, 22.0, 11.0, 0.0, 10.0),
        "A-3": ("A", 3, 29.5, 22.0, 0.5, -14.0),
        "N-1": (None, 1, 5.0, None, None, None),
        "N-2": (None, 1, None, None, None, None),
    }


def test_cycle_totals(spark, folder):
    got = {r["cycle_end"]: r for r in jobs.cycle_billing_totals(spark, folder).collect()}
    columns = ("invoices", "with_stats", "CurrentGrossCharges", "DiscountsPromotionsFees", "TotalBalance")
    assert {k: tuple(r[c] for c in columns) for k, r in got.items()} == {
        APRIL: (2, 2, 15.0, -1.0, 16.0),
        MAY: (3, 2, 27.0, 0.0, 51.5),
    }


def test_reconciliation(spark, folder):
    got = {r["invoice_id"]: tuple(r)[1:] for r in jobs.statement_reconciliation(spark, folder).collect()}
    assert got == {
        "A-1": (10.0, 0.0, 0.0, 0.0, "balanced"),
        "A-2": (0.0, 20.0, 0.0, 1.0, "unbalanced"),
        "A-3": (0.0, None, None, None, "incomplete"),
        "N-1": (4.5, 0.5, None, 0.0, "incomplete"),
        "N-2": (0.0, None, None, None, "incomplete"),
        "X-1": (0.0, 1.0, -2.0, -3.0, "unbalanced"),
    }


def test_changes_count_only_the_section_that_grew(spark, folder):
    """A-1's outbound placeholder gives way to three detail rows; what follows moves down unchanged."""
    got = [tuple(r) for r in jobs.statement_changes(spark, folder, since="2026-04-01").collect()]
    assert got == [("A-1", 24, 26, 3, 13)]
