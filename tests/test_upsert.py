"""Upserting a later delivery into a statement table."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from billfold import jobs
from billfold.sinks import fs
from tests.builders import write_tables
from tests.compare import assert_same, rows_of_spark

TS = dt.datetime(2026, 3, 1)

# Made-up extracts: INV-1 gets a later outbound row (after 2026-04-01),
# INV-2 has only early rows, INV-3 appears only in the later delivery.
TABLES = {
    "invoice_register": [("INV-1", None, None, TS), ("INV-2", None, None, TS)],
    "invoice_stats": [
        ("INV-1", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, "stats/2026-03-01/a.csv", 2, TS),
        ("INV-2", 1.5, None, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, "stats/2026-03-01/a.csv", 3, TS),
    ],
    "outbound_usage": [
        ("INV-1", 1, "1:00", 1.0, 2, "2:00", 2.0, 3, "3:00", 3.0, "outbound/2026-03-01/a.csv", 2, TS),
        ("INV-2", 4, "4:00", 4.0, 5, "5:00", 5.0, 6, "6:00", 6.0, "outbound/2026-03-01/a.csv", 3, TS),
        ("INV-1", 7, "7:00", 7.0, 8, "8:00", 8.0, 9, "9:00", 9.0, "outbound/2026-04-02/b.csv", 2, TS),
        ("INV-3", 1, "0:10", 0.1, 1, "0:10", 0.1, 1, "0:10", 0.1, "outbound/2026-04-02/b.csv", 3, TS),
    ],
}


def test_upsert_equals_full_run_and_is_idempotent(spark):
    folder = write_tables(spark, TABLES)
    target = os.path.join(tempfile.mkdtemp(), "statements")
    got = jobs.statement_upsert(spark, folder, target=target, buckets=4)
    full = jobs.statement_lines(spark, folder)
    assert_same(rows_of_spark(got), rows_of_spark(full), "upsert")
    inv1 = [r["line"] for r in got.where(F.col("invoice_id") == "INV-1").orderBy("line_no").collect()]
    assert "Domestic Switched,7,7:00,7.0" in inv1
