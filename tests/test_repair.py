"""Mistyped invoice numbers put right. All numbers are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from billfold import jobs
from billfold.operators import skew
from tests.builders import write_tables

DAY, TS = dt.date(2026, 4, 30), dt.datetime(2026, 5, 1)
# Two registered numbers differ in case only, so neither stands for a third form.
REGISTER = ["INV-1", "INV-2", "INV-é", "Twin", "TWIN", " INV-7"]
REPAIRED = {
    "INV-1": "INV-1", " inv-1 ": "INV-1", "inv-2": "INV-2", "inv-É": "inv-É", "inv-é": "INV-é", "twin": "twin", "TWIN ": "TWIN ",
    "Twin": "Twin", "INV-7": " INV-7", "INV-9": "INV-9", "": "", " ": " ", None: None, "INV-1\t": "INV-1\t",
}


@pytest.mark.parametrize("hot", [10_000, 1])
def test_only_keys_with_one_match_are_replaced(spark, monkeypatch, hot):
    monkeypatch.setattr(skew, "HOT_KEYS", hot)
    keys = [*REPAIRED, *[" inv-1 "] * 5]
    charges = (1.0, None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
    folder = write_tables(spark, {
        "invoice_register": [(n, "A", DAY, TS) for n in REGISTER],
        "invoice_stats": [(k, *charges, "stats/a.csv", i, TS) for i, k in enumerate(keys)],
        "nonusage_charges": [("inv-2", *charges, "nonusage/a.csv", 2, TS)] * 2,
    })
    target = os.path.join(tempfile.mkdtemp(), "repaired")
    found = jobs.repair_extract_keys(spark, folder, target).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(
        [repr(("invoice_stats", "stats/a.csv", i, k, REPAIRED[k])) for i, k in enumerate(keys)]
        + [repr(("nonusage_charges", "nonusage/a.csv", 2, "inv-2", "INV-2"))] * 2)
    written = spark.read.parquet(f"{target}/invoice_stats.parquet").orderBy("src_line")
    assert [tuple(r) for r in written.collect()] == [
        (REPAIRED[k], *charges, "stats/a.csv", i, TS) for i, k in enumerate(keys)]

    # A second repair, of the repaired extracts, changes nothing.
    spark.read.parquet(f"{folder}/invoice_register.parquet").write.parquet(f"{target}/invoice_register.parquet")
    again = jobs.repair_extract_keys(spark, target).collect()
    assert len(again) == len(found) and all(r.delivered_key == r.invoice_id for r in again)
