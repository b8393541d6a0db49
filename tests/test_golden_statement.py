"""The keyless statement of one hand-built invoice, line for line."""

from __future__ import annotations

import os
import tempfile

import pytest

from billfold import jobs
from billfold.sinks.fs import TargetExistsError
from tests.builders import TS, write_tables

# Made-up invoice: the first stats row lacks Taxes (taken from the second row),
# outbound has two rows (the last one is printed), inbound is empty, the last
# ring-to group is empty.
GOLDEN_TABLES = {
    "invoice_stats": [
        ("INV-1001", 700.50, -20.25, None, 736.25, 300.00, -300.00, 0.00, 736.25, "stats/a.csv", 2, TS),
        ("INV-1001", 1.0, 1.0, 56.0, 1.0, 1.0, 1.0, 1.0, 1.0, "stats/a.csv", 3, TS),
    ],
    "outbound_usage": [
        ("INV-1001", 1, "61:00", 1.0, 1, "61:00", 1.0, 1, "61:00", 1.0, "outbound/a.csv", 2, TS),
        ("INV-1001", 120, "340:15", 45.50, 80, "210:05", 22.25, 6, "48:30", 31.75, "outbound/a.csv", 3, TS),
    ],
    "directory_usage": [("INV-1001", 3, "12:30", 4.50, "da/a.csv", 2, TS)],
    "calling_card_usage": [
        ("INV-1001", 10, "35:20", 7.0, 2, "26:45", 12.5, 1, "0:50", 1.5, "cc/a.csv", 2, TS),
    ],
    "ring_to_usage": [
        ("INV-1001", 15, "44:00", 5.5, 0, "0:00", 0.0, None, None, None, "rt/a.csv", 2, TS),
    ],
    "nonusage_charges": [
        ("INV-1001", 100.0, 250.0, 0.0, 40.0, 15.0, 25.0, 0.0, 140.0, "nu/a.csv", 2, TS),
    ],
}

GOLDEN_LINES = """Data,Value
InvoiceNumber,INV-1001
CurrentGrossCharges,700.5
DiscountsPromotionsFees,-20.25
Taxes,56.0
CurrentNetCharges,736.25
PreviousBalance,300.0
PaymentsReceived,-300.0
Adjustments,0.0
TotalBalance,736.25
Description,Calls,MinSec,Charges
Outbound,,,
Domestic Switched,120,340:15,45.5
Domestic Dedicated,80,210:05,22.25
International(including Canada & Mexico,6,48:30,31.75
Inbound,,,
,0,,0.0
Directory Assistance,,,
Directory Assistance,3,12:30,4.5
Calling Card,,,
Domestic,10,35:20,7.0
International(including Canada & Mexico),2,26:45,12.5
Directory Assistance,1,0:50,1.5
Ring To,,,
Domestic Switched,15,44:00,5.5
Domestic Dedicated,0,0:00,0.0
International(including Canada & Mexico,,,
Description,NonrecurringCharges,MonthlyCharges
Non-Usages,,
Dedicated Services,100.0,250.0
Equipment/Other Charges,0.0,40.0
Dial Services,15.0,25.0
VPN Services,0.0,140.0""".split("\n")


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_tables(spark, GOLDEN_TABLES)


def _ordered(df, key="line_no"):
    return [r["line"] for r in df.orderBy(key).collect()]


def test_single_statement_file_matches_golden(spark, golden_dir):
    target = os.path.join(tempfile.mkdtemp(), "statement.csv")
    got = jobs.single_statement_report(spark, golden_dir, target)
    assert _ordered(got) == GOLDEN_LINES
    with open(target, encoding="utf-8") as fh:
        assert fh.read() == "\n".join(GOLDEN_LINES) + "\n"


def test_single_statement_refuses_existing_target(spark, golden_dir):
    target = os.path.join(tempfile.mkdtemp(), "statement.csv")
    with open(target, "w") as fh:
        fh.write("keep me")
    with pytest.raises(TargetExistsError):
        jobs.single_statement_report(spark, golden_dir, target)
    with open(target) as fh:
        assert fh.read() == "keep me"


def test_keyed_statement_of_the_same_invoice(spark, golden_dir):
    got = jobs.statement_lines(spark, golden_dir)
    assert _ordered(got.where("invoice_id = 'INV-1001'")) == GOLDEN_LINES
    assert got.select("invoice_id").distinct().count() == 1


def test_merged_file_has_three_blocks_in_order(spark, golden_dir):
    run = tempfile.mkdtemp()
    got = jobs.merged_statement_file(spark, golden_dir, os.path.join(run, "out.csv"), os.path.join(run, "blocks"))
    assert _ordered(got) == GOLDEN_LINES
    assert len([n for n in os.listdir(os.path.join(run, "blocks")) if not n.startswith(".")]) == 3


def test_append_blocks_leaves_existing_parts(spark, golden_dir):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "aaa-existing.csv"), "w") as fh:
        fh.write("old\n")
    got = jobs.append_statement_blocks(spark, golden_dir, folder)
    names = sorted(os.listdir(folder))
    assert len([n for n in names if n.endswith(".csv")]) == 4
    with open(os.path.join(folder, "aaa-existing.csv")) as fh:
        assert fh.read() == "old\n"
    blocks = {b: _ordered(got.where(f"block = '{b}'")) for b in ("summary", "usage", "non_usage")}
    assert blocks["summary"] == GOLDEN_LINES[:10]
    assert blocks["usage"] == GOLDEN_LINES[10:27]
    assert blocks["non_usage"] == GOLDEN_LINES[27:]


def test_empty_extracts_give_placeholders(spark):
    folder = write_tables(spark, {"invoice_register": [("INV-9", None, None, TS)]})
    got = _ordered(jobs.statement_lines(spark, folder))
    assert len(got) == 24
    assert got[1:10] == [f"{f}," for f in (
        "InvoiceNumber", "CurrentGrossCharges", "DiscountsPromotionsFees", "Taxes", "CurrentNetCharges",
        "PreviousBalance", "PaymentsReceived", "Adjustments", "TotalBalance")]
    assert got[11:13] == ["Outbound,,,", ",0,,0.0"]
    assert got[-2:] == ["Non-Usages,,", ",0.0,0.0"]


# The golden invoice as the seven delivered CSV files (made up for the test);
# inbound is header-only and non-usage has a zero-byte twin case below.
GOLDEN_CSV = {
    "stats.csv": "InvoiceNumber,CurrentGrossCharges,DiscountsPromotionsFees,Taxes,CurrentNetCharges,"
                 "PreviousBalance,PaymentsReceived,Adjustments,TotalBalance\n"
                 "INV-1001,700.50,-20.25,,736.25,300.00,-300.00,0.00,736.25\n"
                 "INV-1001,1.00,1.00,56.00,1.00,1.00,1.00,1.00,1.00\n",
    "outbound.csv": "id,c1,m1,a1,c2,m2,a2,c3,m3,a3\n"
                    "INV-1001,1,61:00,1.00,1,61:00,1.00,1,61:00,1.00\n"
                    "INV-1001,120,340:15,45.50,80,210:05,22.25,6,48:30,31.75\n",
    "inbound.csv": "id,c1,m1,a1,c2,m2,a2,c3,m3,a3\n",
    "directoryassistance.csv": "id,c1,m1,a1\nINV-1001,3,12:30,4.50\n",
    "callingcard.csv": "id,c1,m1,a1,c2,m2,a2,c3,m3,a3\nINV-1001,10,35:20,7.00,2,26:45,12.50,1,0:50,1.50\n",
    "ringto.csv": "id,c1,m1,a1,c2,m2,a2,c3,m3,a3\nINV-1001,15,44:00,5.50,0,0:00,0.00,,,\n",
    "nonusage.csv": "id,n1,m1,n2,m2,n3,m3,n4,m4\nINV-1001,100.00,250.00,0.00,40.00,15.00,25.00,0.00,140.00\n",
}


def _csv_dir(files):
    folder = tempfile.mkdtemp()
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    return folder


def test_csv_inputs_give_the_golden_statement(spark):
    got = jobs.csv_single_statement_report(spark, _csv_dir(GOLDEN_CSV), os.path.join(tempfile.mkdtemp(), "s.csv"))
    assert _ordered(got) == GOLDEN_LINES


def test_csv_zero_byte_and_narrow_inputs(spark):
    from billfold.sources.tables import ExtractWidthError

    files = dict(GOLDEN_CSV, **{"nonusage.csv": ""})
    got = _ordered(jobs.csv_single_statement_report(spark, _csv_dir(files), os.path.join(tempfile.mkdtemp(), "s.csv")))
    assert got[-2:] == ["Non-Usages,,", ",0.0,0.0"]
    narrow = dict(GOLDEN_CSV, **{"outbound.csv": "id,c1,m1,a1,c2,m2\nINV-1001,1,1:00,1.0,2,2:00\n"})
    with pytest.raises(ExtractWidthError):
        jobs.csv_single_statement_report(spark, _csv_dir(narrow), os.path.join(tempfile.mkdtemp(), "s.csv"))


def test_csv_values_cast_to_declared_types(spark):
    files = dict(GOLDEN_CSV, **{"directoryassistance.csv": "id,c1,m1,a1\nINV-1001,3,12.50,15\n"})
    got = _ordered(jobs.csv_single_statement_report(spark, _csv_dir(files), os.path.join(tempfile.mkdtemp(), "s.csv")))
    assert "Directory Assistance,3,12.50,15.0" in got
    bad = dict(GOLDEN_CSV, **{"directoryassistance.csv": "id,c1,m1,a1\nINV-1001,1.5,12:30,4.5\n"})
    with pytest.raises(Exception, match="1.5"):
        jobs.csv_single_statement_report(spark, _csv_dir(bad), os.path.join(tempfile.mkdtemp(), "s.csv"))


def test_csv_file_order_survives_many_splits(spark):
    from pyspark.sql import functions as F

    from billfold.sources.tables import read_csv_extract

    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "outbound.csv")
    # Made-up rows; the calls column records the line's position in the file.
    with open(path, "w") as fh:
        fh.write("id,c1,m1,a1,c2,m2,a2,c3,m3,a3\n")
        for i in range(20000):
            fh.write(f"INV-{i % 7},{i},1:00,1.0,1,1:00,1.0,1,1:00,1.0\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = read_csv_extract(spark, path)
        assert df.rdd.getNumPartitions() > 5
        got = [int(r["c1"]) for r in df.orderBy("src_file", "src_line").select("c1").collect()]
        last = df.groupBy().agg(F.max_by("c1", F.struct("src_file", "src_line")).alias("c1")).collect()[0]["c1"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(range(20000))
    assert int(last) == 19999
