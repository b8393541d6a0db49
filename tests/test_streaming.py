"""Streaming jobs over made-up delivery files equal the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from tests.builders import TS, USAGE_SCHEMAS, schema_of
from tests.compare import assert_same, rows_of_spark

LATE = dt.datetime(2025, 12, 1)

# Made-up deliveries: (table, delivery file, rows). The second outbound file
# holds a row cut earlier than the first file's rows (late), which must still
# win because it comes later in delivery order.
DELIVERIES = [
    ("outbound_usage", "outbound/2026-01-01/a.csv", [
        ("INV-1", 1, "1:00", 1.0, 2, "2:00", 2.0, 3, "3:00", 3.0, "outbound/2026-01-01/a.csv", 2, TS),
        ("INV-2", 4, "4:00", 4.0, None, None, None, 6, " 6:00 ", 6.0, "outbound/2026-01-01/a.csv", 3, TS),
    ]),
    ("invoice_stats", "stats/2026-01-01/a.csv", [
        ("INV-1", 10.0, None, 1.0, 11.0, 0.0, 0.0, 0.0, 11.0, "stats/2026-01-01/a.csv", 2, TS),
    ]),
    ("outbound_usage", "outbound/2026-01-02/b.csv", [
        ("INV-1", 7, "7:00", 7.0, 8, "8:00", 8.0, 9, "9:00", 9.0, "outbound/2026-01-02/b.csv", 2, LATE),
        (None, 1, "1:00", 1.0, 1, "1:00", 1.0, 1, "1:00", 1.0, "outbound/2026-01-02/b.csv", 3, TS),
    ]),
    ("directory_usage", "da/2026-01-02/c.csv", [("INV-3", 1, "0:30", 0.5, "da/2026-01-02/c.csv", 2, TS)]),
    ("invoice_stats", "stats/2026-01-03/b.csv", [
        ("INV-1", 99.0, -1.5, 99.0, 99.0, 99.0, 99.0, 99.0, 99.0, "stats/2026-01-03/b.csv", 2, TS),
    ]),
]
TABLES = ["invoice_stats", "nonusage_charges", *USAGE_SCHEMAS]


def _deliver(spark, root, upto):
    for t in TABLES:
        os.makedirs(os.path.join(root, t), exist_ok=True)
    for i, (table, _, rows) in enumerate(DELIVERIES[:upto]):
        final = os.path.join(root, table, f"{i:04d}.parquet")
        if os.path.exists(final):
            continue
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(rows, schema_of(table)).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        os.rename(os.path.join(tmp, part), final)


def _batch_tables(spark):
    out = {t: spark.createDataFrame([], schema_of(t)) for t in TABLES}
    for table, _, rows in DELIVERIES:
        out[table] = out[table].unionByName(spark.createDataFrame(rows, schema_of(table)))
    return out


def _schemas(spark):
    return {t: spark.createDataFrame([], schema_of(t)).schema for t in TABLES}


RAW_SCHEMA = "extract string, src_file string, line_no int, line string"

# Made-up raw delivery files, one list of (line_no, text) per file.
RAW_FILES = {
    "raw/outbound/2026-06-01/a.csv": ("outbound", [
        (1, "id,c1,m1,a1,c2,m2,a2,c3,m3,a3"),
        (2, "INV-1,1,1:00,1.0,2,2:00,2.0,3,3:00,3.0"),
        (3, ""),
        (4, "INV-2,1.5,1:00,1,1,1:00,1,1,1:00,1"),
    ]),
    "raw/nonusage/2026-06-02/b.csv": ("nonusage", [
        (1, "id,n1,m1,n2,m2,n3,m3,n4,m4"),
        (2, "INV-1,1,2,3,4,5,6,7,8"),
        (3, "INV-3,1,2"),
    ]),
    "raw/stats/2026-06-03/c.csv": ("stats", [
        (1, "InvoiceNumber,Taxes,CurrentGrossCharges,DiscountsPromotionsFees,CurrentNetCharges,"
            "PreviousBalance,PaymentsReceived,Adjustments,TotalBalance"),
        (2, "INV-1,1,2,3,4,5,6,7,n/a"),
        (3, "INV-2,1,2,3,4,5,6,7,8"),
    ]),
}


def _raw_file(spark, folder, i, src):
    extract, lines = RAW_FILES[src]
    tmp = tempfile.mkdtemp()
    rows = [(extract, src, n, text) for n, text in lines]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{i:04d}.parquet"))


def test_raw_ingest_stream_loads_each_file_once(spark):
    from billfold.sources import raw_lines as raw
    from billfold.streaming import ingest

    root = tempfile.mkdtemp()
    source, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    os.makedirs(source)
    files = list(RAW_FILES)
    _raw_file(spark, source, 0, files[0])
    _raw_file(spark, source, 1, files[1])
    ingest.run_extract_ingest(spark, source, out, ckpt, files_per_trigger=1)
    # The first file is delivered again, with the third one.
    _raw_file(spark, source, 2, files[0])
    _raw_file(spark, source, 3, files[2])
    ingest.run_extract_ingest(spark, source, out, ckpt, files_per_trigger=1)

    batch_lines = spark.createDataFrame(
        [(ex, src, n, text) for src, (ex, lines) in RAW_FILES.items() for n, text in lines], RAW_SCHEMA
    )
    prepared = raw.prepare(batch_lines)
    status = ingest.read_output(spark, out, "status")
    assert_same(
        rows_of_spark(status.select("extract", "src_file", "line_no", "status", "reason")),
        rows_of_spark(raw.line_status(prepared).select("extract", "src_file", "line_no", "status", "reason")),
        "status",
    )
    assert_same(rows_of_spark(ingest.read_output(spark, out, "usage")),
                rows_of_spark(raw.loaded_usage(prepared)), "usage")
    assert_same(rows_of_spark(ingest.read_output(spark, out, "quarantine")),
                rows_of_spark(raw.quarantine(prepared)), "quarantine")
    reasons = {r["line_no"]: r["reason"] for r in ingest.read_output(spark, out, "quarantine").collect()
               if r["extract"] == "stats"}
    assert reasons == {2: "bad_number"}


def test_a_backlog_of_small_files_is_one_batch(spark):
    from billfold.streaming import ingest

    root = tempfile.mkdtemp()
    source, out = f"{root}/src", f"{root}/out"
    os.makedirs(source)
    for i in range(12):
        rows = [("outbound", f"raw/outbound/{i}.csv", 1, "id,c1,m1,a1,c2,m2,a2,c3,m3,a3")]  # made up for the test
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{root}/{i}")
        part = [f for f in os.listdir(f"{root}/{i}") if f.startswith("part-")][0]
        os.rename(f"{root}/{i}/{part}", f"{source}/{i:04d}.parquet")
    ingest.run_extract_ingest(spark, source, out, f"{root}/ckpt")
    status = spark.read.parquet(f"{out}/status")
    assert status.count() == 12
    assert status.select("batch_id").distinct().count() == 1
