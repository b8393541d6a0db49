"""Raw ingest agrees line by line with an independent Python reading."""

from __future__ import annotations

from collections import Counter

import pytest

from billfold import jobs
from billfold.layout import OUTBOUND
from billfold.sources import raw_lines as raw
from tests import raw_reference as ref
from tests.compare import _norm, assert_same, rows_of_spark


def _counter(rows):
    return Counter(_norm(tuple(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), request.param)
    return d, ref.route(d), raw.prepare(spark.read.parquet(f"{d}/extract_lines.parquet"))


def test_loaded_stats(case):
    _, (stats, *_), prepared = case
    assert_same(rows_of_spark(raw.loaded_stats(prepared)), _counter(stats), "stats")


def test_loaded_usage(case):
    _, (_, usage, *_), prepared = case
    assert_same(rows_of_spark(raw.loaded_usage(prepared)), _counter(usage), "usage")


def test_loaded_nonusage(case):
    _, (_, _, nonusage, *_), prepared = case
    assert_same(rows_of_spark(raw.loaded_nonusage(prepared)), _counter(nonusage), "nonusage")


def test_quarantine(case):
    _, (*_, quarantine, _), prepared = case
    assert_same(rows_of_spark(raw.quarantine(prepared)), _counter(quarantine), "quarantine")


def test_every_line_routed_once(case):
    _, (*_, status), prepared = case
    got = raw.line_status(prepared).select("extract", "src_file", "line_no", "status", "reason")
    assert_same(rows_of_spark(got), _counter(status), "status")


def test_file_validation_adds_up(spark, case):
    d, (*_, status), _ = case
    got = {r["src_file"]: r for r in jobs.extract_file_validation(spark, d).collect()}
    per_file = {}
    for ex, f, no, st, _ in status:
        per_file.setdefault(f, Counter())[st] += 1
    assert set(got) == set(per_file)
    for f, c in per_file.items():
        r = got[f]
        assert r["loaded"] == c["loaded"] and r["quarantined"] == c["quarantined"]
        assert r["data_lines"] == c["loaded"] + c["quarantined"]
        assert r["blank_lines"] == c["blank"]
        assert r["header_only"] == (sum(c.values()) == 1)


def test_quoting_rules(spark):
    # Made-up raw lines exercising quotes, carriage returns and a byte-order mark.
    lines = [
        ("outbound", "raw/o.csv", 1, "﻿id,c1,m1,a1,c2,m2,a2,c3,m3,a3\r"),
        ("outbound", "raw/o.csv", 2, '"INV-1, x",1,"12:30",1.50,2,"",2,3,"a""b",3\r'),
        ("outbound", "raw/o.csv", 3, '"",1,1:00,1,1,1:00,1,1,1:00,n/a'),
        ("outbound", "raw/o.csv", 4, "INV-2,1.5,1:00,1,1,1:00,1,1,1:00,1"),
        ("outbound", "raw/o.csv", 5, "INV-3,1,1:00,1"),
        ("outbound", "raw/o.csv", 6, "\r"),
        ("outbound", "raw/o.csv", 7, 'INV-4,9999999999,1:00,x,1,1:00,1,1,1:00,1'),
    ]
    df = spark.createDataFrame(lines, "extract string, src_file string, line_no int, line string")
    prepared = raw.prepare(df)
    loaded = raw.loaded_usage(prepared).collect()
    assert len(loaded) == 1
    r = loaded[0]
    assert r["invoice_id"] == "INV-1, x" and r["g1_minsec"] == "12:30" and r["g1_charges"] == 1.5
    assert r["g2_minsec"] is None and r["g3_minsec"] == 'a"b' and r["g3_charges"] == 3.0
    reasons = {r["line_no"]: r["reason"] for r in raw.quarantine(prepared).collect()}
    assert reasons == {3: "bad_number", 4: "bad_integer", 5: "field_count", 7: "bad_integer"}


def test_raw_statements_from_reference_rows(spark, case):
    from pyspark.sql import functions as F

    from billfold.layout import ALL_SECTIONS, NONUSAGE, USAGE_SECTIONS
    from billfold.plans import statements as st
    from billfold.sources.tables import read_register

    d, (stats, usage, nonusage, _, _), _ = case
    stats_df = spark.createDataFrame(
        stats,
        "InvoiceNumber string, CurrentGrossCharges double, DiscountsPromotionsFees double, Taxes double, "
        "CurrentNetCharges double, PreviousBalance double, PaymentsReceived double, Adjustments double, "
        "TotalBalance double, src_file string, src_line int",
    )
    gen = ", ".join(f"g{g}_calls int, g{g}_minsec string, g{g}_charges double" for g in (1, 2, 3))
    usage_df = spark.createDataFrame(usage, f"extract string, invoice_id string, {gen}, src_file string, src_line int")
    nu = ", ".join(f"g{g}_nonrecurring double, g{g}_monthly double" for g in (1, 2, 3, 4))
    nonusage_df = spark.createDataFrame(nonusage, f"invoice_id string, {nu}, src_file string, src_line int")
    bound = {s.table: usage_df.where(F.col("extract") == s.raw_name).drop("extract") for s in USAGE_SECTIONS}
    bound[NONUSAGE.table] = nonusage_df
    assert set(bound) == {s.table for s in ALL_SECTIONS}
    invoices = read_register(spark, d).where(F.col("cycle_end") == F.to_date(F.lit("2026-05-31"))).select(
        F.col("invoice_no").alias("invoice_id"))
    expected = st.statement_lines(stats_df, bound, invoices)
    from billfold import jobs

    assert_same(rows_of_spark(jobs.raw_statement_lines(spark, d)), rows_of_spark(expected), "raw statements")


def test_schema_inference(spark):
    # Made-up raw files: two stats files with different column orders.
    lines = [
        ("stats", "raw/s1.csv", 1, "InvoiceNumber,Taxes,When,Flag,Count"),
        ("stats", "raw/s1.csv", 2, "INV-1,1.5,2026-01-02 10:00:00,true,1"),
        ("stats", "raw/s1.csv", 3, "INV-2,,2026-01-03,false,99999999999"),
        ("stats", "raw/s2.csv", 1, "Count,InvoiceNumber,Taxes,When,Flag"),
        ("stats", "raw/s2.csv", 2, "3,INV-3,2,2026-02-01,TRUE"),
        ("outbound", "raw/o.csv", 1, "id,c1,m1,a1"),
        ("outbound", "raw/o.csv", 2, "INV-1,1,12:30,"),
        ("outbound", "raw/o.csv", 3, "INV-2,2,0:45,"),
    ]
    df = spark.createDataFrame(lines, "extract string, src_file string, line_no int, line string")
    got = {(r["extract"], r["column_name"]): r["inferred_type"]
           for r in raw.infer_column_types(raw.prepare(df)).collect()}
    assert got[("stats", "InvoiceNumber")] == "string"
    assert got[("stats", "Taxes")] == "double"
    assert got[("stats", "When")] == "timestamp"
    assert got[("stats", "Flag")] == "boolean"
    assert got[("stats", "Count")] == "bigint"
    assert got[("outbound", "c1")] == "int"
    assert got[("outbound", "m1")] == "string"
    assert got[("outbound", "a1")] == "null"


def test_a_line_is_split_once_for_all_its_checks(spark):
    # Made-up lines with and without quotes.
    lines = spark.createDataFrame(
        [("outbound", "a.csv", 2, 'INV-1,1,,"2,5"'), ("outbound", "a.csv", 3, "INV-2,,3,"), ("outbound", "a.csv", 4, "")],
        "extract string, src_file string, line_no int, line string")
    fields = {r.line_no: r.fields for r in raw.prepare(lines).collect()}
    assert fields == {2: ["INV-1", "1", None, "2,5"], 3: ["INV-2", None, "3", None], 4: [None]}
    plan = raw.loaded_positional(raw.prepare(lines), OUTBOUND)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
