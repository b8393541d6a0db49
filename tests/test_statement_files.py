"""Written statement files read back equal the computed statements."""

from __future__ import annotations

import os
import tempfile

import pytest

from billfold import jobs
from billfold.sinks import fs
from billfold.sinks.fs import TargetExistsError
from billfold.sources.tables import read_csv_extract
from tests.compare import assert_same, rows_of_spark


def test_statement_files_round_trip(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(), "run")
    got = jobs.statement_report(spark, small_dir, target)
    expected = jobs.statement_lines(spark, small_dir)
    assert_same(rows_of_spark(got), rows_of_spark(expected), "statement_report")
    invoices = expected.select("invoice_id").distinct().count()
    dirs = [d for d in os.listdir(target) if d.startswith("statement=")]
    assert len(dirs) == invoices
    with pytest.raises(TargetExistsError):
        jobs.statement_report(spark, small_dir, target)


def test_bucket_files_exact_count(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(), "run")
    got = jobs.statement_report_bucketed(spark, small_dir, target, files=16)
    assert_same(rows_of_spark(got), rows_of_spark(jobs.statement_lines(spark, small_dir)), "bucketed")
    files = [f for root, _, fs in os.walk(target) for f in fs
             if f.startswith("part-") and f.endswith(".txt")]
    assert len(files) == 16


def test_combined_file_in_invoice_order(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(), "all.csv")
    got = jobs.combined_statement_file(spark, small_dir, target)
    rows = got.orderBy("file_line_no").collect()
    ids = [r["invoice_id"] for r in rows]
    assert [r["file_line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    with open(target, encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [r["line"] for r in rows]


def test_rerun_after_a_stop_publishes_only_its_own_statements(spark, small_dir):
    base = tempfile.mkdtemp()
    target = os.path.join(base, "run")
    # A made-up leftover of a stopped run: a staging folder with a stray statement.
    stale = os.path.join(base, "run.staging-0000", "statement=sdeadbeef")
    os.makedirs(stale)
    with open(os.path.join(stale, "part-00000.txt"), "w") as fh:
        fh.write("Data,Value\nInvoiceNumber,STALE\n")
    got = jobs.statement_report(spark, small_dir, target)
    assert_same(rows_of_spark(got), rows_of_spark(jobs.statement_lines(spark, small_dir)), "rerun")
    assert not os.path.exists(os.path.join(target, "statement=sdeadbeef"))


def test_doubled_quotes_in_csv_fields(spark):
    path = os.path.join(tempfile.mkdtemp(), "made-up.csv")
    with open(path, "w") as out:
        out.write('id,c1\n"12 ""x"", 3",4\n')
    assert read_csv_extract(spark, path).first()["id"] == '12 "x", 3'
