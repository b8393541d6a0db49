"""Statements written and read back give the rows that they were printed from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billfold import jobs
from tests.compare import assert_same, rows_of_spark

COLUMNS = ("label", "Value", "Calls", "MinSec", "Charges", "NonrecurringCharges", "MonthlyCharges")


def archive_of(lines):
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x.line), "\n")
    return lines.groupBy("invoice_id").agg(F.concat(text, F.lit("\n")).alias("text"))


def printed(df, section_no=None, **names):
    """The rows of a job in the form of archive rows: empty text is null, outer spaces are gone."""
    df = df.withColumnsRenamed(names)
    if section_no:
        df = df.withColumn("section_no", F.lit(section_no))
    columns = []
    for c in COLUMNS:
        value = F.col(c) if c in df.columns else F.lit(None)
        is_text = c in ("label", "Value", "MinSec")
        columns.append((F.nullif(F.trim(value.cast("string")), F.lit("")) if is_text else value.cast("int" if c == "Calls" else "double")).alias(c))
    return df.select("invoice_id", F.col("section_no").cast("int"), F.col("row_no").cast("int"), *columns)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_archived_rows_equal_what_was_printed(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = jobs.load_statement_archive(archive_of(jobs.statement_lines(spark, folder)))
    summary = jobs.invoice_summary(spark, folder)
    expected = (
        printed(summary, 1, **dict(zip(summary.columns[1:4], ("row_no", "label", "Value"))))
        .unionByName(printed(jobs.usage_charges(spark, folder), Description="label"))
        .unionByName(printed(jobs.non_usage_charges(spark, folder), Description="label"))
    )
    # A statement has all sections, while each of these jobs leaves out invoices that it has no rows for.
    found = found.join(expected.select("invoice_id", "section_no").distinct(), ["invoice_id", "section_no"], "left_semi")
    found = found.select(expected.columns)
    assert_same(rows_of_spark(found), rows_of_spark(expected), "archive")


def test_odd_archives(spark):
    # Made-up texts: none, and one whose number holds a comma, quotes and a line end.
    text = "\n".join(["Data,Value", '"Invoice",""', *["x,1"] * 8]).replace('""', '"a,""b""\nc"')
    rows = jobs.load_statement_archive(spark.createDataFrame([("A", None), ("B", text)], "invoice_id string, text string")).collect()
    assert {r.invoice_id for r in rows} == {"B"}
    assert [(r.label, r.Value) for r in rows if r.section_no == 1][:2] == [("Invoice", 'a,"b"\nc'), ("x", "1")]
    assert jobs.load_statement_archive(spark.createDataFrame([], "invoice_id string, text string")).count() == 0
