"""Properties of the statement run that hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billfold import jobs
from billfold.layout import ALL_SECTIONS
from billfold.plans import statements as st
from billfold.sources.tables import read_stats
from tests.compare import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_stats(spark, small_dir), jobs.bound_sections(spark, small_dir), jobs.register_invoices(spark, small_dir)


def test_repartitioning_changes_nothing(inputs):
    stats, bound, register = inputs
    base = st.statement_lines(stats, bound, register)
    shuffled = st.statement_lines(
        stats.repartition(13), {k: v.repartition(5).sortWithinPartitions("src_line") for k, v in bound.items()},
        register.repartition(3),
    )
    assert_same(rows_of_spark(shuffled), rows_of_spark(base), "repartitioned")


def test_keyed_statement_equals_keyless_run_on_its_rows(spark, inputs):
    stats, bound, register = inputs
    lines = st.statement_lines(stats, bound, register)
    keys = [r["invoice_id"] for r in lines.select("invoice_id").distinct().orderBy("invoice_id").limit(3).collect()]
    keys.append("INV-9990000001")
    for key in keys:
        one_stats = stats.where(F.col("InvoiceNumber") == key)
        one_bound = {k: v.where(F.col("invoice_id") == key) for k, v in bound.items()}
        keyless = st.single_statement_lines(one_stats, one_bound)
        keyed = lines.where(F.col("invoice_id") == key).select("line_no", "line")
        if keyed.count() == 0:
            continue
        assert_same(rows_of_spark(keyless), rows_of_spark(keyed), key)


def test_statement_length_and_manifest(inputs):
    stats, bound, register = inputs
    counts = {r["invoice_id"]: r["n"] for r in st.statement_lines(stats, bound, register)
              .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts and all(24 <= n <= 35 for n in counts.values())
    manifest = {r["invoice_id"]: r for r in st.statement_manifest(stats, bound, register).collect()}
    assert set(manifest) == set(counts)
    for key, n in counts.items():
        assert manifest[key]["line_count"] == n
        assert 0 <= manifest[key]["usage_sections"] <= 5


def test_narrow_extract_is_rejected_while_planning(spark):
    from billfold.sources.tables import ExtractWidthError, bind_positional

    # Made-up outbound rows with only seven data columns.
    narrow = spark.createDataFrame(
        [("INV-1", 1, "1:00", 1.0, 2, "2:00", 2.0, "f", 2, None)],
        "id string, a int, b string, c double, d int, e string, f double, "
        "src_file string, src_line int, extracted_at timestamp_ntz",
    )
    with pytest.raises(ExtractWidthError, match="needs 10"):
        bind_positional(narrow, ALL_SECTIONS[0])


KEYED = [
    "invoice_summary", "usage_charges", "non_usage_charges", "statement_manifest", "usage_last_row",
    "invoice_coverage", "orphan_extract_invoices", "extract_rows_per_invoice", "late_extract_rows",
    "extract_row_numbers", "stats_transpose", "top_invoices_by_rows", "conflicting_stats_values",
    "summary_value_sources", "bucket_charge_totals",
]


@pytest.mark.parametrize("name", KEYED)
def test_keyed_plans_stay_distributed(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["top_invoices_by_rows", "stats_transpose"])
def test_top_k_limits_before_the_shuffle(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
