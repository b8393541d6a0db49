"""Final plans read every input once."""

from __future__ import annotations

import pytest

from billfold import jobs


def scans(df) -> int:
    """Parquet scans of the plan that ran, without reused exchanges."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0].count("FileScan parquet")


@pytest.mark.parametrize(("job", "inputs"), [
    ("approx_hot_invoices", 7),
    ("top_invoices_by_rows", 7),
    ("extract_row_numbers", 7),
    ("late_extract_rows", 7),
    ("statement_changes", 8),
    ("extract_file_validation", 2),  # lines, and the headers they are joined to
])
def test_each_input_is_read_once(spark, small_dir, job, inputs):
    assert scans(getattr(jobs, job)(spark, small_dir)) == inputs
