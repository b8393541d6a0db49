"""The command line runs a job by name in the current session."""

from __future__ import annotations

import os
import tempfile

import pytest

from billfold.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert "statement_report" in jobs and "invoice_summary" in jobs
    assert "bound_sections" not in jobs


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["invoice_coverage", small_dir]) == 0
    assert "invoice_coverage:" in capsys.readouterr().out


def test_target_for_writing_jobs(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(), "s.csv")
    assert main(["single_statement_report", small_dir, "--target", target]) == 0
    assert os.path.exists(target)
    with pytest.raises(SystemExit):
        main(["invoice_summary", small_dir, "--target", target])
