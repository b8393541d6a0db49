"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from billfold import jobs
from billfold.plans.sql import available, reference_sql
from tests.compare import assert_same, rows_of_duck, rows_of_spark

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same(rows_of_spark(df), rows_of_duck(duck, reference_sql(name)), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(rows_of_spark(df), rows_of_duck(duck_odd, reference_sql(name)), name)
