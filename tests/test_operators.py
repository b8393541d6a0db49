"""Operators against brute-force Python versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from billfold.operators.gather import FIRST_NON_NULL, LAST, Input, gather


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        f = rnd.choice(["f/2026-01-01.csv", "f/2026-01-02.csv", "g/2026-01-01.csv"])
        line = rnd.randint(1, 40)
        rows.append((key, f, line, rnd.randint(0, 1000)))
    # Exact repeats: same position, same values.
    rows += rows[:30]
    return rows


def test_gather_first_and_last(spark):
    # Made-up rows: key, position, value; a null value and a repeated row.
    a = spark.createDataFrame(
        [("x", "f1", 1, None), ("x", "f1", 2, 5.0), ("x", "f2", 1, 7.0), ("x", "f2", 1, 7.0), (None, "f0", 1, 1.0)],
        "invoice_id string, src_file string, src_line int, v double",
    )
    b = spark.createDataFrame(
        [("x", "f1", 3, "early"), ("x", "f9", 1, "late"), ("y", "f1", 1, "only")],
        "invoice_id string, src_file string, src_line int, w string",
    )
    inv = spark.createDataFrame([("z",)], "invoice_id string")
    g = gather([Input("a", a, ("v",), FIRST_NON_NULL), Input("b", b, ("w",), LAST)], inv)
    got = {r["invoice_id"]: r for r in g.collect()}
    assert set(got) == {"x", "y", "z"}
    assert got["x"]["a__v"] == 5.0 and got["x"]["a_rows"] == 4 and got["x"]["b"]["w"] == "late"
    assert got["y"]["a__v"] is None and got["y"]["b"]["w"] == "only" and not got["y"]["in_register"]
    assert got["z"]["b"] is None and got["z"]["in_register"]
    keyless = gather([Input("a", a, ("v",), FIRST_NON_NULL), Input("b", b, ("w",), LAST)], keyed=False).collect()
    assert len(keyless) == 1 and keyless[0]["a__v"] == 1.0 and keyless[0]["b"]["w"] == "late"


def test_gather_is_one_shuffle(spark, sf_dir):
    from billfold import jobs

    plan = jobs.statement_lines(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_key_variants_fold_ascii_case_and_spaces_only(spark):
    from billfold.plans.audits import invoice_key_variants

    # Made-up register and extract keys.
    register = spark.createDataFrame(
        [("INV-1", None, None, None), ("INV-ä2", None, None, None), ("INV-Ä3", None, None, None)],
        "invoice_no string, account_no string, cycle_end date, issued_at timestamp_ntz",
    )
    keys = spark.createDataFrame(
        [("outbound_usage", k, "f", 1, None) for k in [" inv-1 ", "INV-1", "inv-ä2", "inv-ä3", None, "INV-1\t"]],
        "extract string, invoice_id string, src_file string, src_line int, extracted_at timestamp_ntz",
    )
    got = {(r["raw_key"], r["register_key"]) for r in invoice_key_variants(keys, register).collect()}
    assert got == {(" inv-1 ", "INV-1"), ("inv-ä2", "INV-ä2")}
