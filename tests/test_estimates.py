"""The estimating queries stay within their stated error bounds."""

from __future__ import annotations

import duckdb

from billfold import jobs


def test_invoice_counts_within_two_percent(spark, sf_dir, duck):
    exact = dict(duck.execute(
        "SELECT 'outbound_usage', count(DISTINCT invoice_id) FROM outbound_usage UNION ALL "
        "SELECT 'invoice_stats', count(DISTINCT InvoiceNumber) FROM invoice_stats UNION ALL "
        "SELECT 'nonusage_charges', count(DISTINCT invoice_id) FROM nonusage_charges").fetchall())
    got = {r["extract"]: r for r in jobs.approx_invoice_counts(spark, sf_dir).collect()}
    assert len(got) == 7
    for ex, n in exact.items():
        assert abs(got[ex]["invoices"] - n) <= 0.02 * n


def test_quantiles_rank_error(spark, sf_dir):
    values = {}
    for r in jobs.usage_last_row(spark, sf_dir).collect():
        for b in (1, 2, 3):
            v = r[f"g{b}_charges"]
            if v is not None:
                values.setdefault((r["extract"], b), []).append(v)
    for r in jobs.approx_bucket_charge_quantiles(spark, sf_dir).collect():
        vals = values.get((r["extract"], r["bucket_no"]), [])
        assert r["n"] == len(vals)
        for q, p in ((0.5, r["p50"]), (0.95, r["p95"])):
            # Tied values share one rank range; p is right when that range
            # comes within 1% of the wanted rank.
            below = sum(1 for v in vals if v < p) / len(vals)
            upto = sum(1 for v in vals if v <= p) / len(vals)
            assert p in vals
            assert below - 0.01 <= q <= upto + 0.01


def test_hot_invoices_bounds(spark, sf_dir):
    con = duckdb.connect()
    got = {(r["extract"], r["invoice_id"]): r for r in jobs.approx_hot_invoices(spark, sf_dir).collect()}
    for table, key in (("outbound_usage", "invoice_id"), ("invoice_stats", "InvoiceNumber")):
        n = con.execute(f"SELECT count(*) FROM '{sf_dir}/{table}.parquet'").fetchall()[0][0]
        counts = con.execute(
            f"SELECT {key}, count(*) FROM '{sf_dir}/{table}.parquet' WHERE {key} IS NOT NULL GROUP BY 1"
        ).fetchall()
        for k, c in counts:
            if c > 0.01 * n:
                assert (table, k) in got
                assert abs(got[(table, k)]["rows"] - c) <= 0.001 * n
            if c <= 0.005 * n:
                assert (table, k) not in got
