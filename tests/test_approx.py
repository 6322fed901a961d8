"""Approximate reports stay within their stated error of the exact values."""

import bisect

import duckdb

from shelfkit.plans import reports
from tests.conftest import folder


def test_distinct_estimates_within_five_percent(spark, data_root):
    base = folder(data_root, "sf0.01")
    got = {r["column_name"]: r["approx_distinct"] for r in reports.approx_distinct_members(spark, base).collect()}
    for col in ["author", "publisher", "supplier", "category", "sku"]:
        exact = duckdb.connect().execute(f"SELECT count(DISTINCT {col}) FROM '{base}/staged_books.parquet'").fetchone()[0]
        assert abs(got[col] - exact) <= 0.05 * exact, col


def test_quartiles_within_one_percent_of_rank(spark, data_root):
    base = folder(data_root, "sf0.01")
    rows = duckdb.connect().execute(f"SELECT category, list(sale_price ORDER BY sale_price) FROM '{base}/staged_books.parquet' "
                      "WHERE sale_price IS NOT NULL GROUP BY category").fetchall()
    exact = {cat: prices for cat, prices in rows}
    for r in reports.approx_price_quantiles(spark, base).collect():
        prices = exact[r["category"]]
        n = len(prices)
        assert r["n"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo, hi = bisect.bisect_left(prices, value) + 1, bisect.bisect_right(prices, value)
            target = q * n
            assert value in prices
            assert min(abs(rank - target) for rank in (lo, hi)) <= max(0.01 * n, 1) or lo <= target <= hi
