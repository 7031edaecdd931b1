"""Approximate reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from oracle import duckdb_connection
from tillroll.plans import sales_reports
from tillroll.plans.reference_sql import expand

ITEMS = "-- uses: json_lines, objects, items\n"


@pytest.fixture(scope="module")
def duck():
    return duckdb_connection(data_dir("sf0.01"))


def test_daily_customer_estimates_within_five_percent(spark, duck):
    exact = dict(duck.sql(expand(ITEMS + "SELECT date, count(DISTINCT customer_id) FROM items WHERE date IS NOT NULL GROUP BY date")).fetchall())
    estimates = {r.date: r.customers for r in sales_reports.approx_daily_customers(spark, data_dir("sf0.01")).collect()}
    assert set(estimates) == set(exact)
    assert all(abs(estimates[d] - n) <= 0.05 * n for d, n in exact.items())


def test_basket_value_quantiles_within_rank_bound(spark, duck):
    sql = expand("-- uses: json_lines, objects, items, baskets\nSELECT date_trunc('month', date)::DATE, value FROM baskets WHERE date IS NOT NULL")
    values = {}
    for month, value in duck.sql(sql).fetchall():
        values.setdefault(month, []).append(value)
    for row in sales_reports.basket_value_quantiles(spark, data_dir("sf0.01")).collect():
        ordered = sorted(values[row.month])
        n = len(ordered)
        assert row.baskets == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_meet_their_bounds(spark, duck):
    total = duck.sql(expand(ITEMS + "SELECT count(*) FROM items")).fetchall()[0][0]
    counts = dict(duck.sql(expand(ITEMS + "SELECT product_id, count(*) FROM items WHERE product_id IS NOT NULL GROUP BY 1")).fetchall())
    reported = {r.product_id: r.est_items for r in sales_reports.heavy_hitter_products(spark, data_dir("sf0.01")).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(reported)
    assert all(counts[p] >= 0.009 * total and abs(reported[p] - counts[p]) <= 0.001 * total for p in reported)
