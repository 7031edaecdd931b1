"""The plans keep the properties the library relies on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.plans import inputs, landing_reports, sales_reports, table_reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_on_parsed_fields_do_not_parse_twice(spark):
    df = inputs.items(spark, data_dir("sf0.01")).filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    assert optimized(df).count("parseJson") == 1


def test_landing_scan_pushes_the_path_filter_and_prunes_columns(spark):
    plan = physical(inputs.items(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(path), StringContains(path,.json)]" in plan
    assert "ReadSchema: struct<path:string,line:string>" in plan


@pytest.mark.parametrize(
    "report",
    [
        sales_reports.enriched_transactions,
        sales_reports.customer_spend,
        sales_reports.running_customer_spend,
        sales_reports.basket_values,
        landing_reports.json_field_profile,
        landing_reports.redelivered_files,
        table_reports.table_growth,
    ],
)
def test_reports_run_without_python_in_the_plan(spark, report):
    plan = physical(report(spark, data_dir("sf0.01")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert operator not in plan


def test_customer_totals_aggregate_before_the_dimension_join(spark):
    plan = physical(sales_reports.customer_spend(spark, data_dir("sf0.01")))
    join_at = plan.index("Join")
    assert "partial_count(distinct" in plan[join_at:] or "partial_count" in plan[join_at:]
