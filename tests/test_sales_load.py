"""The whole ingest over a small landing folder."""

from __future__ import annotations

import json
from pathlib import Path

from conftest import data_dir
from pyspark.sql import functions as F

from tillroll.plans import inputs
from tillroll.plans.sales_load import run_sales_load
from tillroll.plans.table_jobs import quarantine_corrupt_lines
from tillroll.sinks import store


def test_load_takes_single_files_and_keeps_history(spark, scratch):
    """Made-up baskets, customers and products; each dimension is one file."""
    sales = Path(scratch, "landing", "sales")
    day = sales / "transactions" / "d=2021-01-01"
    day.mkdir(parents=True)
    basket = {"customer_id": "C1", "basket": [{"product_id": "P1", "price": 5}], "date_of_purchase": "2021-01-01 10:00:00"}
    (day / "a.json").write_text(json.dumps(basket) + "\n")
    (sales / "customers.csv").write_text("customer_id,loyalty_score\nC1,3\nC2,\n")
    (sales / "products.csv").write_text("product_id,product_description,product_category\nP1,soap,house\n")

    files = {"customers": "sales/customers.csv", "products": "sales/products.csv"}
    for loads in (1, 2):
        load = run_sales_load(spark, f"{scratch}/landing", f"{scratch}/lake", **files)
        assert load.transactions.count() == 1
        assert {name: rows.count() for name, rows in load.history.items()} == {"transactions": loads, "customers": loads, "products": loads}
    assert {r.customer_id for r in spark.table("customers").collect()} == {"C1", "C2"}
    assert spark.table("products").count() == 1


def test_load_goes_on_without_quarantined_lines(spark, scratch):
    """One made-up broken line joins the recorded ones."""
    recorded = inputs.table(spark, data_dir("sf0.001"), "basket_lines")
    first = recorded.filter(F.col("path").contains(".json")).limit(1)
    broken = first.withColumn("line", F.lit("{broken")).withColumn("line_no", F.lit(1_000_000).cast(recorded.schema["line_no"].dataType))
    recorded.unionByName(broken).write.parquet(f"{scratch}/source/basket_lines.parquet")

    quarantined = quarantine_corrupt_lines(spark, f"{scratch}/source", f"{scratch}/lake")
    assert "{broken" in [r.line for r in quarantined.collect()]
    loaded, expected = store.read_table(spark, f"{scratch}/lake/transactions"), inputs.items(spark, data_dir("sf0.001"))
    assert loaded.count() == expected.count() > 0
    assert loaded.exceptAll(expected).isEmpty()
