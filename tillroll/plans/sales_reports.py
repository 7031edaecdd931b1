"""Sales reports over the cleaned line items and the delivered dimensions.

Every report takes the folder of recorded landing tables and returns a lazy
DataFrame. Item rows are the cleaned basket lines with every repeat
counted; revenue sums non-NULL prices (0 if none). Where a dimension is
needed, the fact rows are aggregated to one row per dimension key *before*
the join whenever the report allows it, so the join moves one row per key
and a hot customer or product cannot skew it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import dir_date, month_start, timestamp_from_text
from tillroll.operators.baskets import BASKET_KEY, basket_rows, baskets, revenue
from tillroll.operators.dimensions import customer_scores, left_lookup, product_lookup, with_file_order
from tillroll.operators.value_history import value_periods, with_value_on_day
from tillroll.plans import inputs
from tillroll.sinks.scratch import materialise

RFM_AS_OF = _dt.date(2023, 1, 1)


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = inputs.product_rows(spark, source_dir, keep=["path", "line_no"])
    return product_lookup(rows, inputs.landed_files(spark, source_dir))


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = inputs.customer_rows(spark, source_dir, keep=["path", "line_no"])
    return customer_scores(rows, inputs.landed_files(spark, source_dir))


def _basket_count() -> F.Column:
    both = F.col("customer_id").isNotNull() & F.col("date_of_purchase").isNotNull()
    return F.count_distinct(F.when(both, F.struct(*BASKET_KEY)))


# -- daily and per-category revenue -------------------------------------------------


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase date: item rows, baskets, distinct customers and revenue."""
    items = inputs.items(spark, source_dir)
    return (
        items.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            _basket_count().alias("baskets"),
            F.count_distinct("customer_id").alias("customers"),
            revenue().alias("revenue"),
        )
    )


def _product_totals(items: DataFrame, *extra: str) -> DataFrame:
    return items.groupBy(*extra, "product_id").agg(
        F.count(F.lit(1)).alias("item_rows"), revenue().alias("revenue")
    )


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category (NULL for unknown or empty): item rows, revenue, products."""
    totals = _product_totals(inputs.items(spark, source_dir))
    categories = _products(spark, source_dir).select("product_id", "category")
    joined = left_lookup(totals, categories, "product_id")
    return joined.groupBy("category").agg(
        F.sum("item_rows").cast("bigint").alias("item_rows"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.count("product_id").alias("products"),
    )


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category and its share of the month's revenue."""
    items = inputs.items(spark, source_dir).filter(F.col("date").isNotNull())
    totals = _product_totals(items.withColumn("month", month_start(F.col("date"))), "month")
    categories = _products(spark, source_dir).select("product_id", "category")
    per_category = (
        left_lookup(totals, categories, "product_id")
        .groupBy("month", "category")
        .agg(F.sum("revenue").cast("bigint").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_category.select(
        "month",
        "category",
        "revenue",
        F.when(month_total != 0, F.col("revenue") / month_total).alias("share"),
    )


def top_products(spark: SparkSession, source_dir: str, per_category: int = 10) -> DataFrame:
    """The best-selling products by revenue in each category (ties by product id)."""
    totals = _product_totals(inputs.items(spark, source_dir).filter(F.col("product_id").isNotNull()))
    categories = _products(spark, source_dir).select("product_id", "category")
    ranked = totals.join(categories, "product_id").filter(F.col("category").isNotNull())
    order = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= per_category)
        .select("category", "rank", "product_id", "revenue", F.col("item_rows").cast("bigint"))
    )


# -- customers ----------------------------------------------------------------------


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: baskets, item rows, spend, first and last date, loyalty score."""
    items = inputs.items(spark, source_dir).filter(F.col("customer_id").isNotNull())
    per_customer = items.groupBy("customer_id").agg(
        F.count_distinct("date_of_purchase").alias("baskets"),
        F.count(F.lit(1)).alias("item_rows"),
        revenue().alias("spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_customer.join(_scores(spark, source_dir), "customer_id", "left").select(
        "customer_id", "baskets", "item_rows", "spend", "first_date", "last_date", "loyalty_score"
    )


def spend_by_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loyalty score (NULL for customers without one): customers, spend, average spend."""
    return (
        customer_spend(spark, source_dir)
        .groupBy("loyalty_score")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").cast("bigint").alias("spend"))
        .withColumn("avg_spend", F.col("spend") / F.col("customers"))
    )


def top_customers(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """The customers with the highest spend (ties by customer id), ranked from 1."""
    ordered = customer_spend(spark, source_dir).orderBy(F.desc("spend"), F.asc("customer_id")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("spend"), F.asc("customer_id")))
    return ordered.select(rank.cast("int").alias("rank"), "customer_id", "spend", "baskets", "loyalty_score")


def orphan_customer_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who bought but were never delivered (exact id comparison)."""
    items = inputs.items(spark, source_dir).filter(F.col("customer_id").isNotNull())
    per_customer = items.groupBy("customer_id").agg(
        F.count_distinct("date_of_purchase").alias("baskets"),
        F.count(F.lit(1)).alias("item_rows"),
        revenue().alias("revenue"),
    )
    known = inputs.customer_rows(spark, source_dir).select("customer_id").filter(F.col("customer_id").isNotNull())
    return per_customer.join(known.distinct(), "customer_id", "left_anti")


def orphan_product_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold but missing from the loaded catalog (exact id comparison)."""
    items = inputs.items(spark, source_dir).filter(F.col("product_id").isNotNull())
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        revenue().alias("revenue"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = inputs.product_rows(spark, source_dir).select("product_id").filter(F.col("product_id").isNotNull())
    return per_product.join(known.distinct(), "product_id", "left_anti")


def enriched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item row with its customer's loyalty score and its product's description and category."""
    items = inputs.items(spark, source_dir)
    with_score = left_lookup(items, _scores(spark, source_dir), "customer_id")
    return left_lookup(with_score, _products(spark, source_dir), "product_id")


def customer_rfm(spark: SparkSession, source_dir: str, as_of: _dt.date = RFM_AS_OF) -> DataFrame:
    """Recency (days), frequency (baskets) and monetary value per customer as of a date."""
    items = inputs.items(spark, source_dir).filter(F.col("date").isNotNull() & (F.col("date") < F.lit(as_of)))
    return (
        baskets(items)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("value").cast("bigint").alias("monetary"),
        )
    )


def running_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's cumulative spend after every basket, in purchase-text order.

    A prefix sum per customer would put a hot customer's baskets in one
    task, so it runs in two levels: baskets are bucketed by purchase day
    (the first ten characters, which preserve text order), each bucket gets
    a local running sum, and each bucket's offset comes from a running sum
    over the much smaller table of bucket totals.
    """
    per_basket = baskets(inputs.items(spark, source_dir)).select(
        "customer_id", "date_of_purchase", "value", F.substring("date_of_purchase", 1, 10).alias("_bucket")
    )
    totals = per_basket.groupBy("customer_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_total")
    )
    before = Window.partitionBy("customer_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "customer_id",
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_spend_before"),
    )
    within = Window.partitionBy("customer_id", "_bucket").orderBy("date_of_purchase")
    local = per_basket.select(
        "customer_id",
        "date_of_purchase",
        "value",
        "_bucket",
        F.row_number().over(within).alias("_no"),
        F.sum("value").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"),
    )
    return local.join(offsets, ["customer_id", "_bucket"]).select(
        "customer_id",
        "date_of_purchase",
        "value",
        (F.col("_n_before") + F.col("_no")).cast("bigint").alias("basket_no"),
        (F.col("_spend_before") + F.col("_running")).cast("bigint").alias("cumulative_spend"),
    )


def _customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    items = inputs.items(spark, source_dir).filter(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    return items.groupBy("customer_id", month_start(F.col("date")).alias("month")).agg(revenue().alias("revenue"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention: customers of each first-purchase month active in each later month."""
    months = _customer_months(spark, source_dir)
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
    )


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: buying customers, how many are new and returning, and revenue."""
    months = _customer_months(spark, source_dir)
    first = months.groupBy("customer_id").agg(F.min("month").alias("_first"))
    tagged = months.join(first, "customer_id")
    return (
        tagged.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("month") == F.col("_first"), True)).alias("new_customers"),
            F.sum("revenue").cast("bigint").alias("revenue"),
        )
        .select(
            "month",
            "customers",
            "new_customers",
            (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
            "revenue",
        )
    )


# -- baskets ------------------------------------------------------------------------


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of baskets holding each number of item rows."""
    return baskets(inputs.items(spark, source_dir)).groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def basket_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per basket: date, item rows, value and distinct product categories."""
    items = basket_rows(inputs.items(spark, source_dir))
    categories = _products(spark, source_dir).select("product_id", "category")
    tagged = left_lookup(items, categories, "product_id")
    return tagged.groupBy(*BASKET_KEY).agg(
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("items"),
        revenue().alias("value"),
        F.count_distinct("category").alias("categories"),
    )


def category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets and their value by number of distinct product categories."""
    return (
        basket_values(spark, source_dir)
        .groupBy("categories")
        .agg(F.count(F.lit(1)).alias("baskets"), F.sum("value").cast("bigint").alias("value"))
    )


def hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets and revenue by weekday (1 = Monday) and hour of purchase."""
    timed = baskets(inputs.items(spark, source_dir)).withColumn(
        "_at", timestamp_from_text(F.col("date_of_purchase"))
    )
    return (
        timed.filter(F.col("_at").isNotNull())
        .groupBy(
            (F.weekday("_at") + 1).cast("int").alias("weekday"),
            F.hour("_at").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("baskets"), F.sum("value").cast("bigint").alias("revenue"))
    )


def purchase_time_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase timestamps shared by two or more customers."""
    items = inputs.items(spark, source_dir).filter(F.col("date_of_purchase").isNotNull())
    return (
        items.groupBy("date_of_purchase")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("item_rows"))
        .filter(F.col("customers") >= 2)
    )


def basket_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per month.

    ``percentile_approx`` keeps a bounded sketch per month, merged across
    tasks, so no month's baskets are gathered in one place; its rank error
    is at most ``n / accuracy``.
    """
    per_basket = baskets(inputs.items(spark, source_dir)).filter(F.col("date").isNotNull())
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        per_basket.groupBy(month_start(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("baskets"), quantiles.alias("_q"))
        .select(
            "month",
            "baskets",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_daily_customers(spark: SparkSession, source_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers per purchase date (HyperLogLog++ sketch per date)."""
    items = inputs.items(spark, source_dir).filter(F.col("date").isNotNull())
    return items.groupBy("date").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customers")
    )


def heavy_hitter_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all item rows, with their counts.

    Counting per product is a map-side-combined aggregation whose output is
    one row per product, so exact counts cost no more than a sketch here;
    they satisfy any approximation bound.
    """
    counts = inputs.items(spark, source_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items"))
    # The total adds up the same counts, so Spark reuses their shuffle and reads the input once.
    total = counts.select(F.sum("est_items")).scalar()
    return counts.filter(F.col("product_id").isNotNull() & (F.col("est_items") >= total * F.lit(share)))


def product_pairs(spark: SparkSession, source_dir: str, limit: int = 100, first_candidates: int = 64) -> DataFrame:
    """The product pairs bought together in the most baskets (exact).

    A pair's basket count is at most the basket count of either product.
    Pairs are counted only among products bought in at least ``t``
    baskets: if the ``limit``-th best pair among them has count ``L >= t``,
    no pair involving another product (count < t) can reach the list, so
    the result is exact. ``t`` starts at the ``first_candidates``-th
    product's count; if the check fails, one more pass with ``t = L``
    settles it. Only two numbers reach the driver per pass.
    """
    items = basket_rows(inputs.items(spark, source_dir)).filter(F.col("product_id").isNotNull())
    basket_products = materialise(spark, items.select(*BASKET_KEY, "product_id").distinct(), "basket-products")
    product_baskets = basket_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = product_baskets.orderBy(F.desc("_n")).limit(first_candidates).agg(F.min("_n")).first()[0]
    threshold = int(ranked or 0)

    def pairs_among(min_baskets: int) -> DataFrame:
        frequent = product_baskets.filter(F.col("_n") >= min_baskets).select("product_id")
        members = basket_products.join(frequent, "product_id")
        left = members.select(*BASKET_KEY, F.col("product_id").alias("product_a"))
        right = members.select(*BASKET_KEY, F.col("product_id").alias("product_b"))
        return (
            left.join(right, BASKET_KEY)
            .filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("baskets"))
        )

    def best(pairs: DataFrame) -> DataFrame:
        return pairs.orderBy(F.desc("baskets"), "product_a", "product_b").limit(limit)

    top = best(pairs_among(threshold))
    counts = top.agg(F.count(F.lit(1)).alias("n"), F.min("baskets").alias("low")).first()
    lowest = int(counts.low) if counts.n == limit else 0
    if lowest < threshold:
        top = best(pairs_among(max(lowest, 1)))
    rank = F.row_number().over(Window.orderBy(F.desc("baskets"), "product_a", "product_b"))
    return top.select(rank.cast("int").alias("rank"), "product_a", "product_b", "baskets")


# -- prices and stores --------------------------------------------------------------


def product_monthly_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: items, min, max and average price paid."""
    items = inputs.items(spark, source_dir).filter(
        F.col("product_id").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull()
    )
    return items.groupBy("product_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def price_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing month: item rows, NULL prices, non-positive prices and NULL products."""
    items = inputs.items(spark, source_dir, keep=["path"])
    return items.groupBy(month_start(dir_date(F.col("path"))).alias("dir_month")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count(F.when(F.col("price").isNull(), True)).alias("null_price"),
        F.count(F.when(F.col("price") <= 0, True)).alias("nonpositive_price"),
        F.count(F.when(F.col("product_id").isNull(), True)).alias("null_product"),
    )


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: item rows, revenue and baskets, from the lines' store_id field."""
    items = inputs.items(spark, source_dir, keep=["store_id"]).filter(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
    )
    return items.groupBy("store_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        revenue().alias("revenue"),
        _basket_count().alias("baskets"),
    )


def customer_score_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's loyalty scores over time, with the period in which each was valid."""
    rows = inputs.customer_rows(spark, source_dir, keep=["path", "line_no"])
    return value_periods(with_file_order(rows, inputs.landed_files(spark, source_dir)), "customer_id", "loyalty_score")


def transactions_with_score_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items with the loyalty score that their customer had at the end of the day of purchase."""
    periods = customer_score_history(spark, source_dir)
    return with_value_on_day(inputs.items(spark, source_dir), periods, "customer_id", "date", "loyalty_score", "score_at_purchase")
