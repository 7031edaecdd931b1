"""Customer models: RFM segments and a loyalty-score regressor.

Both build one feature row per customer with grouped aggregations over the
line items (partial aggregation keeps a hot customer from gathering in one
task) and fit a Spark ML model, whose training passes are distributed over
the customer rows. The feature table is checkpointed to the session's
checkpoint folder first, so the model's many passes read it instead of
re-parsing the landed lines, and a lost executor recomputes nothing.
Neither model collects customers to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import baskets
from tillroll.operators.dimensions import customer_scores
from tillroll.plans import inputs

AS_OF = _dt.date(2023, 1, 1)
SEGMENT_FEATURES = ["log_recency", "log_frequency", "log_monetary"]
SCORE_FEATURES = [
    "baskets",
    "items",
    "spend",
    "avg_basket_value",
    "avg_items_per_basket",
    "products",
    "recency_days",
    "tenure_days",
    "active_months",
]


def customer_features(items: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per customer with purchase-behaviour features up to ``as_of``."""
    dated = items.filter(F.col("date").isNotNull() & (F.col("date") < F.lit(as_of)))
    per_basket = baskets(dated)
    per_customer = per_basket.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("items").alias("items"),
        F.sum("value").alias("spend"),
        F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
        F.datediff(F.max("date"), F.min("date")).alias("tenure_days"),
        F.count_distinct(F.trunc("date", "month")).alias("active_months"),
    )
    products = (
        dated.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return (
        per_customer.join(products, "customer_id", "left")
        .na.fill(0, ["products"])
        .withColumn("avg_basket_value", F.col("spend") / F.col("baskets"))
        .withColumn("avg_items_per_basket", F.col("items") / F.col("baskets"))
    )


def customer_segments(spark: SparkSession, source_dir: str, segments: int = 4, seed: int = 7) -> DataFrame:
    """Segments of customers by recency, frequency and spend (k-means on scaled log RFM).

    Segments are numbered from 1 by descending average spend of their
    members, so segment 1 is always the most valuable group.
    """
    features = customer_features(inputs.items(spark, source_dir)).select(
        "customer_id",
        "recency_days",
        F.col("baskets").alias("frequency"),
        F.col("spend").alias("monetary"),
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
        F.log1p(F.col("baskets").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0)).cast("double")).alias("log_monetary"),
    ).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="cluster", k=segments, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(features)
    clustered = model.transform(features)
    ranking = clustered.groupBy("cluster").agg(F.avg("monetary").alias("_avg_spend"), F.count(F.lit(1)).alias("_n"))
    ranked = ranking.withColumn(
        "segment", F.row_number().over(Window.orderBy(F.desc("_avg_spend"), "cluster")).cast("int")
    )
    return clustered.join(ranked.select("cluster", "segment"), "cluster").select(
        "customer_id", "segment", "recency_days", "frequency", "monetary"
    )


def loyalty_score_model(spark: SparkSession, source_dir: str, seed: int = 11) -> DataFrame:
    """Predict loyalty scores from purchase behaviour; score every buying customer.

    The label is the score of each customer's first-loaded delivery row.
    A random forest is trained on 80% of the scored customers and checked
    on the other 20%; its held-out error is reported beside the error of
    always predicting the training mean. Output: one row per buying
    customer with the known score (NULL if none) and the prediction.
    """
    features = customer_features(inputs.items(spark, source_dir)).filter(F.col("customer_id").isNotNull())
    rows = inputs.customer_rows(spark, source_dir, keep=["path", "line_no"])
    labels = customer_scores(rows, inputs.landed_files(spark, source_dir))
    data = features.join(labels, "customer_id", "left").checkpoint()
    labelled = data.filter(F.col("loyalty_score").isNotNull()).withColumn("label", F.col("loyalty_score").cast("double"))
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SCORE_FEATURES, outputCol="features"),
            RandomForestRegressor(
                featuresCol="features", labelCol="label", numTrees=40, maxDepth=5, minInstancesPerNode=20, seed=seed
            ),
        ]
    )
    model = pipeline.fit(train)
    mean_label = train.select(F.avg("label")).scalar()
    scored_held_out = model.transform(held_out)
    model_rmse = scored_held_out.select(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).scalar()
    baseline_rmse = held_out.select(F.sqrt(F.avg((F.col("label") - mean_label) ** 2))).scalar()
    return model.transform(data).select(
        "customer_id",
        "loyalty_score",
        F.col("prediction").alias("predicted_score"),
        F.col("loyalty_score").isNull().alias("was_unscored"),
        model_rmse.alias("held_out_rmse"),
        baseline_rmse.alias("mean_predictor_rmse"),
    )
