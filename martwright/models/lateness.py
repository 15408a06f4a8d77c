"""Predict the probability that a release ships after its due date.

A logistic regression models lateness from order type, season, quantity and requested lead time.
Its residuals are used to estimate a per-product offset, shrunk towards zero for products with few
deliveries. All features are available at the time a release is scheduled.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.operators.joins import lookup_join
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize

TRAIN_BEFORE = date(2024, 1, 1)

# Inverse variance of the per-product log-odds offsets; higher values shrink products with little history more.
PRODUCT_PRECISION = 4.0

_CATEGORICAL_FEATURES = ["order_type", "due_month", "quantity_band", "notice_band"]
_HASH_SLOTS = 1 << 12


def late_shipment_model(
    spark: SparkSession, source: Source, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on shipped releases due before ``train_before`` and predict ``late_probability`` for later ones."""
    deliveries = materialize(
        _build_delivery_features(OrderBook.of(spark, source)), "deliveries"
    )
    is_train = F.col("due_day") < F.lit(train_before)
    model = _fit(deliveries.filter(is_train))
    scored_df = deliveries.withColumn("log_odds", F.lit(0.0))
    if model:
        scored_df = model.transform(deliveries).withColumn(
            "log_odds", vector_to_array("rawPrediction")[1]
        )

    probability = _logistic(F.col("log_odds"))
    residual_sum = F.sum(F.col("was_late").cast("double") - probability)
    posterior_precision = F.sum(probability * (1 - probability)) + PRODUCT_PRECISION
    offsets = (
        scored_df.filter(is_train)
        .groupBy("part_id")
        .agg((residual_sum / posterior_precision).alias("offset"))
    )
    holdout_df = scored_df.filter(~is_train).select(
        "release_key", "was_late", "part_id", "log_odds"
    )
    return lookup_join(holdout_df, offsets, "part_id", like=deliveries).select(
        "release_key",
        "was_late",
        _logistic(F.col("log_odds") + F.coalesce("offset", F.lit(0.0))).alias(
            "late_probability"
        ),
    )


def _build_delivery_features(book: OrderBook) -> DataFrame:
    shipped_releases = book.releases.filter(F.col("quantity_shipped") > 0).filter(
        known("ship_date", "due_date")
    )
    lines = book.lines_with_order("po_date", "po_type_key", how="left")
    return book.with_line(shipped_releases, lines).select(
        "release_key",
        "part_id",
        F.to_date("due_date").alias("due_day"),
        (F.to_date("ship_date") > F.to_date("due_date")).alias("was_late"),
        F.coalesce("po_type_key", F.lit(-1)).alias("order_type"),
        F.month("due_date").alias("due_month"),
        _log2_bucket(F.col("quantity_ordered")).alias("quantity_band"),
        _log2_bucket(F.datediff("due_date", "po_date")).alias("notice_band"),
    )


def _fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit on counts per feature combination, so the cost per iteration is independent of the training set size."""
    counts_df = train_df.groupBy(
        *_CATEGORICAL_FEATURES, F.col("was_late").cast("double").alias("label")
    ).count()
    counts_df = materialize(counts_df, "cells")
    if counts_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=_HASH_SLOTS,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1e-3,
        tol=1e-5,
        probabilityCol="",
        predictionCol="",
    )
    return Pipeline(stages=[hasher, regression]).fit(counts_df)


def _log2_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale, returning -1 if it is null or below 1."""
    return F.when(value >= 1, F.floor(F.log2(value))).otherwise(-1)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
