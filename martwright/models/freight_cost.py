"""Predict a shipment's freight cost from its load.

The regression target is log freight. Charges vary in proportion to their size, so the log scale
predicts the typical charge and limits the influence of outliers.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import total
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize

TRAIN_BEFORE = date(2024, 1, 1)


def freight_cost_model(
    spark: SparkSession, source: Source, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on billed shipments before ``train_before`` and predict freight for all other shipments."""
    shipments = materialize(
        _build_shipment_features(OrderBook.of(spark, source)), "shipments"
    )
    log_units = F.log1p("units")
    features = {
        "log_units": log_units,
        "log_units_squared": log_units * log_units,
        "log_releases": F.log("release_count"),
        "load_is_unknown": (F.col("units") == 0).cast("double"),
    }
    features_df = shipments.withColumns(
        {**features, "log_freight": F.log("freight_amount")}
    )
    is_train = F.coalesce(
        (F.col("freight_amount") > 0) & (F.col("ship_day") < F.lit(train_before)),
        F.lit(False),
    )
    train_df = features_df.filter(is_train)
    scoring_df = features_df.filter(~is_train)

    min_label, max_label = train_df.agg(
        F.min("log_freight"), F.max("log_freight")
    ).first()
    if min_label is None:
        scoring_df = scoring_df.withColumn("predicted_freight", F.lit(0.0))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(
                labelCol="log_freight",
                solver="normal",
                regParam=1e-4 if min_label < max_label else 0.0,
            ),
        ]
        # Clip to the training range so that a mistyped quantity cannot produce an extreme prediction.
        clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        scoring_df = (
            Pipeline(stages=stages)
            .fit(train_df)
            .transform(scoring_df)
            .withColumn("predicted_freight", F.exp(clipped))
        )
    return scoring_df.select(
        "shipper_key", "release_count", "freight_amount", "predicted_freight"
    )


def _build_shipment_features(book: OrderBook) -> DataFrame:
    """Aggregate load features for shipments with at least one known release.

    Returns count as positive units, and a null shipped quantity falls back to the ordered quantity.
    """
    units = F.abs(F.coalesce("quantity_shipped", "quantity_ordered")).alias("units")
    loads = (
        book.carried_releases(units, "ship_date")
        .groupBy("shipper_id")
        .agg(
            F.count("*").alias("release_count"),
            total("units").alias("units"),
            F.to_date(F.max("ship_date")).alias("ship_day"),
        )
    )
    return book.shippers.join(loads, "shipper_id")
