"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known, total
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize

RFM_COLUMNS = ("recency_days", "order_count", "amount")


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized RFM features.

    Recency is measured from the latest order across all customers. Segments are numbered from 0 by
    ascending amount, so that segment IDs are comparable across runs.
    """
    customer_totals = (
        OrderBook.of(spark, source)
        .order_totals()
        .filter(known("po_date", "customer_address_no"))
        .groupBy("customer_address_no")
        .agg(
            F.max("po_date").alias("last_order"),
            F.count("*").alias("order_count"),
            F.greatest(total("amount"), F.lit(0.0)).alias("amount"),
        )
    )
    customer_totals = materialize(customer_totals, "customers")
    latest_date = customer_totals.agg(F.to_date(F.max("last_order"))).first()[0]
    customers = customer_totals.select(
        "customer_address_no",
        F.datediff(F.lit(latest_date), "last_order").alias("recency_days"),
        "order_count",
        "amount",
    )
    if latest_date is None:
        return customers.withColumn("segment", F.lit(0))

    log_features = {f"log_{name}": F.log1p(name) for name in RFM_COLUMNS}
    features_df = customers.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logarithms"),
        StandardScaler(inputCol="logarithms", outputCol="features"),
        # The block solver fails when there are fewer distinct customers than segments.
        KMeans(k=segments, seed=seed, tol=0.01, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    centroid_amounts = [
        center[RFM_COLUMNS.index("amount")]
        for center in model.stages[-1].clusterCenters()
    ]
    clusters_by_amount = sorted(
        range(len(centroid_amounts)), key=centroid_amounts.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_amount), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
