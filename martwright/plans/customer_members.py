"""A conformed customer dimension with one row per customer, which facts can join without fan-out or row loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.sources import Source, Sources, Target

CONFORMED_TABLE = "dim_customer_conformed"


def dim_customer_conformed(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the conformed dimension with one row per customer and its most frequent ship-to code.

    Codes are trimmed and blank codes are ignored; ties go to the code that sorts first.
    A customer that appears only in orders is an ``inferred`` member until its address record arrives.
    """
    sources = Sources.of(spark, source)
    customer_key = F.col("customer_address_no").alias("customer_key")
    code = F.nullif(F.trim("customer_address_code"), F.lit("")).alias("code")
    addresses = sources["customer_address"].select(
        customer_key, code, F.lit(True).alias("is_listed")
    )
    code_counts = (
        addresses.unionByName(
            sources["sales_po"].select(customer_key), allowMissingColumns=True
        )
        .filter(known("customer_key"))
        .groupBy("customer_key", "code")
        .agg(F.count("is_listed").alias("votes"))
    )
    most_frequent_code = F.min(
        F.when(known("code"), F.struct(-F.col("votes"), "code"))
    )["code"]
    members = code_counts.groupBy("customer_key").agg(
        F.when(F.sum("votes") > 0, "master").otherwise("inferred").alias("member_kind"),
        most_frequent_code.alias("ship_to"),
        F.count("code").alias("ship_to_count"),
    )
    return Target.of(spark, target).replace(CONFORMED_TABLE, members)
