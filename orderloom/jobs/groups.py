"""Jobs that segment users by the number of distinct products they order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.users import (
    DIVERSE,
    DIVERSITY_THRESHOLD,
    NARROW,
    NEITHER,
    dated_orders_by_group,
    product_diversity,
)
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import summarize
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.datasets import ORDER_RECORDS, Locations


@frees_scratch
def user_product_diversity(
    spark: SparkSession, data: Locations, *, boundary: int = DIVERSITY_THRESHOLD
) -> DataFrame:
    """Classify each user as diverse, narrow or neither by their distinct product count.

    Diverse users have more than ``boundary`` products; narrow users have fewer, possibly zero.
    """
    users = product_diversity(ORDER_RECORDS.read(spark, data), boundary)
    return users.select("user_no", "n_products", "user_group")


@frees_scratch
def user_group_orders(
    spark: SparkSession, data: Locations, *, boundary: int = DIVERSITY_THRESHOLD
) -> DataFrame:
    """Label the dated orders of diverse and narrow users, to model each group separately."""
    orders = ORDER_RECORDS.read(spark, data)
    return dated_orders_by_group(
        orders, materialize_if_large(product_diversity(orders, boundary))
    )


@frees_scratch
def user_group_summary(
    spark: SparkSession, data: Locations, *, boundary: int = DIVERSITY_THRESHOLD
) -> DataFrame:
    """Count users, users with dated orders, and dated orders, per diversity group and overall."""

    def build_aggregates(in_group: Column) -> dict[str, Column]:
        n_dated = F.when(in_group, F.col("n_dated_orders"))
        return {
            "n_users": F.count_if(in_group),
            "n_dated_users": F.count_if(n_dated > 0),
            "n_dated_orders": F.zeroifnull(F.sum(n_dated)),
        }

    users = product_diversity(ORDER_RECORDS.read(spark, data), boundary)
    aggregates = {
        group: build_aggregates(F.col("user_group") == group)
        for group in (DIVERSE, NARROW, NEITHER)
    }
    return summarize(
        users, "user_group", {**aggregates, "all": build_aggregates(F.lit(True))}
    )
