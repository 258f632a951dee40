"""Reports on the order export and the order history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_day
from orderloom.functions.text import empty_to_null
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    PAIR_KEY,
    aggregate_order_pairs,
    filter_catalog_orders,
    flag_catalog_orders,
)
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import union_with_label, summarize
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CATALOG_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
)
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, parse_orders

FUNNEL_STAGES = ("raw", "identified", "listed", "pairs", "active")


@frees_scratch
def order_file_quality(
    spark: SparkSession, data: Locations, *, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Count data quality issues per export file, to trace bad data back to its source.

    A line is counted once for each check it fails. It counts as resent if it duplicates an earlier
    line in any file.
    """
    lines = ORDER_LINES.read(spark, data)
    orders = flag_catalog_orders(
        parse_orders(lines, layout), listed_codes(CATALOG_LINES.read(spark, data))
    )
    issue_counts = orders.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("n_fields") < layout.width).alias("n_short"),
        F.count_if(F.col("user_no").isNull()).alias("n_no_user"),
        F.count_if(F.col("product_code").isNull()).alias("n_no_product"),
        F.count_if(F.col("product_code").isNotNull() & ~F.col("is_listed")).alias(
            "n_unlisted"
        ),
        F.count_if(parse_day("order_date").isNull()).alias("n_bad_date"),
    )
    # Counting first occurrences avoids a join back to the lines, however many duplicates exist.
    # This is a sort-based aggregate; grouping by the hash first avoids comparing long, similar lines.
    first_seen_counts = (
        lines.groupBy(F.xxhash64("line"), "line")
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_first"))
    )
    n_duplicates = F.col("n_lines") - F.zeroifnull("n_first")
    return issue_counts.join(first_seen_counts, "file_name", "left").select(
        *issue_counts.columns, n_duplicates.alias("n_resent")
    )


@frees_scratch
def preparation_funnel(
    spark: SparkSession, data: Locations, *, min_products: int = MIN_ACTIVE_PRODUCTS
) -> DataFrame:
    """Count the rows, users and products that remain after each preparation stage.

    The stages drop orders without a user or product, filter to catalog products, deduplicate by
    user and product, and filter to active users, in that order.
    """
    catalog_codes = listed_codes(CATALOG_LINES.read(spark, data))
    pairs = materialize(
        _count_rows_per_stage(ORDER_RECORDS.read(spark, data), catalog_codes)
    )
    stage_sums = [
        F.sum(stage).alias(stage) for stage in FUNNEL_STAGES if stage != "active"
    ]
    n_active_pairs = F.when(F.col("pairs") >= min_products, F.col("pairs"))
    users = materialize(
        pairs.groupBy("user_no").agg(*stage_sums).withColumn("active", n_active_pairs)
    )
    active_users = materialize_if_large(users.select("user_no", "active").dropna())
    products = (
        join_lookup(pairs, active_users, "user_no", "left")
        .groupBy("product_code")
        .agg(
            *stage_sums,
            F.sum(F.when(F.col("active") > 0, F.col("pairs"))).alias("active"),
        )
    )

    def build_stage_metrics(stage: str) -> dict[str, Column]:
        is_user = F.col("kind") == "user"
        is_retained = F.col("key").isNotNull() & (F.col(stage) > 0)
        return {
            "n_rows": F.zeroifnull(F.sum(F.when(is_user, F.col(stage)))),
            "n_users": F.count_if(is_retained & is_user),
            "n_products": F.count_if(is_retained & ~is_user),
        }

    columns = ("key", *FUNNEL_STAGES)
    counts_by_key = union_with_label(
        "kind", {"user": users.toDF(*columns), "product": products.toDF(*columns)}
    )
    return summarize(
        counts_by_key,
        "stage",
        {stage: build_stage_metrics(stage) for stage in FUNNEL_STAGES},
    )


@frees_scratch
def repeat_order_summary(spark: SparkSession, data: Locations) -> DataFrame:
    """Summarize each product's repeat orders, which deduplicating by user and product removes."""
    product_stats = (
        aggregate_order_pairs(ORDER_RECORDS.read(spark, data))
        .groupBy("product_code")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("n_orders") > 1).alias("n_repeat_users"),
            F.max("n_orders").alias("max_user_orders"),
        )
    )
    n_repeats = F.col("n_orders") - F.col("n_users")
    return product_stats.withColumn("repeat_share", n_repeats / F.col("n_orders"))


@frees_scratch
def monthly_top_products(
    spark: SparkSession, data: Locations, *, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` catalog products per month by order count, with distinct user counts."""
    catalog_codes = listed_codes(CATALOG_LINES.read(spark, data))
    monthly_counts = (
        filter_catalog_orders(ORDER_RECORDS.read(spark, data), catalog_codes)
        .filter(parse_day("order_date").isNotNull())
        .groupBy(F.substring("order_date", 1, 6).alias("order_month"), "product_code")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct(empty_to_null("user_no")).alias("n_users"),
        )
    )
    top_products = top_k_per_group(
        monthly_counts, ["order_month"], [F.desc("n_orders"), "product_code"], k
    )
    return top_products.select(
        "order_month", "rank", "product_code", "n_orders", "n_users"
    )


def _count_rows_per_stage(orders: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """Count rows per user and product (either may be null) for every stage except the last."""
    keys = (empty_to_null(name).alias(name) for name in PAIR_KEY)
    pair_counts = flag_catalog_orders(
        orders.groupBy(*keys).agg(F.count("*").alias("raw")), catalog_codes
    )
    is_identified = F.col("user_no").isNotNull() & F.col("product_code").isNotNull()
    is_valid = is_identified & F.col("is_listed")
    return pair_counts.select(
        *PAIR_KEY,
        "raw",
        F.when(is_identified, F.col("raw")).alias("identified"),
        F.when(is_valid, F.col("raw")).alias("listed"),
        F.when(is_valid, 1).alias("pairs"),
    )
