"""Reports that reconcile the inputs with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null, is_present
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import union_with_label
from orderloom.sources.candidates import with_user_no
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    CATALOG_LINES,
    LABEL_LINES,
    ORDER_RECORDS,
    TEST_ROWS,
    TRAIN_ROWS,
    VECTOR_LINES,
    Locations,
)
from orderloom.sources.labels import (
    STANDARD_LABEL_LAYOUT,
    LabelLayout,
    filter_lines_with_device,
)
from orderloom.sources.vectors import distinct_vector_codes


@frees_scratch
def product_coverage(spark: SparkSession, data: Locations) -> DataFrame:
    """Reconcile ordered products, the catalog and the vector file, with one row per product code.

    Shows how many orders and users the catalog filter and the vector lookup will drop.
    """
    order_counts = (
        ORDER_RECORDS.read(spark, data)
        .filter(is_present("product_code"))
        .groupBy("product_code")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct(empty_to_null("user_no")).alias("n_users"),
        )
    )
    catalog_codes = listed_codes(CATALOG_LINES.read(spark, data)).withColumn(
        "is_listed", F.lit(True)
    )
    vector_codes = distinct_vector_codes(VECTOR_LINES.read(spark, data)).withColumn(
        "has_vector", F.lit(True)
    )
    return (
        catalog_codes.join(vector_codes, "product_code", "full")
        .join(order_counts, "product_code", "full")
        .fillna({"is_listed": False, "has_vector": False, "n_orders": 0, "n_users": 0})
    )


@frees_scratch
def user_coverage(
    spark: SparkSession, data: Locations, *, layout: LabelLayout = STANDARD_LABEL_LAYOUT
) -> DataFrame:
    """Count users by the combination of inputs they appear in, to reveal coverage gaps."""
    inputs = {
        "in_orders": ORDER_RECORDS.read(spark, data),
        "in_train": TRAIN_ROWS.read(spark, data),
        "in_test": TEST_ROWS.read(spark, data),
        "in_labels": filter_lines_with_device(LABEL_LINES.read(spark, data), layout),
        "in_candidates": with_user_no(CANDIDATE_LINES.read(spark, data)),
    }
    user_sources = union_with_label(
        "input", {name: df.select("user_no") for name, df in inputs.items()}
    )
    return (
        user_sources.filter(is_present("user_no"))
        .groupBy("user_no")
        .agg(*(F.bool_or(F.col("input") == name).alias(name) for name in inputs))
        .groupBy(*inputs)
        .agg(F.count("*").alias("n_users"))
    )
