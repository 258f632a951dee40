"""Approximate distinct counts. Tasks shuffle sketches of a few kilobytes instead of raw keys."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.text import empty_to_null, is_present
from orderloom.operators.history import identified
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import group_for_tree_merge, union_with_label, summarize
from orderloom.sinks.batches import KeyedTable
from orderloom.sources.datasets import ORDER_RECORDS, TEST_ROWS, TRAIN_ROWS, Locations

# A sketch size of 2^14 gives a standard error of about 0.8%.
LOG2_SKETCH_SIZE = 14

_USER_DATASETS = (ORDER_RECORDS, TRAIN_ROWS, TEST_ROWS)


@frees_scratch
def approx_dataset_users(spark: SparkSession, data: Locations) -> DataFrame:
    """Estimate each dataset's distinct users and products in one scan, as a quick sanity check."""

    def estimate_counts(df: DataFrame) -> DataFrame:
        sketches = group_for_tree_merge(df).agg(
            F.count("*").alias("n_rows"),
            _hll_sketch(empty_to_null("user_no")).alias("users"),
            _hll_sketch(empty_to_null("product_code")).alias("products"),
        )
        return sketches.agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            _merged_estimate("users").alias("approx_users"),
            _merged_estimate("products").alias("approx_products"),
        )

    return union_with_label(
        "dataset",
        {d.name: estimate_counts(d.read(spark, data)) for d in _USER_DATASETS},
    )


@frees_scratch
def approx_product_reach(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Estimate each product's distinct users from stored HLL sketches, one per ingestion month.

    Sketches of the input orders are upserted into the ``monthly_reach`` table, and the result is
    computed from that table alone. Later runs need only the new orders; duplicates count once.
    """
    month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("month")
    monthly_sketches = (
        identified(ORDER_RECORDS.read(spark, data))
        .groupBy("product_code", month)
        .agg(_hll_sketch(F.col("user_no")).alias("users"))
    )
    table = monthly_reach_table(spark, Output(spark, output).path("monthly_reach"))
    table.add(monthly_sketches)
    return estimate_product_reach(table)


def monthly_reach_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores an HLL sketch of users for each product and month."""
    schema = "product_code string, month date, users binary"
    return KeyedTable(spark, folder, schema, merge={"users": F.hll_union_agg("users")})


def estimate_product_reach(table: KeyedTable) -> DataFrame:
    """Estimate each product's distinct users by merging its monthly sketches."""
    reach = _merged_estimate("users").alias("approx_users")
    return (
        table.read().groupBy("product_code").agg(F.count("*").alias("n_months"), reach)
    )


@frees_scratch
def approx_user_overlap(spark: SparkSession, data: Locations) -> DataFrame:
    """Estimate the user overlap of each pair of datasets, as a cheap check before an exact join."""
    users = {
        d.name: d.read(spark, data).filter(is_present("user_no"))
        for d in _USER_DATASETS
    }
    sketch = F.theta_sketch_agg("user_no", LOG2_SKETCH_SIZE).alias("users")
    sketches = union_with_label(
        "dataset",
        {name: group_for_tree_merge(users[name]).agg(sketch) for name in users},
    )

    def merge_sketches(name: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col("dataset") == name, F.col("users")), LOG2_SKETCH_SIZE
        )

    def build_overlap_metrics(a: str, b: str) -> dict[str, Column]:
        sketch_pair = merge_sketches(a), merge_sketches(b)
        union_size = F.theta_sketch_estimate(
            F.theta_union(*sketch_pair, LOG2_SKETCH_SIZE)
        )
        intersection_size = F.theta_sketch_estimate(F.theta_intersection(*sketch_pair))
        return {
            "dataset_a": F.lit(a),
            "dataset_b": F.lit(b),
            "approx_union": union_size,
            "approx_common": F.least(intersection_size, union_size),
        }

    metrics_by_pair = {
        f"{a} {b}": build_overlap_metrics(a, b) for a, b in combinations(users, 2)
    }
    return summarize(sketches, "pair", metrics_by_pair).drop("pair")


def _hll_sketch(column: Column) -> Column:
    return F.hll_sketch_agg(column, LOG2_SKETCH_SIZE)


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
