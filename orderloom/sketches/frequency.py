"""Estimates of the row distribution across users and products."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.functions.text import is_present
from orderloom.operators.users import rows_per_user
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import group_for_tree_merge, union_with_label
from orderloom.plans.totals import reverse_cumulative_sums
from orderloom.sources.datasets import ORDER_RECORDS, TRAIN_ROWS, Locations

# This many counters bound the error of a frequent-items sketch at 0.04% of the row count.
_MAX_TRACKED_KEYS = 10_000
_MIN_HEAVY_HITTER_SHARE = 0.002


@frees_scratch
def approx_activity_quantiles(
    spark: SparkSession,
    data: Locations,
    *,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Compute percentiles of rows per user in the order history and training set, to tune thresholds.

    Per-user counts are first aggregated into a histogram with at most sqrt(2 * row count) entries.
    The percentiles are computed from that histogram, so they are in fact exact.
    """

    def compute_quantiles(df: DataFrame) -> DataFrame:
        histogram = (
            rows_per_user(df).groupBy("n_rows").agg(F.count("*").alias("n_users"))
        )
        histogram = materialize(histogram)
        n_users = histogram.agg(F.zeroifnull(F.sum("n_users"))).first()[0]
        n_below = n_users - F.col("n_users")
        return (
            reverse_cumulative_sums(histogram, "n_rows", ["n_users"])
            .withColumn("percentile", F.explode(F.lit(list(percentiles))))
            .filter(
                (n_below == 0)
                | (100 * n_below < F.col("percentile").cast("bigint") * n_users)
            )
            .groupBy("percentile")
            .agg(F.max("n_rows").alias("rows_per_user"))
        )

    datasets = ORDER_RECORDS, TRAIN_ROWS
    return union_with_label(
        "dataset", {ds.name: compute_quantiles(ds.read(spark, data)) for ds in datasets}
    )


@frees_scratch
def approx_heavy_keys(
    spark: SparkSession, data: Locations, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: users and products with enough orders to cause data skew in other jobs.

    Uses a single scan and a fixed number of counters. Every key with at least ``share`` of the
    rows is reported, and no key with less than half of that.
    """
    if not _MIN_HEAVY_HITTER_SHARE <= share <= 1:
        raise ConfigurationError(
            f"share must be between {_MIN_HEAVY_HITTER_SHARE} and 1"
        )

    def build_sketch(kind: str, column: str) -> Column:
        counters = F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(_MAX_TRACKED_KEYS)
        )
        return F.struct(F.lit(kind).alias("kind"), counters.alias("counters"))

    sketches = F.array(
        build_sketch("user", "user_no"), build_sketch("product", "product_code")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("counters"), F.lit(_MAX_TRACKED_KEYS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / share))
    )
    key_counts = (
        group_for_tree_merge(ORDER_RECORDS.read(spark, data))
        .agg(F.count("*").alias("n_rows"), sketches.alias("sketches"))
        .select("n_rows", F.inline("sketches"))
        .groupBy("kind")
        .agg(F.sum("n_rows").alias("n_rows"), top_k.alias("top"))
        .select("kind", "n_rows", F.inline("top").alias("key_value", "approx_rows"))
    )
    is_heavy_hitter = F.col("approx_rows") >= 0.75 * share * F.col("n_rows")
    return key_counts.filter(is_present("key_value") & is_heavy_hitter).drop("n_rows")
