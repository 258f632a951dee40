"""Reports on the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.history import PAIR_KEY, identified, with_last_date
from orderloom.operators.users import user_overlap
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import union_with_label
from orderloom.plans.sizing import materialize_if_large
from orderloom.plans.totals import reverse_cumulative_sums
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations


@frees_scratch
def activity_threshold_sweep(spark: SparkSession, data: Locations) -> DataFrame:
    """Count the train and test data retained at each threshold of minimum training rows per user.

    A reverse cumulative sum over the user activity histogram covers all thresholds in one run.
    """
    users = user_overlap(TRAIN_ROWS.read(spark, data), TEST_ROWS.read(spark, data))
    is_common = F.col("membership") == "both"
    metrics = {
        "n_users": F.count("*"),
        "n_train_rows": F.sum("n_train_rows"),
        "n_common_users": F.count_if(is_common),
        "n_common_train_rows": F.sum(
            F.when(is_common, F.col("n_train_rows")).otherwise(0)
        ),
        "n_common_test_rows": F.sum("n_test_rows"),
    }
    histogram = (
        users.filter(F.col("n_train_rows") > 0)
        .groupBy(F.col("n_train_rows").alias("min_rows"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return reverse_cumulative_sums(
        materialize_if_large(histogram), "min_rows", list(metrics)
    )


@frees_scratch
def split_leak_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Check each test pair for data leakage and other issues that would invalidate an evaluation.

    Flags users with multiple test rows, cold-start users and products, pairs that also appear in
    the training set, and users with training data dated after their test pair.
    """
    splits = {
        "train": TRAIN_ROWS.read(spark, data),
        "test": TEST_ROWS.read(spark, data),
    }
    is_train = F.col("side") == "train"
    pairs = materialize(
        union_with_label(
            "side",
            {name: with_last_date(identified(df)) for name, df in splits.items()},
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if(~is_train).alias("n_test_rows"),
            F.bool_or(is_train).alias("pair_in_train"),
            F.max(F.when(is_train, F.col("last_date"))).alias("last_train_date"),
            F.min(F.when(~is_train, F.col("last_date"))).alias("first_test_date"),
        )
    )
    users = pairs.groupBy("user_no").agg(
        F.sum("n_test_rows").alias("n_user_test_rows"),
        F.bool_or("pair_in_train").alias("user_in_train"),
        F.max("last_train_date").alias("user_last_train_date"),
    )
    products = pairs.groupBy("product_code").agg(
        F.bool_or("pair_in_train").alias("product_in_train")
    )

    audit = pairs.filter(F.col("n_test_rows") > 0)
    audit = join_lookup(
        audit,
        materialize_if_large(users.filter(F.col("n_user_test_rows") > 0)),
        "user_no",
    )
    audit = join_lookup(audit, materialize_if_large(products), "product_code")
    return audit.select(
        *PAIR_KEY,
        "n_user_test_rows",
        "user_in_train",
        "product_in_train",
        "pair_in_train",
        (F.col("user_last_train_date") > F.col("first_test_date")).alias(
            "train_is_later"
        ),
    )
