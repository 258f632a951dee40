"""User set operations: active users, train/test overlap, and filtering rows by user.

A user set is a DataFrame with one row per ``user_no``, so it may be of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.functions.text import empty_to_null, is_present
from orderloom.operators.history import ORDER_COLUMNS
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import sort_globally
from orderloom.plans.scratch import materialize_ordered
from orderloom.plans.shapes import filter_by_label, union_with_label, summarize
from orderloom.plans.sizing import coalesce_if_tiny, materialize_if_large

SPLIT_SIDES = ("train", "test")

# Minimum number of training rows for an active user and for a repeat user.
MIN_ACTIVE_ROWS = 4
MIN_REPEAT_ROWS = 2

# Users with more distinct products than this are diverse; those with fewer are narrow.
DIVERSITY_THRESHOLD = 4
DIVERSE = "diverse"
NARROW = "narrow"
NEITHER = "neither"


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct users in ``df``."""
    return df.filter(is_present("user_no")).select("user_no").distinct()


def rows_per_user(df: DataFrame) -> DataFrame:
    """Count rows per user as ``n_rows``, including duplicates."""
    return (
        df.filter(is_present("user_no"))
        .groupBy("user_no")
        .agg(F.count("*").alias("n_rows"))
    )


def active_users(df: DataFrame, min_rows: int = MIN_ACTIVE_ROWS) -> DataFrame:
    """Return the users with at least ``min_rows`` rows."""
    return rows_per_user(df).filter(F.col("n_rows") >= min_rows).select("user_no")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose user is in ``users``."""
    return join_lookup(df, users.select("user_no"), "user_no", "left_semi")


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows whose user is in ``users``. Rows without a user are kept."""
    return join_lookup(df, users.select("user_no"), "user_no", "left_anti")


def split_by_side(df: DataFrame) -> dict[str, DataFrame]:
    """Split ``df`` into ``train`` and ``test`` by its ``side`` column."""
    return {side: filter_by_label(df, "side", side) for side in SPLIT_SIDES}


def count_rows_per_side(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``n_train_rows`` and ``n_test_rows`` per ``user_no``, including missing values."""
    combined = union_with_label(
        "side", {"train": train.select("user_no"), "test": test.select("user_no")}
    )
    return combined.groupBy("user_no").agg(
        F.count_if(F.col("side") == "train").alias("n_train_rows"),
        F.count_if(F.col("side") == "test").alias("n_test_rows"),
    )


def user_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``membership``, ``n_train_rows`` and ``n_test_rows`` for every train or test user.

    ``both`` is the intersection; ``train_only`` and ``test_only`` are the two set differences. All
    three are computed in a single shuffle.
    """
    counts = count_rows_per_side(train, test).filter(is_present("user_no"))
    membership = (
        F.when(F.col("n_test_rows") == 0, "train_only")
        .when(F.col("n_train_rows") == 0, "test_only")
        .otherwise("both")
    )
    return counts.select(
        "user_no", membership.alias("membership"), "n_train_rows", "n_test_rows"
    )


def common_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the users in both train and test, with ``n_train_rows`` and ``n_test_rows``."""
    return (
        user_overlap(train, test)
        .filter(F.col("membership") == "both")
        .drop("membership")
    )


def align_train_test(
    train: DataFrame, test: DataFrame, min_repeat_rows: int = MIN_REPEAT_ROWS
) -> DataFrame:
    """Return the rows of users in both train and test, labeled with their ``side``.

    ``is_repeat_user`` flags rows whose user has at least ``min_repeat_rows`` rows in ``train``.
    """
    is_repeat_user = (F.col("n_train_rows") >= min_repeat_rows).alias("is_repeat_user")
    users = materialize_if_large(
        common_users(train, test).select("user_no", is_repeat_user)
    )
    return join_lookup(
        union_with_label("side", {"train": train, "test": test}), users, "user_no"
    )


def verify_aligned(train: DataFrame, test: DataFrame) -> dict[str, int]:
    """Count rows and users in train and test, and raise if any user appears in only one."""
    return verify_all_aligned({"split": (train, test)})["split"]


def verify_all_aligned(
    splits: Mapping[str, Sequence[DataFrame | Column]],
    per_user: DataFrame | None = None,
) -> dict[str, dict[str, int]]:
    """Apply the ``verify_aligned`` check to several named train/test splits in one shuffle.

    If ``per_user`` holds precomputed row counts, pass each side as its count column in that table.
    """
    if per_user is None:
        users = {
            name: union_with_label(
                "side",
                {side: df.select("user_no") for side, df in zip(SPLIT_SIDES, sides)},
            )
            for name, sides in splits.items()
        }
        per_user = (
            coalesce_if_tiny(union_with_label("split", users))
            .groupBy("split", "user_no")
            .agg(
                *(F.count_if(F.col("side") == side).alias(side) for side in SPLIT_SIDES)
            )
        )
        splits = {
            name: [F.when(F.col("split") == name, F.col(side)) for side in SPLIT_SIDES]
            for name in splits
        }

    def build_metrics(name: str) -> Column:
        train, test = map(F.zeroifnull, splits[name])
        return F.struct(
            F.zeroifnull(F.sum(train)).alias("n_train_rows"),
            F.count_if(train > 0).alias("n_train_users"),
            F.zeroifnull(F.sum(test)).alias("n_test_rows"),
            F.count_if(test > 0).alias("n_test_users"),
            F.count_if((train > 0) != (test > 0)).alias("n_one_sided_users"),
        ).alias(name)

    valid_users = per_user.filter(is_present("user_no"))
    metrics = (
        valid_users.agg(*map(build_metrics, splits)).first().asDict(recursive=True)
    )
    if any(split["n_one_sided_users"] for split in metrics.values()):
        raise DataCheckError(f"train and test do not have the same users: {metrics}")
    return metrics


def profile_datasets(
    datasets: Mapping[str, DataFrame | Column],
    min_rows: int = MIN_ACTIVE_ROWS,
    per_user: DataFrame | None = None,
) -> DataFrame:
    """Count rows, users, and users with at least or fewer than ``min_rows`` rows, per ``dataset``.

    If ``per_user`` holds precomputed row counts, pass each dataset as its count column there.
    """
    if per_user is None:
        users = {name: df.select("user_no") for name, df in datasets.items()}
        per_user = (
            union_with_label("dataset", users).groupBy("dataset", "user_no").count()
        )
        datasets = {
            name: F.when(F.col("dataset") == name, F.col("count")) for name in datasets
        }

    def build_metrics(name: str) -> dict[str, Column]:
        n_rows = datasets[name]
        is_user = is_present("user_no") & (n_rows > 0)
        return {
            "n_rows": F.zeroifnull(F.sum(n_rows)),
            "n_users": F.count_if(is_user),
            f"n_users_{min_rows}_plus": F.count_if(is_user & (n_rows >= min_rows)),
            f"n_users_under_{min_rows}": F.count_if(is_user & (n_rows < min_rows)),
        }

    return summarize(
        per_user, "dataset", {name: build_metrics(name) for name in datasets}
    )


def product_diversity(
    orders: DataFrame, threshold: int = DIVERSITY_THRESHOLD
) -> DataFrame:
    """Return each user's ``n_products``, the derived ``user_group``, and ``n_dated_orders``."""
    per_user = (
        orders.filter(is_present("user_no"))
        .groupBy("user_no")
        .agg(
            F.count_distinct(empty_to_null("product_code")).alias("n_products"),
            F.count_if(is_present("order_date")).alias("n_dated_orders"),
        )
    )
    return per_user.withColumn(
        "user_group", _diversity_group(F.col("n_products"), threshold)
    )


def dated_orders_by_group(orders: DataFrame, diversity: DataFrame) -> DataFrame:
    """Return diverse and narrow users' orders with a non-empty date, ``user_group`` column first."""
    groups = diversity.filter(F.col("user_group") != NEITHER)
    dated_orders = orders.filter(is_present("order_date")).select(*ORDER_COLUMNS)
    joined = join_lookup(
        dated_orders, groups.select("user_no", "user_group"), "user_no"
    )
    return joined.select("user_group", *ORDER_COLUMNS)


def sort_by_user(df: DataFrame) -> DataFrame:
    """Sort globally by user as a string. Other columns break ties, so output is reproducible."""
    return sort_globally(
        df, ["user_no", *(name for name in df.columns if name != "user_no")]
    )


def sort_sides_by_user(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Return ``train``, ``test`` and their union ``all``, materialized from one sort by user."""
    sorted_df = materialize_ordered(
        sort_by_user(union_with_label("side", {"train": train, "test": test}))
    )
    return {**split_by_side(sorted_df), "all": sorted_df.drop("side")}


def _diversity_group(n_products: Column, threshold: int) -> Column:
    return (
        F.when(n_products > threshold, DIVERSE)
        .when(n_products < threshold, NARROW)
        .otherwise(NEITHER)
    )
