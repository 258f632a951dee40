"""Jobs that filter an existing train/test split to users with enough training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.filesystem import Location
from orderloom.operators.users import (
    MIN_ACTIVE_ROWS,
    MIN_REPEAT_ROWS,
    active_users,
    filter_by_users,
    profile_datasets,
    rows_per_user,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import union_with_label
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations, read_split


@frees_scratch
def train_user_activity(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_active_rows: int = MIN_ACTIVE_ROWS,
    min_repeat_rows: int = MIN_REPEAT_ROWS,
) -> DataFrame:
    """Count training rows per user and flag active and repeat users.

    Writes ``active_users``, one user per line.
    """
    writer = Output(spark, output)
    activity_df = materialize_if_large(
        rows_per_user(TRAIN_ROWS.read(spark, data))
    ).withColumns(
        {
            "is_active": F.col("n_rows") >= min_active_rows,
            "is_repeat_user": F.col("n_rows") >= min_repeat_rows,
        }
    )
    active_users_df = activity_df.filter("is_active").select("user_no")
    writer.write_lines("active_users", active_users_df)
    writer.report(n_active_users=active_users_df)
    return activity_df


@frees_scratch
def active_split_rows(
    spark: SparkSession, data: Locations, *, min_rows: int = MIN_ACTIVE_ROWS
) -> DataFrame:
    """Filter the train and test rows to users who are active in the train set."""
    train = TRAIN_ROWS.read(spark, data)
    test = TEST_ROWS.read(spark, data)
    combined_df = union_with_label("side", {"train": train, "test": test})
    return filter_by_users(
        combined_df, materialize_if_large(active_users(train, min_rows))
    )


@frees_scratch
def active_split_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_rows: int = MIN_ACTIVE_ROWS,
) -> DataFrame:
    """Write the train and test sets for active users and validate their counts.

    Writes ``active_train`` and ``active_test`` as text, then reads both back. Returns the row and
    user counts of both inputs and both outputs, which are also written as ``profile``.
    """
    writer = Output(spark, output)
    train, test = read_split(spark, data)
    active_users_df = materialize_if_large(active_users(train, min_rows))
    written = run_concurrently(
        spark,
        active_train=lambda: writer.write_csv(
            "active_train", filter_by_users(train, active_users_df)
        ),
        active_test=lambda: writer.write_csv(
            "active_test", filter_by_users(test, active_users_df)
        ),
    )

    datasets = {"train": train, "test": test, **written}
    profile = writer.store("profile", profile_datasets(datasets, min_rows))
    metrics = {row.dataset: row.asDict() for row in profile.collect()}
    writer.report(**metrics)
    if metrics["active_train"][f"n_users_under_{min_rows}"]:
        raise DataCheckError(
            f"inactive users in the written train set: {metrics['active_train']}"
        )
    return profile
