"""Streaming jobs that detect and react to user activation.

State is bucketed by user. Each micro-batch reads only the buckets of the users it contains, so its
cost scales with the batch size rather than with the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.text import is_present
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    PAIR_KEY,
    identified,
    count_products_per_user,
)
from orderloom.operators.users import (
    MIN_ACTIVE_ROWS,
    distinct_users,
    exclude_users,
    filter_by_users,
    rows_per_user,
    split_by_side,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import replicate_rows, union_with_label
from orderloom.sinks.batches import AppendTable, BucketedTable, KeyedTable
from orderloom.sources.datasets import (
    ORDER_RECORDS,
    SPLIT_SCHEMA,
    TEST_ROWS,
    TRAIN_ROWS,
    Locations,
)
from orderloom.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream


def active_users_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the active users table. New orders can only move activation earlier or add products."""
    schema = "user_no string, activated_at timestamp_ntz, n_products bigint"
    merge_exprs = {
        "activated_at": F.min("activated_at"),
        "n_products": F.max("n_products"),
    }
    return KeyedTable(spark, path, schema, merge_exprs)


def released_rows_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of test rows whose user has become active."""
    return AppendTable(spark, path, SPLIT_SCHEMA)


def pending_rows_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table of pending test rows. Releasing a row decrements its ``n_rows`` count."""
    schema = f"{SPLIT_SCHEMA}, n_rows bigint"
    merge_exprs = {"n_rows": F.sum("n_rows")}
    return BucketedTable(spark, path, schema, merge_exprs, keep=F.col("n_rows") != 0)


@frees_scratch
def stream_user_activation(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_products: int = MIN_ACTIVE_PRODUCTS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``active_users`` with the time each user reached ``min_products`` distinct products.

    Activation time is based on ``loaded_at``, so a late-arriving file can still move it earlier.
    """
    writer = Output(spark, output)
    active_table = active_users_table(spark, writer.path("active_users"))
    first_seen_table = BucketedTable(
        spark,
        writer.path("first_seen"),
        "user_no string, product_code string, loaded_at timestamp_ntz",
        merge={"loaded_at": F.min("loaded_at")},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_seen_table.store(materialize(first_seen_table.merged(batch_df)), batch_id)
        pairs = first_seen_table.read_batch(batch_id)
        if batch_id > 0:
            prior_pairs = first_seen_table.read_near(pairs, before=batch_id)
            pairs = first_seen_table.merged(
                pairs.unionByName(filter_by_users(prior_pairs, distinct_users(pairs)))
            )
        active_table.store(_compute_activations(pairs, min_products), batch_id)

    orders = identified(ORDER_RECORDS.stream(spark, data, pace.files_per_batch))
    run_stream(
        orders.select(*PAIR_KEY, "loaded_at"),
        process_batch,
        writer,
        pace,
        [first_seen_table, active_table],
    )
    return active_table.read()


@frees_scratch
def stream_active_test_rows(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_rows: int = MIN_ACTIVE_ROWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each test row to ``released`` once its user has at least ``min_rows`` training rows.

    Train and test rows may arrive in any order, and pending rows never expire. Each row is released
    exactly once: on arrival if its user is already active, or when the user reaches the threshold.
    """
    writer = Output(spark, output)
    released_table = released_rows_table(spark, writer.path("released"))
    pending_table = pending_rows_table(spark, writer.path("waiting"))
    train_counts_table = BucketedTable(
        spark,
        writer.path("train_counts"),
        "user_no string, n_rows bigint",
        merge={"n_rows": F.sum("n_rows")},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        splits = split_by_side(batch_df)
        new_counts, new_test_rows = run_concurrently(
            spark,
            train=lambda: materialize(rows_per_user(splits["train"])),
            test=lambda: materialize(
                pending_table.merged(splits["test"].withColumn("n_rows", F.lit(1)))
            ),
        ).values()
        users = distinct_users(
            new_counts.unionByName(new_test_rows, allowMissingColumns=True)
        )

        prior_counts = filter_by_users(
            train_counts_table.read_near(users, before=batch_id), users
        )
        total_counts = train_counts_table.merged(prior_counts.unionByName(new_counts))
        active_users = materialize(total_counts.filter(F.col("n_rows") >= min_rows))
        unblocked = pending_table.merged(
            filter_by_users(
                pending_table.read_near(users, before=batch_id), active_users
            )
        )
        rows_to_release = filter_by_users(new_test_rows, active_users).unionByName(
            unblocked
        )
        deltas = exclude_users(new_test_rows, active_users).union(
            unblocked.withColumn("n_rows", -F.col("n_rows"))
        )
        run_concurrently(
            spark,
            counts=lambda: train_counts_table.store(new_counts, batch_id),
            released=lambda: released_table.store(
                replicate_rows(rows_to_release, "n_rows"), batch_id
            ),
            waiting=lambda: pending_table.store(materialize(deltas), batch_id),
        )

    split_streams = {
        "train": TRAIN_ROWS.stream(spark, data, pace.files_per_batch),
        "test": TEST_ROWS.stream(spark, data, pace.files_per_batch),
    }
    input_stream = union_with_label("side", split_streams).filter(is_present("user_no"))
    run_stream(
        input_stream, process_batch, writer, pace, [train_counts_table, pending_table]
    )
    return released_table.read()


def _compute_activations(pairs: DataFrame, min_products: int) -> DataFrame:
    earliest_pairs = top_k_per_group(pairs, ["user_no"], ["loaded_at"], min_products)
    activation_times = earliest_pairs.filter(F.col("rank") == min_products).select(
        "user_no", F.col("loaded_at").alias("activated_at")
    )
    return activation_times.join(count_products_per_user(pairs), "user_no")
