"""The job that prepares all of the recommender's inputs in one run."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.text import is_present
from orderloom.operators.features import format_feature_line
from orderloom.operators.history import ORDER_COLUMNS
from orderloom.operators.users import (
    DIVERSE,
    DIVERSITY_THRESHOLD,
    MIN_ACTIVE_ROWS,
    NARROW,
    SPLIT_SIDES,
    dated_orders_by_group,
    filter_by_users,
    product_diversity,
    count_rows_per_side,
    sort_sides_by_user,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import summarize
from orderloom.sources.datasets import (
    LABEL_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
    read_split,
)
from orderloom.sources.labels import parse_labels
from orderloom.sources.orders import orders_without_product

# One entry per dataset, with its name, row count and user count.
Summary = list[dict]


@frees_scratch
def model_inputs_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_rows: int = MIN_ACTIVE_ROWS,
    boundary: int = DIVERSITY_THRESHOLD,
) -> DataFrame:
    """Build the recommender's ten input datasets and summarize their row and user counts.

    Writes ``active_users``, ``active_train``, ``active_test``, ``sorted_train``, ``sorted_test``,
    ``sorted_all``, ``missing_product``, ``user_features`` and ``group_orders`` as text, with
    ``group_orders`` partitioned into diverse and narrow users. Returns the ``summary`` table.
    """
    writer = Output(spark, output)
    train, test = read_split(spark, data)
    orders = ORDER_RECORDS.read(spark, data)
    order_lines = ORDER_LINES.read(spark, data)
    label_lines = LABEL_LINES.read(spark, data)

    summaries = run_concurrently(
        spark,
        groups=lambda: _publish_group_orders(orders, boundary, writer),
        splits=lambda: _publish_split_sets(train, test, min_rows, writer),
        missing=lambda: _publish_missing_product(order_lines, writer),
        features=lambda: _publish_features(label_lines, writer),
    )
    summary = pa.Table.from_pylist([row for rows in summaries.values() for row in rows])
    return writer.store("summary", spark.createDataFrame(summary).coalesce(1))


def _publish_split_sets(
    train: DataFrame, test: DataFrame, min_rows: int, writer: Output
) -> Summary:
    """Write the sorted and active datasets, reusing a single sort and a single per-user count."""
    sorted_datasets, user_counts = run_concurrently(
        writer.spark,
        ordered=lambda: sort_sides_by_user(train, test),
        users=lambda: materialize(count_rows_per_side(train, test)),
    ).values()
    n_train = F.col("n_train_rows")
    n_test = F.col("n_test_rows")
    is_active = is_present("user_no") & (n_train >= min_rows)
    active_users = user_counts.filter(is_active).select("user_no")

    def publish_active() -> None:
        materialized_users = materialize(active_users)
        active_datasets = {
            f"active_{side}": filter_by_users(sorted_datasets[side], materialized_users)
            for side in SPLIT_SIDES
        }
        writer.write_all_csv({"active_users": materialized_users, **active_datasets})

    return run_concurrently(
        writer.spark,
        active=publish_active,
        ordered=lambda: writer.write_all_csv(
            {f"sorted_{name}": sorted_datasets[name] for name in sorted_datasets}
        ),
        summary=lambda: _summarize_datasets(
            user_counts,
            active_users=F.when(is_active, 1),
            active_train=F.when(is_active, n_train),
            active_test=F.when(is_active, n_test),
            sorted_train=n_train,
            sorted_test=n_test,
            sorted_all=n_train + n_test,
        ),
    )["summary"]


def _publish_group_orders(orders: DataFrame, threshold: int, writer: Output) -> Summary:
    users = materialize(product_diversity(orders, threshold))
    writer.write_csv(
        "group_orders", dated_orders_by_group(orders, users), partition_by="user_group"
    )
    group = F.col("user_group")
    n_dated = F.col("n_dated_orders")
    return _summarize_datasets(
        users,
        diverse_orders=F.when(group == DIVERSE, n_dated),
        narrow_orders=F.when(group == NARROW, n_dated),
    )


def _publish_missing_product(order_lines: DataFrame, writer: Output) -> Summary:
    orders = orders_without_product(order_lines).select(*ORDER_COLUMNS)
    written = writer.write_csv("missing_product", orders)
    return _summarize_datasets(
        written.groupBy("user_no").count(), missing_product=F.col("count")
    )


def _publish_features(label_lines: DataFrame, writer: Output) -> Summary:
    labels = parse_labels(label_lines)
    lines = materialize(
        labels.select(F.col("device_no").alias("user_no"), format_feature_line())
    )
    return run_concurrently(
        writer.spark,
        text=lambda: writer.write_lines("user_features", lines.select("line")),
        summary=lambda: _summarize_datasets(
            lines.groupBy("user_no").count(), user_features=F.col("count")
        ),
    )["summary"]


def _summarize_datasets(users: DataFrame, **rows_per_user: Column) -> Summary:
    """Compute each dataset's row and user counts from its per-user row counts."""
    aggregates = {
        dataset: {
            "n_rows": F.zeroifnull(F.sum(n_rows)),
            "n_users": F.count_if(is_present("user_no") & (n_rows > 0)),
        }
        for dataset, n_rows in rows_per_user.items()
    }
    return [row.asDict() for row in summarize(users, "dataset", aggregates).collect()]
