"""Running order counts.

Per-product totals have low cardinality, so they are kept in Spark's state store. The number of
daily totals is unbounded, so each micro-batch adds its partial counts to a stored table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.dates import parse_day
from orderloom.functions.text import is_present
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.sinks.batches import KeyedTable
from orderloom.sources.datasets import ORDER_LINES, ORDER_RECORDS, Locations
from orderloom.sources.orders import (
    STANDARD_ORDER_LAYOUT,
    OrderLayout,
    count_by_product_field,
)
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    run_aggregation,
    run_stream,
)


def product_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of line counts per product. Counts only increase, so the max is the latest."""
    schema = "product_code string, n_orders bigint"
    return KeyedTable(spark, path, schema, merge={"n_orders": F.max("n_orders")})


def daily_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of on-time and late order counts per day and product."""
    schema = "order_day date, product_code string, n_on_time bigint, n_late bigint"
    merge_exprs = {"n_on_time": F.sum("n_on_time"), "n_late": F.sum("n_late")}
    return KeyedTable(spark, path, schema, merge_exprs)


@frees_scratch
def stream_product_counts(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``product_counts`` with the number of export lines per product code."""
    writer = Output(spark, output)
    table = product_counts_table(spark, writer.path("product_counts"))
    lines = ORDER_LINES.stream(spark, data, pace.files_per_batch)
    run_aggregation(count_by_product_field(lines, layout), table, writer, pace)
    return table.read()


@frees_scratch
def stream_daily_orders(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    grace_days: int = 7,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_orders`` with separate on-time and late order counts per day and product.

    An order is late if it was loaded more than ``grace_days`` after its order date. This depends
    only on the row itself, so the counts are independent of the order in which files are read.
    """
    writer = Output(spark, output)
    table = daily_orders_table(spark, writer.path("daily_orders"))
    is_late = F.datediff(F.col("loaded_at").cast("date"), "order_day") > grace_days
    orders = ORDER_RECORDS.stream(spark, data, pace.files_per_batch)
    parsed_df = with_column_no_pushdown(orders, "order_day", parse_day("order_date"))
    counts = parsed_df.filter(
        F.col("order_day").isNotNull() & is_present("product_code")
    ).select(
        "order_day",
        "product_code",
        (~is_late).cast("bigint").alias("n_on_time"),
        is_late.cast("bigint").alias("n_late"),
    )
    run_stream(counts, table.store, writer, pace, [table])
    return table.read()
