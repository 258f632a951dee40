"""Streaming jobs that maintain order history tables.

The key space grows with the user base and keys never expire, so state is kept in the stored tables
rather than on the executors.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.filesystem import Location
from orderloom.functions.dates import parse_day
from orderloom.jobs.upserts import last_orders_table
from orderloom.operators.history import (
    PAIR_KEY,
    identified,
    filter_catalog_orders,
    latest_order,
    with_last_date,
)
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch
from orderloom.sinks.batches import AppendTable, KeyedTable
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CATALOG_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
)
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, parse_orders
from orderloom.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream


def catalog_orders_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of orders for catalog products."""
    schema = "line_id bigint, user_no string, product_code string, order_date date"
    return AppendTable(spark, path, schema)


def latest_products_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each user's most recently ordered product."""
    latest = latest_order("last_date", "last_product")
    merge_exprs = {
        "last_product": latest["last_product"],
        "last_date": latest["last_date"],
    }
    return KeyedTable(
        spark, path, "user_no string, last_product string, last_date date", merge_exprs
    )


@frees_scratch
def stream_catalog_orders(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming order for a catalog product to ``catalog_orders``, exactly once."""
    writer = Output(spark, output)
    table = catalog_orders_table(spark, writer.path("catalog_orders"))
    catalog_codes = listed_codes(CATALOG_LINES.read(spark, data))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_date = parse_day("order_date").alias("order_date")
        orders = parse_orders(batch_df, layout).select("line_id", *PAIR_KEY, order_date)
        table.store(filter_catalog_orders(orders, catalog_codes), batch_id)

    run_stream(
        ORDER_LINES.stream(spark, data, pace.files_per_batch),
        process_batch,
        writer,
        pace,
    )
    return table.read()


@frees_scratch
def stream_last_order_per_pair(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest order date per user and product into ``last_orders``."""
    writer = Output(spark, output)
    table = last_orders_table(spark, writer.path("last_orders"))
    orders = identified(ORDER_RECORDS.stream(spark, data, pace.files_per_batch))
    run_stream(with_last_date(orders), table.store, writer, pace, [table])
    return table.read()


@frees_scratch
def stream_last_product(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each user's most recently ordered catalog product into ``last_products``.

    Recency is based on the order date, not the arrival time.
    """
    writer = Output(spark, output)
    table = latest_products_table(spark, writer.path("last_products"))
    catalog_codes = listed_codes(CATALOG_LINES.read(spark, data))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog_orders = filter_catalog_orders(batch_df, catalog_codes)
        table.store(
            catalog_orders.withColumnRenamed("product_code", "last_product"), batch_id
        )

    orders = identified(ORDER_RECORDS.stream(spark, data, pace.files_per_batch))
    run_stream(with_last_date(orders), process_batch, writer, pace, [table])
    return table.read()
