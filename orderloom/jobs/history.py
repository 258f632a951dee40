"""Jobs that aggregate orders into each user's product history."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.filesystem import Location
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    ORDER_COLUMNS,
    PAIR_COLUMNS,
    filter_active_histories,
    aggregate_order_pairs,
    identified,
    filter_catalog_orders,
    get_latest_catalog_products,
    last_products,
    get_catalog_pairs,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import count_rows
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CATALOG_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
)
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, parse_orders


@frees_scratch
def catalog_orders(spark: SparkSession, data: Locations) -> DataFrame:
    """Filter orders to catalogue products, since only those can be recommended."""
    orders = ORDER_RECORDS.read(spark, data).select(*ORDER_COLUMNS)
    return filter_catalog_orders(orders, listed_codes(CATALOG_LINES.read(spark, data)))


@frees_scratch
def last_order_per_pair(spark: SparkSession, data: Locations) -> DataFrame:
    """Deduplicate orders to one row per user and product, keeping the latest valid date."""
    return aggregate_order_pairs(ORDER_RECORDS.read(spark, data))


@frees_scratch
def active_user_history(
    spark: SparkSession, data: Locations, *, min_products: int = MIN_ACTIVE_PRODUCTS
) -> DataFrame:
    """Return the full catalogue history of users with ``min_products`` or more distinct products."""
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    pairs = get_catalog_pairs(ORDER_RECORDS.read(spark, data), codes)
    return filter_active_histories(pairs, min_products, codes)


@frees_scratch
def last_product_per_user(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the most recently ordered catalogue product for each user in the order history."""
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    return get_latest_catalog_products(ORDER_RECORDS.read(spark, data), codes)


@frees_scratch
def order_history_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
    min_products: int = MIN_ACTIVE_PRODUCTS,
) -> DataFrame:
    """Build catalogue orders, latest dates per pair and latest products from the raw export.

    Writes ``catalog_orders`` (user,product,date), ``pairs`` (user,product,last date) and
    ``last_products`` (user,product). The export is parsed only once, and each CSV output is written
    concurrently with the next step. Returns one row per user.
    """
    writer = Output(spark, output)
    lines = ORDER_LINES.read(spark, data)
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    parsed = identified(parse_orders(lines, layout)).select(*ORDER_COLUMNS)

    def write_and_materialize_next(
        name: str, current_df: DataFrame, next_df: DataFrame
    ) -> DataFrame:
        actions = {
            "text": lambda: writer.write_csv(name, current_df),
            "next": lambda: materialize(next_df),
        }
        return run_concurrently(spark, **actions)["next"]

    orders = materialize(filter_catalog_orders(parsed, codes))
    pairs = aggregate_order_pairs(orders).select(*PAIR_COLUMNS)
    pairs = write_and_materialize_next("catalog_orders", orders, pairs)
    users = write_and_materialize_next(
        "pairs", pairs, last_products(pairs, min_products)
    )
    results = run_concurrently(
        spark,
        text=lambda: writer.write_csv(
            "last_products", users.select("user_no", "last_product")
        ),
        counts=lambda: count_rows(
            n_lines=lines,
            n_kept_orders=orders,
            n_pairs=pairs,
            n_users=users,
            n_active_users=users.filter("is_active"),
        ),
    )
    writer.report(**results["counts"])
    return users
