"""Jobs that process the raw order export and the raw catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.dates import parse_day
from orderloom.operators.history import ORDER_COLUMNS
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import coalesce_if_tiny
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import CATALOG_LINES, ORDER_LINES, Locations
from orderloom.sources.orders import (
    STANDARD_ORDER_LAYOUT,
    OrderLayout,
    orders_without_product,
    parse_orders,
    product_field,
)


@frees_scratch
def order_lines_parse(
    spark: SparkSession, data: Locations, *, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Parse every raw order line into typed user, product and date columns.

    Truncated or malformed lines produce nulls instead of errors, so there is one row per line.
    """
    orders = parse_orders(ORDER_LINES.read(spark, data), layout)
    order_date = parse_day("order_date").alias("order_date")
    return orders.select("line_id", "n_fields", "user_no", "product_code", order_date)


@frees_scratch
def product_order_counts(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Count order lines per product code, to profile sales before any filtering.

    The empty string counts as a code. Writes ``product_counts`` as space-separated code and count.
    In the same pass, lines too short to contain a code are written to the ``set_aside`` table with
    their occurrence counts.
    """
    writer = Output(spark, output)
    is_too_short = F.col("product_code").isNull()
    line_counts = materialize(
        ORDER_LINES.read(spark, data)
        .select("line", product_field(layout))
        .groupBy("product_code", F.when(is_too_short, F.col("line")).alias("line"))
        .agg(F.count("*").alias("n_lines"))
    )
    product_counts = line_counts.filter(~is_too_short).select(
        "product_code", F.col("n_lines").alias("n_orders")
    )
    rejected = line_counts.filter(is_too_short).select("line", "n_lines")

    output_lines = product_counts.select(F.concat_ws(" ", "product_code", "n_orders"))
    metrics = coalesce_if_tiny(line_counts).agg(
        F.count_if(~is_too_short).alias("n_codes"),
        F.zeroifnull(F.sum(F.when(is_too_short, F.col("n_lines")))).alias(
            "n_short_lines"
        ),
        F.count_if(is_too_short).alias("n_distinct_short_lines"),
    )
    results = run_concurrently(
        spark,
        counts=lambda: writer.write_lines("product_counts", output_lines),
        set_aside=lambda: writer.store("set_aside", rejected),
        figures=metrics.first,
    )
    writer.report(**results["figures"].asDict())
    return product_counts


@frees_scratch
def catalog_product_codes(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Extract the raw catalogue's distinct product codes, which other jobs filter by.

    Writes ``catalog_codes``, one code per line, which is itself a valid catalogue input.
    """
    writer = Output(spark, output)
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    writer.report(n_codes=writer.write_lines("catalog_codes", codes))
    return codes


@frees_scratch
def missing_product_orders(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Find the raw orders whose product field is present but empty, for billing to correct.

    Writes ``missing_product`` as user,product,date and reports the row count.
    """
    writer = Output(spark, output)
    orders = materialize(orders_without_product(ORDER_LINES.read(spark, data), layout))
    writer.report(
        n_orders=writer.write_csv("missing_product", orders.select(*ORDER_COLUMNS))
    )
    return orders.drop("product_code")


@frees_scratch
def present_product_orders(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Extract user, product and unvalidated date from every raw order that has a product code.

    Writes ``orders`` as user,product,date, which other jobs accept as ``order_records``.
    """
    writer = Output(spark, output)
    parsed = parse_orders(ORDER_LINES.read(spark, data), layout)
    orders = parsed.filter(F.col("product_code").isNotNull()).select(
        "line_id", *ORDER_COLUMNS
    )
    writer.report(n_orders=writer.write_csv("orders", orders.select(*ORDER_COLUMNS)))
    return orders
