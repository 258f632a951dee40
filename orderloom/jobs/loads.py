"""Jobs that validate raw files, load them into typed tables and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.filesystem import Location
from orderloom.functions.vectors import VECTOR_SIZE
from orderloom.operators.deliveries import filter_new_lines, with_line_key
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import ensure_parallelism
from orderloom.sinks.batches import AppendTable
from orderloom.sources import LOADED
from orderloom.sources.datasets import ORDER_LINES, VECTOR_LINES, Locations
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, validate_orders
from orderloom.sources.vectors import SUPERSEDED, validate_vectors


def orders_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of orders that passed validation."""
    order_fields = "user_no string, product_code string, order_date date"
    return AppendTable(
        spark,
        folder,
        f"line_id bigint, file_name string, {order_fields}, line_key bigint",
    )


def order_quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of order lines that failed validation, with the reason in ``status``."""
    schema = (
        "line_id bigint, file_name string, line string, status string, line_key bigint"
    )
    return AppendTable(spark, folder, schema)


@frees_scratch
def order_table_load(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Load export files into a typed table using full CSV parsing, and quarantine invalid lines.

    Appends to the ``orders`` and ``quarantine`` tables, skipping lines already stored with the same
    file name, position and text. The load is therefore idempotent: reloading a file adds nothing,
    an extended or replaced file adds only its new lines, and an interrupted load is safe to retry.
    Returns the status of every input line.
    """
    writer = Output(spark, output)
    is_loaded = F.col("status") == LOADED
    validated = validate_orders(
        with_line_key(ensure_parallelism(ORDER_LINES.read(spark, data))), layout
    )
    validated = materialize(
        validated.withColumn("line", F.when(~is_loaded, F.col("line")))
    )

    orders = orders_table(spark, writer.path("orders"))
    quarantine = order_quarantine_table(spark, writer.path("quarantine"))
    metrics = run_concurrently(
        spark,
        n_loaded=lambda: orders.add(
            filter_new_lines(validated.filter(is_loaded), orders)
        ),
        n_quarantined=lambda: quarantine.add(
            filter_new_lines(validated.filter(~is_loaded), quarantine)
        ),
    )
    writer.report(**metrics)
    return validated.drop("file_name", "line", "line_key")


@frees_scratch
def vector_table_load(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    vector_size: int = VECTOR_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Validate the vector file and load it into a lookup table of one numeric vector per product.

    Writes the ``vectors`` and ``quarantine`` tables and returns the status of every line. With
    ``strict``, a duplicate product code fails the job before anything is written.
    """
    writer = Output(spark, output)
    validated = materialize(
        validate_vectors(VECTOR_LINES.read(spark, data), vector_size)
    )
    if strict and (
        duplicate := validated.filter(F.col("status") == SUPERSEDED).first()
    ):
        raise DataCheckError(
            f"product {duplicate.product_code!r} has more than one vector line"
        )

    is_loaded = F.col("status") == LOADED
    vectors = validated.filter(is_loaded).select("product_code", "vector")
    quarantine = validated.filter(~is_loaded).select("line_id", "line", "status")
    metrics = run_concurrently(
        spark,
        n_loaded=lambda: writer.store("vectors", vectors),
        n_quarantined=lambda: writer.store("quarantine", quarantine),
    )
    writer.report(**metrics)
    return validated.drop("line")
