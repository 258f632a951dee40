"""Jobs that derive train/test splits from order data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    PAIR_KEY,
    split_leave_last_out,
    get_catalog_pairs,
    split_by_date,
)
from orderloom.operators.users import split_by_side, verify_aligned
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize, materialize_ordered
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CATALOG_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
)
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, parse_orders

DEFAULT_CUT_DATE = date(2018, 11, 1)


@frees_scratch
def orders_to_aligned_split(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    cut_date: date = DEFAULT_CUT_DATE,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Build a time-based train/test split from the raw export, with the same users in both sets.

    Catalogue orders are deduplicated to the latest date per user and product. Pairs before
    ``cut_date`` form the train set; each user's latest pair on or after it goes to the test set.
    Users missing from either set are dropped. Writes ``split/side=train`` and ``split/side=test``
    as CSV, each sorted by user.
    """
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    pairs = materialize(
        get_catalog_pairs(parse_orders(ORDER_LINES.read(spark, data), layout), codes)
    )
    return _publish_split(split_by_date(pairs, cut_date, codes), Output(spark, output))


@frees_scratch
def last_product_holdout(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_products: int = MIN_ACTIVE_PRODUCTS,
) -> DataFrame:
    """Split each active user's history for leave-one-out evaluation.

    The latest catalogue product is held out for testing and all earlier ones form the train set.
    Writes ``split/side=train`` and ``split/side=test`` as CSV, each sorted by user.
    """
    if min_products < 2:
        raise ConfigurationError(
            "a user needs at least two products to have one held out"
        )
    codes = listed_codes(CATALOG_LINES.read(spark, data))
    pairs = materialize(get_catalog_pairs(ORDER_RECORDS.read(spark, data), codes))
    return _publish_split(
        split_leave_last_out(pairs, min_products, codes), Output(spark, output)
    )


def _publish_split(split_df: DataFrame, writer: Output) -> DataFrame:
    """Write train and test in one pass and verify that both outputs contain the same users.

    ``split_df`` must be range-partitioned by user. Returns the same rows from a typed table.
    """
    materialized = materialize_ordered(split_df)

    def write_and_verify() -> None:
        sorted_df = materialized.sortWithinPartitions("side", *PAIR_KEY)
        written = writer.write_csv("split", sorted_df, partition_by="side")
        writer.report(**verify_aligned(**split_by_side(written)))

    return run_concurrently(
        writer.spark, text=write_and_verify, typed=lambda: materialize(materialized)
    )["typed"]
