"""Aggregate orders into user histories, with one row (a *pair*) per user and product.

Functions that operate on a whole history accept the product ``catalog`` it was drawn from. The
catalog's row count bounds the pairs per user, which allows a cheaper plan when it is small.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_day
from orderloom.functions.text import is_present
from orderloom.plans.joins import join_lookup
from orderloom.plans.totals import with_group_totals

PAIR_KEY = ("user_no", "product_code")
ORDER_COLUMNS = (*PAIR_KEY, "order_date")
PAIR_COLUMNS = (*PAIR_KEY, "last_date")

# Minimum number of distinct products for a history to be usable for training.
MIN_ACTIVE_PRODUCTS = 5


def identified(orders: DataFrame) -> DataFrame:
    """Keep orders that have both a user and a product."""
    return orders.filter(is_present("user_no") & is_present("product_code"))


def filter_catalog_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep orders whose product is in ``catalog``."""
    return join_lookup(
        orders, catalog.select("product_code"), "product_code", "left_semi"
    )


def flag_catalog_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_listed``, true if the product is in ``catalog``, whose codes must be unique."""
    flags = catalog.select("product_code", F.lit(True).alias("is_listed"))
    return join_lookup(orders, flags, "product_code", "left").fillna(
        {"is_listed": False}
    )


def distinct_pairs(orders: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in ``orders``."""
    return identified(orders).select(*PAIR_KEY).distinct()


def count_users_per_product(pairs: DataFrame) -> DataFrame:
    """Count users per product as ``n_users``. The pairs must be distinct."""
    return pairs.groupBy("product_code").agg(F.count("*").alias("n_users"))


def count_products_per_user(pairs: DataFrame) -> DataFrame:
    """Count products per user as ``n_products``. The pairs must be distinct."""
    return pairs.groupBy("user_no").agg(F.count("*").alias("n_products"))


def with_last_date(orders: DataFrame) -> DataFrame:
    """Map orders to the pair schema, parsing the order date as ``last_date`` (null if invalid)."""
    return orders.select(*PAIR_KEY, parse_day("order_date").alias("last_date"))


def aggregate_order_pairs(orders: DataFrame) -> DataFrame:
    """Return one row per pair with ``last_date`` (latest valid date or null) and ``n_orders``."""
    return (
        with_last_date(identified(orders))
        .groupBy(*PAIR_KEY)
        .agg(F.max("last_date").alias("last_date"), F.count("*").alias("n_orders"))
    )


def get_catalog_pairs(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the pairs whose product is in ``catalog``, each with its ``last_date``."""
    return aggregate_order_pairs(
        filter_catalog_orders(identified(orders), catalog)
    ).select(*PAIR_COLUMNS)


def latest_order(
    date_col: str = "last_date", product_col: str = "product_code"
) -> Column:
    """Return an aggregate expression for the latest (date, product) struct.

    Null dates sort first and ties are broken by the highest product code, so the result does not
    depend on row order.
    """
    return F.max(F.struct(date_col, product_col))


def last_products(
    pairs: DataFrame, min_products: int = MIN_ACTIVE_PRODUCTS
) -> DataFrame:
    """Return each user's ``n_products``, ``is_active``, ``last_product`` and ``last_date``."""
    per_user = pairs.groupBy("user_no").agg(
        F.count("*").alias("n_products"), latest_order().alias("latest")
    )
    return per_user.select(
        "user_no",
        "n_products",
        (F.col("n_products") >= min_products).alias("is_active"),
        F.col("latest.product_code").alias("last_product"),
        F.col("latest.last_date").alias("last_date"),
    )


def get_latest_catalog_products(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each user's ``last_product`` in ``catalog`` and its ``last_date``, in one shuffle."""
    catalog_orders = with_last_date(filter_catalog_orders(identified(orders), catalog))
    return last_products(catalog_orders).select("user_no", "last_product", "last_date")


def filter_active_histories(
    pairs: DataFrame,
    min_products: int = MIN_ACTIVE_PRODUCTS,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Keep pairs of users with at least ``min_products`` products, and add ``n_products``."""
    with_counts = with_group_totals(
        pairs, "user_no", {"n_products": F.count("*")}, catalog
    )
    return with_counts.filter(F.col("n_products") >= min_products)


def split_leave_last_out(
    pairs: DataFrame,
    min_products: int = MIN_ACTIVE_PRODUCTS,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Label active users' pairs with a ``side``: test for each user's latest, otherwise train.

    The result is range-partitioned by user in ascending order.
    """
    aggregates = {"n_products": F.count("*"), "latest": latest_order()}
    histories = with_group_totals(
        pairs, "user_no", aggregates, catalog, in_key_ranges=True
    )
    return _with_split_side(histories.filter(F.col("n_products") >= min_products))


def split_by_date(
    pairs: DataFrame, cut_date: date, catalog: DataFrame | None = None
) -> DataFrame:
    """Label dated pairs with a ``side``, keeping users with pairs on both sides of ``cut_date``.

    Train is every pair before the cutoff; test is the user's single latest pair on or after it. The
    result is range-partitioned by user in ascending order.
    """
    aggregates = {"first_date": F.min("last_date"), "latest": latest_order()}
    histories = with_group_totals(
        pairs, "user_no", aggregates, catalog, in_key_ranges=True
    )
    spans_cutoff = (F.col("first_date") < cut_date) & (
        F.col("latest.last_date") >= cut_date
    )
    labeled = _with_split_side(histories.filter(spans_cutoff))
    return labeled.filter((F.col("side") == "test") | (F.col("last_date") < cut_date))


def _with_split_side(histories: DataFrame) -> DataFrame:
    is_latest = F.col("product_code") == F.col("latest.product_code")
    side = F.when(is_latest, "test").otherwise("train")
    return histories.select(*PAIR_COLUMNS, side.alias("side"))
