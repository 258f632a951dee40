"""Parsers for the billing systems' raw order export, with one comma-separated order per line."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.functions.dates import parse_day
from orderloom.functions.text import (
    empty_to_null,
    extract_field,
    split_fields,
    remove_quotes,
)
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.sources import LOADED

# A CSV field is either unquoted or fully quoted with inner quotes doubled. Possessive quantifiers
# keep matching linear and avoid a stack overflow on very long remark fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Matches a field of a well-formed record and its trailing comma; captures the text inside any quotes.
_CSV_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,"]*+)"?,'


@dataclass(frozen=True)
class OrderLayout:
    """Zero-based positions of the order fields used by the jobs."""

    user_field: int = 3
    product_field: int = 5
    date_field: int = 8

    def __post_init__(self):
        if min(self.user_field, self.product_field, self.date_field) < 0:
            raise ConfigurationError(f"field positions count from 0: {self}")

    @property
    def width(self) -> int:
        """The minimum number of fields in a complete line."""
        return max(self.user_field, self.product_field, self.date_field) + 1


STANDARD_ORDER_LAYOUT = OrderLayout()


def parse_orders(
    lines: DataFrame, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Add ``n_fields``, ``user_no``, ``product_code`` and the ``order_date`` string to each line.

    Parsing is lenient: quotes are removed and every comma is a delimiter. Empty and missing
    fields are null, and no line is rejected.
    """

    def get_field(position: int) -> Column:
        return empty_to_null(remove_quotes(F.get("fields", position)))

    return with_column_no_pushdown(lines, "fields", split_fields("line")).select(
        *lines.columns,
        F.size("fields").alias("n_fields"),
        get_field(layout.user_field).alias("user_no"),
        get_field(layout.product_field).alias("product_code"),
        get_field(layout.date_field).alias("order_date"),
    )


def product_field(layout: OrderLayout = STANDARD_ORDER_LAYOUT) -> Column:
    """Extract the possibly empty ``product_code`` from ``line``; null if the line is too short."""
    return remove_quotes(extract_field("line", layout.product_field)).alias(
        "product_code"
    )


def count_by_product_field(
    lines: DataFrame, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Count batch or streaming lines per product as ``n_orders``, skipping those without the field."""
    counts = lines.groupBy(product_field(layout)).agg(F.count("*").alias("n_orders"))
    return counts.dropna()


def orders_without_product(
    lines: DataFrame, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Return the parsed orders whose product field is present but empty."""
    is_product_empty = (F.col("n_fields") > layout.product_field) & F.col(
        "product_code"
    ).isNull()
    orders = parse_orders(lines, layout).filter(is_product_empty)
    return orders.select("line_id", "user_no", "product_code", "order_date")


def validate_orders(
    lines: DataFrame, layout: OrderLayout = STANDARD_ORDER_LAYOUT
) -> DataFrame:
    """Add a ``status`` to each line and, if it is ``loaded``, its typed user, product and date.

    Parsing is strict: the line must be a single well-formed CSV record, and quoted commas are
    not delimiters. Any other status identifies the first failed check: ``malformed``,
    ``no_user``, ``no_product`` or ``bad_date``.
    """
    is_well_formed = F.col("line").rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{layout.width - 1},}}+\z"
    )
    field_values = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_CSV_CONTENT_PATTERN)
    )

    def get_field(position: int) -> Column:
        return F.replace(F.get("fields", position), F.lit('""'), F.lit('"'))

    user = get_field(layout.user_field)
    product = get_field(layout.product_field)
    status = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(user == "", "no_user")
        .when(product == "", "no_product")
        .when(F.col("day").isNull(), "bad_date")
        .otherwise(LOADED)
    )
    fields_df = with_column_no_pushdown(
        lines, "fields", F.when(is_well_formed, field_values)
    )
    parsed_df = fields_df.withColumn(
        "day", parse_day(F.get("fields", layout.date_field))
    )
    is_loaded = F.col("status") == LOADED
    return parsed_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        F.when(is_loaded, user).alias("user_no"),
        F.when(is_loaded, product).alias("product_code"),
        F.when(is_loaded, F.col("day")).alias("order_date"),
    )
