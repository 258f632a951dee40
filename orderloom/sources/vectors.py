"""Parsers for the product vector file. Each line holds a product code and its vector elements.

Duplicate codes are resolved by keeping the last line, even if that line is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import (
    after_first_field,
    empty_to_null,
    first_field,
    tail_fields,
    strip_trailing_separators,
)
from orderloom.functions.vectors import VECTOR_SIZE
from orderloom.plans.joins import join_lookup
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.plans.sizing import coalesce_if_tiny, materialize_if_large
from orderloom.sources import LOADED

SUPERSEDED = "superseded"

# Stricter than Spark's cast, which also accepts NaN, Infinity, hexadecimals and type suffixes.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def distinct_vector_codes(lines: DataFrame) -> DataFrame:
    """Return the distinct product codes in the file, including those with invalid vectors."""
    return materialize_if_large(
        _split_vector_lines(lines).select("product_code").dropna().distinct()
    )


def get_raw_vectors(lines: DataFrame) -> DataFrame:
    """Return the latest ``elements`` per ``product_code`` as raw text, each preceded by a comma."""
    return (
        _split_vector_lines(coalesce_if_tiny(lines))
        .filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.max_by("elements", "line_id").alias("elements"))
    )


def usable_vectors(lines: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return ``product_code`` and ``vector`` for codes whose last line has ``size`` finite numbers."""
    parsed_df = with_column_no_pushdown(
        get_raw_vectors(lines), "vector", _parse_doubles("elements")
    )
    is_valid = (F.size("vector") == size) & _all_non_null("vector")
    return materialize_if_large(
        parsed_df.filter(is_valid).select("product_code", "vector")
    )


def validate_vectors(lines: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Add ``product_code``, a ``status`` and, if that is ``loaded``, the ``vector`` to each line.

    Any other status identifies the first failed check: ``no_code``, ``superseded`` (by a later
    line), ``wrong_size`` or ``bad_number``.
    """
    fields_df = _split_vector_lines(lines)
    last_line_ids = fields_df.groupBy("product_code").agg(
        F.max("line_id").alias("last_line_id")
    )
    status = (
        F.when(F.col("product_code").isNull(), "no_code")
        .when(F.col("line_id") < F.col("last_line_id"), SUPERSEDED)
        .when(F.size("numbers") != size, "wrong_size")
        .when(~_all_non_null("numbers"), "bad_number")
        .otherwise(LOADED)
    )
    joined_df = join_lookup(fields_df, last_line_ids, "product_code", "left")
    parsed_df = with_column_no_pushdown(
        joined_df, "numbers", _parse_doubles("elements")
    )
    validated_df = parsed_df.withColumn("status", status)
    vector = F.when(F.col("status") == LOADED, F.col("numbers"))
    return validated_df.select(
        *lines.columns, "product_code", "status", vector.alias("vector")
    )


def _split_vector_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "product_code": empty_to_null(first_field("line")),
            "elements": after_first_field(strip_trailing_separators("line")),
        }
    )


def _parse_doubles(elements_col: str) -> Column:
    """Parse the elements as doubles, using null for any that is not a finite decimal number."""

    def parse_double(text: Column) -> Column:
        number = text.try_cast("double")
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )

    return F.transform(tail_fields(elements_col), parse_double)


def _all_non_null(array_col: str) -> Column:
    return F.forall(array_col, lambda x: x.isNotNull())
