"""Parser for the product catalog. Each line starts with an optionally quoted product code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import first_field, remove_quotes
from orderloom.plans.sizing import coalesce_if_tiny, materialize_if_large


def listed_codes(lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``product_code`` values in the catalog."""
    codes = lines.select(remove_quotes(first_field("line")).alias("product_code"))
    return materialize_if_large(
        coalesce_if_tiny(codes).filter(F.col("product_code") != "").distinct()
    )
