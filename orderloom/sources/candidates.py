"""Parsers for candidate lists. Each line holds a user and an ordered list of products to rank.

Lines are cheap to shuffle but expensive to split, so the user can be extracted separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import first_field, tail_fields
from orderloom.plans.shapes import with_column_no_pushdown


def with_user_no(lines: DataFrame) -> DataFrame:
    """Add ``user_no``, which may be empty."""
    return lines.withColumn("user_no", first_field("line"))


def with_codes(lines: DataFrame) -> DataFrame:
    """Add ``codes``, the non-empty fields after the user."""
    return with_column_no_pushdown(
        lines, "codes", F.array_remove(tail_fields("line"), "")
    )


def parse_candidate_lists(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``user_no`` and ``codes``, dropping lines without a user."""
    return with_codes(with_user_no(lines).filter(F.col("user_no") != "")).drop("line")


def candidate_users(lines: DataFrame) -> DataFrame:
    """Return the distinct users that have a candidate list."""
    return (
        with_user_no(lines).filter(F.col("user_no") != "").select("user_no").distinct()
    )


def merge_lists_by_user(candidate_lists: DataFrame) -> DataFrame:
    """Merge each user's lists into one row per ``user_no``, with deduplicated ``codes``."""
    codes = F.array_distinct(F.flatten(F.collect_list("codes")))
    return candidate_lists.groupBy("user_no").agg(codes.alias("codes"))


def candidate_pairs(candidate_lists: DataFrame) -> DataFrame:
    """Explode candidate lists into distinct (``user_no``, ``product_code``) pairs."""
    return candidate_lists.select(
        "user_no", F.explode("codes").alias("product_code")
    ).distinct()
