"""Explode candidate lists into products, or expand them into product vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.list_lookup import look_up_array_elements
from orderloom.plans.scratch import materialize_ordered
from orderloom.plans.sizing import estimate_task_count
from orderloom.sources.candidates import parse_candidate_lists, with_codes, with_user_no

MISSING_VECTOR = "missing_vector"
USER_SORT_COLUMNS = ("user_no", "line_id")

# Approximate size increase when each code in a line is expanded to a row or a vector.
_GROWTH_FACTOR = 20


def sort_lines_by_user(lines: DataFrame) -> DataFrame:
    """Sort candidate lines by ``USER_SORT_COLUMNS`` and materialize in partitions sized for expansion."""
    partitioned = with_user_no(lines).repartitionByRange(
        estimate_task_count(lines, _GROWTH_FACTOR), *USER_SORT_COLUMNS
    )
    return materialize_ordered(partitioned.sortWithinPartitions(*USER_SORT_COLUMNS))


def explode_list_members(lines: DataFrame) -> DataFrame:
    """Explode each list into one row per distinct code, partitioned so regrouping needs no shuffle.

    Replaces ``line`` with ``user_no``, the list length ``n_products`` and one ``product_code``. An
    empty list produces one row with a null code.
    """
    lists = parse_candidate_lists(
        lines.repartition(estimate_task_count(lines, _GROWTH_FACTOR), "line_id")
    )
    return lists.select(
        *(name for name in lists.columns if name != "codes"),
        F.size("codes").alias("n_products"),
        F.explode_outer(F.array_distinct("codes")).alias("product_code"),
    )


def expand_to_vector_values(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Concatenate each list's vectors into ``vector_values``, skipping codes without a vector.

    ``n_found`` and ``n_skipped`` count the list's codes with and without a vector.
    """
    looked_up = look_up_array_elements(
        lists, "codes", vectors.select("product_code", "vector")
    )
    return looked_up.withColumn("found", F.array_compact("found")).select(
        "line_id",
        "user_no",
        F.size("found").alias("n_found"),
        (F.size("codes") - F.size("found")).alias("n_skipped"),
        F.flatten("found").alias("vector_values"),
    )


def look_up_line_codes(
    lines: DataFrame, lookup: DataFrame, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``user_no``, ``codes`` and each code's lookup result (``found``) to candidate lines.

    ``lookup`` maps codes to values. If the input is ``sorted_by`` some columns, that order is kept.
    """
    return look_up_array_elements(
        with_codes(with_user_no(lines)), "codes", lookup, sorted_by
    )


def with_rejection_reason(looked_up: DataFrame) -> DataFrame:
    """Add each line's ``missing_codes`` and the ``reason`` it cannot be fully expanded.

    The reason is ``no_user``, ``missing_vector``, or null for a valid line.
    """
    all_found = F.forall("found", F.isnotnull)
    missing_codes = F.filter("codes", lambda _, i: F.get("found", i).isNull())
    return looked_up.withColumns(
        {
            "reason": F.when(F.col("user_no") == "", "no_user").when(
                ~all_found, MISSING_VECTOR
            ),
            "missing_codes": F.when(all_found, F.array()).otherwise(
                F.array_distinct(missing_codes)
            ),
        }
    )


def expand_or_reject(
    lines: DataFrame, vector_texts: DataFrame, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Expand valid candidate lines and flag the rest with a rejection reason.

    Split the result with ``select_expanded_lines`` and ``select_rejected_lines``.
    """
    lookup = vector_texts.select("product_code", "elements")
    validated = with_rejection_reason(look_up_line_codes(lines, lookup, sorted_by))
    is_valid = F.isnull("reason")
    return validated.select(
        "line_id",
        "user_no",
        F.size("codes").alias("n_products"),
        F.when(is_valid, F.concat_ws("", "user_no", "found")).alias("expanded"),
        "reason",
        "missing_codes",
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def select_expanded_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines. ``expanded`` holds the user and the vector elements of every code."""
    return validated.filter(F.isnull("reason")).select(
        "line_id", "user_no", "n_products", "expanded"
    )


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``reason`` and ``missing_codes``."""
    return validated.filter(F.isnotnull("reason")).select(
        "line_id", "reason", "missing_codes", "line"
    )


def find_unexpandable_lines(lines: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return the lines that would be rejected given ``known_codes``, without expanding the rest."""
    flags = known_codes.select("product_code", F.lit(True))
    return select_rejected_lines(
        with_rejection_reason(look_up_line_codes(lines, flags))
    )
