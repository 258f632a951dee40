"""Deduplicate incoming lines against previously ingested deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.joins import join_lookup
from orderloom.plans.sizing import materialize_if_large
from orderloom.sinks.batches import AppendTable

_LINE_DEDUP_KEY = ["file_name", "line_key"]


def with_line_key(lines: DataFrame) -> DataFrame:
    """Add ``line_key``, a hash of a line's text and its offset within its file.

    Unlike ``line_id``, it does not depend on the other files in the delivery.
    """
    first_line_ids = materialize_if_large(
        lines.groupBy("file_name").agg(F.min("line_id").alias("first_line_id"))
    )
    line_key = F.xxhash64(F.col("line_id") - F.col("first_line_id"), "line").alias(
        "line_key"
    )
    return join_lookup(lines, first_line_ids, "file_name").select(
        *lines.columns, line_key
    )


def filter_new_lines(lines: DataFrame, table: AppendTable) -> DataFrame:
    """Return the lines whose (``file_name``, ``line_key``) is not already in the table."""
    if not table.next_batch():
        return lines
    file_names = materialize_if_large(lines.select("file_name").distinct())
    existing_keys = join_lookup(
        table.read().select(*_LINE_DEDUP_KEY), file_names, "file_name", "left_semi"
    )
    return lines.join(existing_keys, _LINE_DEDUP_KEY, "left_anti")
