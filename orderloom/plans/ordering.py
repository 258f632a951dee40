"""Sorting, row numbering and ranking that avoid sending a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import materialize_ordered
from orderloom.plans.shapes import deterministic_salt
from orderloom.plans.sizing import get_hot_key_threshold, estimate_task_count

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit on the map side too (``WindowGroupLimit``), so a skewed group sends at
    most ``k`` rows per task into the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but let tied rows span partitions. The order of ties is undefined."""
    range_partitioned = df.withColumn(
        "_lot", deterministic_salt(df)
    ).repartitionByRange(estimate_task_count(df), *order_by, "_lot")
    return range_partitioned.drop("_lot").sortWithinPartitions(*order_by)


def with_position(pinned: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers in the current order, which ``materialize_ordered`` must have fixed.

    Each partition is offset by the total row count of the preceding ones; only one count per
    partition is collected to the driver.
    """
    partition_sizes = dict(pinned.groupBy(F.spark_partition_id()).count().collect())
    n_partitions = max(partition_sizes, default=0) + 1
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(n_partitions)), initial=1
        )
    )
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.spark_partition_id())
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return pinned.withColumn(name, offset + row_index)


def rank_globally(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, which should have no ties."""
    return with_position(materialize_ordered(df.orderBy(*order_by)), name)


def rank_in_group(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str], max_group_rows: int
) -> DataFrame:
    """Add a 1-based ``rank`` column that numbers the rows within each group.

    A window is used only if ``max_group_rows`` rows fit in one task. Otherwise ranks are computed
    from a global row number, relative to the first row of each group.
    """
    if max_group_rows <= get_hot_key_threshold(df.sparkSession):
        window = Window.partitionBy(group_by).orderBy(*order_by)
        return df.withColumn("rank", F.row_number().over(window))
    numbered = rank_globally(df, [group_by, *order_by], "_position")
    group_starts = numbered.groupBy(group_by).agg(F.min("_position").alias("_start"))
    rank = (F.col("_position") - F.col("_start") + 1).cast("int")
    return join_lookup(numbered, group_starts, group_by).select(
        *df.columns, rank.alias("rank")
    )
