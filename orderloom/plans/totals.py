"""Group aggregates and cumulative sums attached to their source rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import materialize
from orderloom.plans.sizing import fits_one_task


def with_group_totals(
    df: DataFrame,
    key: str,
    aggs: Mapping[str, Column],
    size_bound_df: DataFrame | None = None,
    in_key_ranges: bool = False,
) -> DataFrame:
    """Add the named aggregates per ``key`` to each row of ``df``, whose rows must be distinct.

    ``size_bound_df`` has at least as many rows as the largest group. If its size rules out hot
    keys, a window computes the aggregates in one shuffle. Otherwise they are computed with
    map-side partial aggregation and joined back.

    With ``in_key_ranges`` the result is range-partitioned by the key, so sorting within
    partitions gives a global order. The window reuses that shuffle.
    """
    if size_bound_df is not None and fits_one_task(size_bound_df):
        partitioned_df = df.repartitionByRange(key) if in_key_ranges else df
        window = Window.partitionBy(key)
        return partitioned_df.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )

    materialized_df = materialize(df)
    totals_df = materialized_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    joined_df = join_lookup(materialized_df, totals_df, key)
    tie_breakers = [name for name in df.columns if name != key]
    return (
        joined_df.repartitionByRange(key, *tie_breakers) if in_key_ranges else joined_df
    )


def reverse_cumulative_sums(
    df: DataFrame, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of ``value_cols`` in descending order of ``order_col``.

    The values of ``order_col`` must be distinct and positive. They are split by bit length into
    at most 63 bands. A window sums within each band, and the totals of higher bands are added.
    """
    banded_df = df.withColumn("_band", F.length(F.bin(order_col)))
    band_totals = banded_df.groupBy("_band").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    band_offsets = (
        band_totals.withColumn(
            "_band", F.explode(F.sequence(F.lit(0), F.col("_band") - 1))
        )
        .groupBy("_band")
        .agg(*(F.sum(name).alias(f"_above_{name}") for name in value_cols))
    )
    desc_window = Window.partitionBy("_band").orderBy(F.desc(order_col))
    cumulative_sums = [
        (F.sum(name).over(desc_window) + F.zeroifnull(f"_above_{name}")).alias(name)
        for name in value_cols
    ]
    return join_lookup(banded_df, band_offsets, "_band", "left").select(
        order_col, *cumulative_sums
    )
