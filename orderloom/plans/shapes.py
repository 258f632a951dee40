"""Reshaping helpers that combine several operations into a single pass or shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.plans.sizing import coalesce_if_tiny

_N_MERGE_GROUPS = 1024
_MAX_COPIES_PER_ARRAY = 100_000


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting Spark inline it into downstream filters.

    Predicate pushdown copies a regular column's expression into every predicate that references
    it, so a line would be split several times. A single-element generator runs once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with each one's key in ``dfs``."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def filter_by_label(union_df: DataFrame, label_col: str, label: str) -> DataFrame:
    """Extract one input from the result of ``union_with_label``, dropping the label column."""
    return union_df.filter(F.col(label_col) == label).drop(label_col)


def count_rows(**tables: DataFrame) -> dict[str, int]:
    """Count the rows of each table in a single Spark job."""
    if not tables:
        return {}
    counts = (F.count_if(F.col("table") == name) for name in tables)
    labels = union_with_label(
        "table", {name: df.select() for name, df in tables.items()}
    )
    return dict(zip(tables, coalesce_if_tiny(labels).agg(*counts).first()))


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames."""
    count_diff = F.sum(F.when(F.col("_copy") == "expected", 1).otherwise(-1))
    union_df = union_with_label("_copy", {"expected": expected, "actual": actual})
    return (
        union_df.groupBy(*expected.columns)
        .agg(count_diff.alias("balance"))
        .filter("balance != 0")
    )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt for hot keys that, unlike a random salt, is stable across task retries.

    Hashes the string and bigint columns, plus the partition ID to spread out duplicate rows.
    """
    columns = (name for name, dtype in df.dtypes if dtype in ("string", "bigint"))
    return F.xxhash64(F.spark_partition_id(), *columns)


def hash_salt(value_col: str, n_salts_col: str) -> Column:
    """Return a zero-based salt: the hash of ``value_col`` modulo ``n_salts_col``."""
    return F.pmod(F.xxhash64(value_col), F.col(n_salts_col))


def explode_salts(n_salts_col: str) -> Column:
    """Return a generator expression that replicates each row once per salt value."""
    return F.explode(F.sequence(F.lit(0), F.col(n_salts_col) - 1))


def replicate_rows(df: DataFrame, n_copies_col: str) -> DataFrame:
    """Repeat rows by the positive count in ``n_copies_col``, exploding twice to cap array size."""
    chunk_starts = F.sequence(
        F.lit(1), F.col(n_copies_col), F.lit(_MAX_COPIES_PER_ARRAY)
    )
    chunk_end = F.least(F.col(n_copies_col), F.col("_copy") + _MAX_COPIES_PER_ARRAY - 1)
    chunks = df.withColumn("_copy", F.explode(chunk_starts))
    return chunks.withColumn("_copy", F.explode(F.sequence("_copy", chunk_end))).drop(
        "_copy", n_copies_col
    )


def group_for_tree_merge(df: DataFrame) -> GroupedData:
    """Group whole partitions together for a two-level tree aggregation of a global sketch.

    A plain global aggregate would send every task's sketch, possibly a million, to a single task.
    """
    return df.withColumn("_bundle", F.spark_partition_id() % _N_MERGE_GROUPS).groupBy(
        "_bundle"
    )


def summarize(
    df: DataFrame,
    label_col: str,
    aggs_by_label: Mapping[str | int, Mapping[str, Column]],
) -> DataFrame:
    """Compute a summary in one pass, with exactly one row per label even for empty input.

    ``aggs_by_label`` maps each value of ``label_col`` to its aggregates, keyed by column name.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        for label, aggs in aggs_by_label.items()
    ]
    return (
        coalesce_if_tiny(df)
        .agg(F.array(*structs).alias("lines"))
        .select(F.inline("lines"))
    )
