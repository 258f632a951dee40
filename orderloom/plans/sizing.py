"""Size estimates and checks used to choose between query plans."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from orderloom.plans.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

VECTOR_BROADCAST_SETTING = "spark.orderloom.vectorBroadcastBytes"
DEFAULT_VECTOR_BROADCAST_BYTES = 64 * 1024 * 1024

MOST_ROWS_PER_TASK = 1_000_000
MOST_BYTES_PER_TASK = 64 * 1024 * 1024
MIN_BYTES_PER_TASK = 128 * 1024

# A single task processes this much data in less time than it takes to set up a shuffle.
_TINY_INPUT_BYTES = 1024 * 1024

# Maximum ratio of hash table size to Parquet file size for a table with distinct keys.
_MAX_COMPRESSION_RATIO = 32
_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

# A scan runs one task per file block. Below this many bytes per core, most cores stay idle.
_TARGET_BYTES_PER_CORE = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for stored data, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_small(df: DataFrame, threshold_factor: float = 1) -> bool:
    """Check the size estimate against the scaled broadcast threshold, without running a job."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df) * threshold_factor


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows fit ``spark.sql.autoBroadcastJoinThreshold`` once they are in memory.

    The estimate counts compressed bytes. Unless it is far below the limit, the rows are counted.
    """
    if is_estimated_small(df, 1 / _MAX_COMPRESSION_RATIO):
        return True
    row_bytes = _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    return is_estimated_small(df) and df.count() * row_bytes <= _broadcast_threshold(df)


def fits_vector_broadcast(vectors: DataFrame, n_copies: int = 1) -> bool:
    """Return whether each task can hold ``n_copies`` of a table of vectors or other wide values.

    A shuffle join transfers such a value once per matching row, so these tables use a separate,
    higher threshold. Returns False if broadcast joins are disabled for the session.
    """
    configured_limit = vectors.sparkSession.conf.get(VECTOR_BROADCAST_SETTING, None)
    limit = int(configured_limit or DEFAULT_VECTOR_BROADCAST_BYTES) / n_copies
    if _broadcast_threshold(vectors) < 0 or estimate_size_bytes(vectors) > limit:
        return False
    row_bytes = sum(
        _value_size_bytes(F.col(field.name), field.dataType) for field in vectors.schema
    )
    total_bytes = F.zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))
    return coalesce_if_tiny(vectors).agg(total_bytes).first()[0] <= limit


def _value_size_bytes(value: Column, dtype: DataType) -> Column:
    payload_bytes = F.lit(0).cast("bigint")
    if isinstance(dtype, StringType):
        payload_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _value_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = F.aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _value_size_bytes(x, dtype.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + _FIELD_BYTES


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def fits_one_task(keys: DataFrame) -> bool:
    """Return whether a group with one row per distinct key is within the hot key threshold.

    Skips the count if the estimated size in bytes is itself within the threshold.
    """
    threshold = get_hot_key_threshold(keys.sparkSession)
    return estimate_size_bytes(keys) <= threshold or keys.count() <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that looks too large to broadcast, so Spark sees its actual size.

    Spark assumes that an aggregate is as large as its input. Without this step, a few thousand
    aggregated rows from a huge table would never be broadcast.
    """
    return df if is_estimated_small(df, 1 / _MAX_COMPRESSION_RATIO) else materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, growth_factor: int = 1) -> int:
    """Estimate the task count for a step that expands its input by ``growth_factor``.

    Adaptive query execution sizes a stage by its input alone, which leaves too few tasks for
    steps that explode rows.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df) * growth_factor
    tasks_for_parallelism = min(
        size_bytes // MIN_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    tasks_for_memory = min(
        size_bytes // MOST_BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(tasks_for_parallelism, tasks_for_memory)


def estimate_memory_bound_task_count(
    materialized_df: DataFrame, growth_factor: int = 1
) -> int:
    """Like ``estimate_task_count``, but for a step that sorts or groups its rows in memory.

    Counts the rows, since compressed size understates memory use, and exceeds the configured
    shuffle partitions if necessary. More input therefore means more tasks, not larger ones.
    """
    return max(
        estimate_task_count(materialized_df, growth_factor),
        math.ceil(materialized_df.count() * growth_factor / MOST_ROWS_PER_TASK),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition the input before expensive work, unless its scan is already parallel enough."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) > n_cores * _TARGET_BYTES_PER_CORE:
        return df
    n_tasks = estimate_task_count(df)
    return df.repartition(n_tasks) if len(df.inputFiles()) < n_tasks else df


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so that it can be grouped without a shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= _TINY_INPUT_BYTES else df
