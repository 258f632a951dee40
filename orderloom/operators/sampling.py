"""Negative sampling: list each test product with uniformly sampled products the user never ordered.

The pool is indexed from 1. A user who ordered m of its P products has E = P - m eligible ones, so
each list samples distinct indices up to E. A sampled index that is a positive (already ordered) is
remapped to an unordered index above E; the two sets are the same size. This avoids rejection
sampling, so the cost is linear in the lists and orders however much of the pool a user has ordered.

Each list stays in one row, unless the user's history is too long to attach as an array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.functions.text import SEPARATOR
from orderloom.operators.history import PAIR_KEY, distinct_pairs
from orderloom.operators.users import distinct_users, exclude_users, filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.list_lookup import look_up_array_elements
from orderloom.plans.ordering import rank_globally, rank_in_group
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.plans.sizing import materialize_if_large, estimate_task_count

DEFAULT_NUM_NEGATIVES = 99

_LIST_KEY = ("user_no", "test_product")
_LONG_HISTORY = 256


def sample_candidates(
    test_pairs: DataFrame, orders: DataFrame, pool: DataFrame, n_sampled: int, seed: int
) -> DataFrame:
    """Return ``user_no``, ``test_product`` and shuffled ``candidates`` for each distinct test pair.

    The candidates are the test product plus ``n_sampled`` negatives: distinct codes from ``pool``
    that the user does not have in ``orders``, or all of them if there are fewer. ``orders`` must
    include the test pairs. A list depends only on the seed, its pair and the user's eligible codes.
    """
    if n_sampled < 0:
        raise ConfigurationError("the number of sampled products cannot be negative")
    list_keys = materialize(test_pairs.select(*PAIR_KEY).toDF(*_LIST_KEY))
    pool_index = ScratchTable(
        rank_globally(pool.select("product_code"), ["product_code"], "number")
    )
    user_pairs = distinct_pairs(
        filter_by_users(orders, materialize_if_large(distinct_users(list_keys)))
    )
    positives = materialize(
        join_lookup(user_pairs, pool_index.rows, "product_code").drop("product_code")
    )
    n_pool = pool_index.n_rows
    n_tasks = estimate_task_count(list_keys, n_sampled + 1)
    eligible_counts = positives.groupBy("user_no").agg(
        (n_pool - F.count("*")).alias("n_eligible")
    )
    heavy_users = ScratchTable(
        eligible_counts.filter(F.col("n_eligible") < n_pool - _LONG_HISTORY)
    )

    draws = _sample_without_replacement(n_sampled, seed)
    light_user_dfs = (
        exclude_users(df, heavy_users.rows) if heavy_users.n_rows else df
        for df in (list_keys, positives)
    )
    samples = _sample_by_array(*light_user_dfs, draws, n_pool, n_tasks)
    if heavy_users.n_rows:
        samples = samples.union(
            _sample_by_join(
                list_keys, positives, heavy_users.rows, draws, n_pool, n_tasks
            )
        )
    samples = with_column_no_pushdown(samples, "numbers", F.col("numbers"))
    negatives = look_up_array_elements(
        samples, "numbers", pool_index.rows.select("number", "product_code")
    )

    codes = F.array_append("found", F.col("test_product"))
    hashed_codes = F.transform(
        codes, lambda code: F.struct(_lot(code, seed), code.alias("code"))
    )
    return negatives.select(
        *_LIST_KEY, F.sort_array(hashed_codes)["code"].alias("candidates")
    )


def format_candidate_lines(candidate_lists: DataFrame) -> DataFrame:
    """Format each list as a ``line`` for candidate expansion.

    Lists with a comma or line break in any value are dropped.
    """
    is_writable = ~F.concat_ws("", "user_no", "candidates").rlike(r"[,\r\n]")
    line = F.concat_ws(SEPARATOR, "user_no", "candidates").alias("line")
    return candidate_lists.filter(is_writable).select(line)


def _lot(value: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *_LIST_KEY, value)


def _sample_without_replacement(n_sampled: int, seed: int) -> Column:
    """Sample indices up to ``n_eligible`` uniformly with Floyd's algorithm, one step per index."""
    n_eligible = F.col("n_eligible")
    n_draws = F.least(n_eligible, F.lit(n_sampled))

    def draw_next(acc: Column, upper_bound: Column) -> Column:
        index = F.pmod(_lot(upper_bound, seed), upper_bound) + 1
        is_duplicate = F.array_contains(acc, index)
        return F.array_append(acc, F.when(is_duplicate, upper_bound).otherwise(index))

    upper_bounds = F.sequence(n_eligible - n_draws + 1, n_eligible)
    empty_array = F.array().cast("array<bigint>")
    return F.when(
        n_draws > 0, F.aggregate(upper_bounds, empty_array, draw_next)
    ).otherwise(empty_array)


def _sample_by_array(
    list_keys: DataFrame, positives: DataFrame, draws: Column, n_pool: int, n_tasks: int
) -> DataFrame:
    """Sample each list's negative indices (``numbers``) using an array of the user's positives."""
    histories = positives.groupBy("user_no").agg(
        F.sort_array(F.collect_list("number")).alias("owned")
    )
    repartitioned = join_lookup(list_keys, histories, "user_no", "left").repartition(
        n_tasks, *_LIST_KEY
    )
    with_counts = repartitioned.withColumn(
        "n_eligible", n_pool - F.zeroifnull(F.array_size("owned")).cast("bigint")
    )
    tail_indices = F.transform("owned", lambda _, i: F.col("n_eligible") + i + 1)

    def remap_if_positive(index: Column) -> Column:
        position = F.array_position("owned", index).cast("int")
        replacement = F.element_at(F.array_except(tail_indices, "owned"), position)
        return F.when(position > 0, replacement).otherwise(index)

    return with_counts.select(
        *_LIST_KEY, F.transform(draws, remap_if_positive).alias("numbers")
    )


def _sample_by_join(
    list_keys: DataFrame,
    positives: DataFrame,
    eligible_counts: DataFrame,
    draws: Column,
    n_pool: int,
    n_tasks: int,
) -> DataFrame:
    """Sample negative indices for users in ``eligible_counts``, using a row per draw and positive."""
    repartitioned = join_lookup(list_keys, eligible_counts, "user_no").repartition(
        n_tasks, *_LIST_KEY
    )
    exploded = repartitioned.select(*_LIST_KEY, F.explode_outer(draws).alias("number"))
    replacements = materialize(
        _build_replacement_indices(positives, eligible_counts, n_pool)
    )
    samples = join_lookup(exploded, replacements, ["user_no", "number"], "left")
    indices = F.collect_list(F.coalesce("free_number", "number"))
    return samples.groupBy(*_LIST_KEY).agg(indices.alias("numbers"))


def _build_replacement_indices(
    positives: DataFrame, eligible_counts: DataFrame, n_pool: int
) -> DataFrame:
    """Map each positive's ``number`` up to ``n_eligible`` to a unique ``free_number`` above it."""
    ranked = materialize(
        rank_in_group(
            join_lookup(positives, eligible_counts, "user_no"),
            "user_no",
            ["number"],
            n_pool,
        )
    )
    tail_indices = ranked.select(
        "user_no", (F.col("n_eligible") + F.col("rank")).alias("number")
    )
    free_indices = tail_indices.join(positives, ["user_no", "number"], "left_anti")
    free_indices = rank_in_group(free_indices, "user_no", ["number"], n_pool)
    paired = ranked.join(
        free_indices.withColumnRenamed("number", "free_number"), ["user_no", "rank"]
    )
    return paired.select("user_no", "number", "free_number")
