"""Tests that the plan helpers match the equivalent Spark operations while avoiding data skew."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.jobs.candidates import (
    candidate_vector_export,
    candidate_vectors_skip_missing,
)
from orderloom.jobs.history import catalog_orders, last_order_per_pair
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import join_lookup
from orderloom.plans.list_lookup import look_up_array_elements
from orderloom.plans.ordering import (
    rank_globally,
    rank_in_group,
    sort_globally,
    top_k_per_group,
)
from orderloom.plans.scratch import (
    frees_scratch,
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from orderloom.plans.sizing import (
    DEFAULT_HOT_KEY_ROWS,
    fits_broadcast,
    is_estimated_small,
)
from orderloom.plans.totals import with_group_totals
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(0, 6000, 1, 32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 500, 2).selectExpr("id AS key", "id * 10 AS value")


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, lookup, how):
    salted_df = join_lookup(skewed, lookup, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup, "key", how))
    )


def test_join_spreads_hot_key_across_partitions(spark, as_if_large, skewed, lookup):
    with settings(spark, NO_COALESCE_CONF):
        assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(join_lookup(skewed, lookup, "key", "left"))
            < 1 / 4
        )


def test_chained_joins_compute_expensive_left_side_once(
    spark, as_if_large, skewed, lookup
):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    first_join_df = join_lookup(
        skewed.coalesce(2).mapInArrow(count_rows, skewed.schema), lookup, "key", "left"
    )
    second_join_df = join_lookup(
        first_join_df, lookup.toDF("value", "other"), "value", "left"
    )
    assert len(second_join_df.collect()) == n_computed.value == 6000


def test_join_reuses_materialized_left_side(spark, as_if_large, skewed, lookup):
    materialized_df = materialize(skewed)
    assert set(materialized_df.inputFiles()) < set(
        join_lookup(materialized_df, lookup, "key").inputFiles()
    )


def test_join_with_key_counts_spreads_hot_keys_without_rematerializing(
    spark, as_if_large, skewed, lookup
):
    materialized_df = materialize(
        skewed.withColumn("id", F.monotonically_increasing_id())
    )
    derived_df = materialized_df.withColumn("key", F.abs(F.col("key") * -1))
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("n_rows"))
    with settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(derived_df, lookup, "key", "left", key_counts=counts_df)
        assert get_max_partition_fraction(joined_df) < 1 / 4
    assert set(materialized_df.inputFiles()) < set(joined_df.inputFiles())
    assert_same_rows(
        collect_rows(joined_df), collect_rows(derived_df.join(lookup, "key", "left"))
    )


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    compressed_df = materialize(
        spark.range(0, 2_000_000, 1, 1).select(F.col("id") % 2000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000_000}):
        assert is_estimated_small(compressed_df) and not fits_broadcast(compressed_df)


def test_global_sort_spreads_duplicate_keys_across_partitions(small_tasks, skewed):
    sorted_df = sort_globally(skewed, ["key"])
    assert collect_rows(sorted_df) == collect_rows(skewed.orderBy("key"))
    assert get_max_partition_fraction(sorted_df) < 1 / 4


@pytest.mark.parametrize(
    "limit, strategy",
    [
        (100_000, "BroadcastHashJoin"),
        (1_000, "ShuffledHashJoin"),
        (100, "SortMergeJoin"),
    ],
)
def test_lookup_size_determines_join_strategy(spark, skewed, lookup, limit, strategy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = get_physical_plan(join_lookup(skewed, lookup, "key"))
    assert re.findall(r"\w+Join", plan) == [strategy]


def test_group_totals_use_window_only_when_group_size_is_bounded(spark, lookup):
    def get_plan(bound_df) -> str:
        return get_physical_plan(
            with_group_totals(lookup, "key", {"n": F.count("*")}, bound_df)
        )

    assert "Window" in get_plan(spark.range(10))
    assert "Window" in get_plan(spark.range(DEFAULT_HOT_KEY_ROWS))
    assert "Window" not in get_plan(spark.range(DEFAULT_HOT_KEY_ROWS + 1))
    assert "Window" not in get_plan(None)


def test_array_lookup_preserves_element_order(spark, either_plan):
    rows = [(3, ["b", "?", "a", "b"]), (1, []), (2, ["a"]), (2, ["a"])]
    df = make_df(spark, rows, "id int, keys array<string>")
    lookup_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], "key string, value int")
    result_df = look_up_array_elements(
        df.orderBy("id"), "keys", lookup_df, sorted_by=["id"]
    ).select("found")
    assert collect_rows(result_df) == [([],), ([1],), ([1],), ([2, None, 1, 2],)]


def test_global_rank_is_consecutive_and_avoids_single_partition(spark):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_globally(spark.range(1000), [F.desc("id")], "place")
        assert collect_rows(ranked_df) == [
            (1000 - rank, rank) for rank in range(1, 1001)
        ]
        assert get_max_partition_fraction(ranked_df) < 1 / 4


@pytest.mark.parametrize("max_group_rows", [100, DEFAULT_HOT_KEY_ROWS + 1])
def test_rank_in_group_handles_any_group_size(spark, max_group_rows):
    df = spark.range(100).withColumn("group", F.col("id") % 3)
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_in_group(df, "group", ["id"], max_group_rows)
        assert_same_rows(
            collect_rows(ranked_df), [(n, n % 3, n // 3 + 1) for n in range(100)]
        )


def test_top_k_per_group_applies_partial_limit_before_shuffle(lookup):
    plan = get_physical_plan(
        top_k_per_group(lookup.repartition(2), ["key"], ["value"], 3)
    )
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 3, Partial"
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(last_order_per_pair(spark, small_data))
    assert "loaded_at" not in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_small_lookups_avoid_shuffling_large_side(spark, small_data):
    assert "BroadcastHashJoin" in get_physical_plan(catalog_orders(spark, small_data))
    assert "Join" not in get_physical_plan(
        candidate_vectors_skip_missing(spark, small_data)
    )


def test_array_lookup_runs_once_without_lookup_table_column(spark, small_data):
    plan = get_physical_plan(candidate_vector_export(spark, small_data))
    assert plan.count("element_at") == 1
    assert "_buckets" not in plan


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def list_scratch_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    retained_df = materialize(spark.range(3))
    files_before = list_scratch_files()
    with temporary_scratch(spark):
        run_concurrently(spark, in_another_thread=lambda: materialize(spark.range(5)))
        assert list_scratch_files() > files_before
    assert list_scratch_files() == files_before
    assert retained_df.count() == 3


def test_job_keeps_only_scratch_tables_referenced_by_result(spark):
    paths = {}

    @frees_scratch
    def job():
        tables = {
            name: materialize(spark.range(1))
            for name in ("unused", "read", "in_subquery")
        }
        paths.update(
            {name: urlparse(df.inputFiles()[0]).path for name, df in tables.items()}
        )
        return tables["read"].select(tables["in_subquery"].scalar())

    assert collect_rows(job()) == [(0,)]
    assert [name for name, path in paths.items() if Path(path).exists()] == [
        "read",
        "in_subquery",
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, good=lambda: 1, bad=lambda: 1 / 0)
