"""Reports on the candidate lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.expansion import explode_list_members
from orderloom.operators.history import PAIR_KEY, identified
from orderloom.operators.users import filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import union_with_label
from orderloom.plans.sizing import materialize_if_large, ensure_parallelism
from orderloom.sources.candidates import parse_candidate_lists, candidate_users
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    TEST_ROWS,
    TRAIN_ROWS,
    VECTOR_LINES,
    Locations,
)
from orderloom.sources.vectors import distinct_vector_codes


@frees_scratch
def candidate_list_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Validate each candidate list before it is used to evaluate a model.

    A valid list contains the user's test product, no duplicates and none of the user's training
    products.
    """
    lines = CANDIDATE_LINES.read(spark, data)
    splits = {
        "train": TRAIN_ROWS.read(spark, data),
        "test": TEST_ROWS.read(spark, data),
    }
    known_pairs = (
        filter_by_users(
            identified(union_with_label("side", splits)),
            materialize_if_large(candidate_users(lines)),
        )
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.bool_or(F.col("side") == split).alias(f"in_{split}")
                for split in splits
            )
        )
    )
    return (
        join_lookup(
            explode_list_members(lines),
            materialize_if_large(known_pairs),
            PAIR_KEY,
            "left",
        )
        .groupBy("line_id", "user_no", "n_products")
        .agg(
            F.count("product_code").cast("int").alias("n_distinct"),
            F.count_if("in_train").cast("int").alias("n_already_ordered"),
            (F.count_if("in_test") > 0).alias("has_test_product"),
        )
    )


@frees_scratch
def missing_vectors(spark: SparkSession, data: Locations) -> DataFrame:
    """List candidate products missing from the vector file, with affected list and user counts."""
    candidate_lists = parse_candidate_lists(
        ensure_parallelism(CANDIDATE_LINES.read(spark, data))
    )
    candidates = candidate_lists.select(
        "line_id", "user_no", F.explode("codes").alias("product_code")
    )
    vector_codes = distinct_vector_codes(VECTOR_LINES.read(spark, data))
    return (
        join_lookup(candidates, vector_codes, "product_code", "left_anti")
        .groupBy("product_code")
        .agg(
            F.count("*").alias("n_mentions"),
            F.count_distinct("line_id").alias("n_lines"),
            F.count_distinct("user_no").alias("n_users"),
        )
    )
