"""Jobs that align an existing train/test split so that both sets contain the same users.

A model cannot score a test user it has not seen, and a train user without a test row adds nothing
to the evaluation.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.filesystem import Location
from orderloom.operators.users import (
    MIN_ACTIVE_ROWS,
    MIN_REPEAT_ROWS,
    SPLIT_SIDES,
    align_train_test,
    distinct_users,
    exclude_users,
    profile_datasets,
    split_by_side,
    sort_by_user,
    user_overlap,
    verify_all_aligned,
)
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.sources.datasets import (
    EXCLUDED_USERS,
    TEST_ROWS,
    TRAIN_ROWS,
    WHOLE_ROW,
    Locations,
    read_split,
)

VARIANTS = ("common", "repeat")


@frees_scratch
def split_user_overlap(spark: SparkSession, data: Locations) -> DataFrame:
    """Label each user as appearing in train only, test only, or both."""
    return user_overlap(TRAIN_ROWS.read(spark, data), TEST_ROWS.read(spark, data))


@frees_scratch
def train_without_excluded(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Remove the users on the exclusion list, such as staff and opt-outs, from the train set.

    Writes the remaining rows as ``train``.
    """
    writer = Output(spark, output)
    excluded_users = distinct_users(EXCLUDED_USERS.read(spark, data))
    filtered_df = exclude_users(TRAIN_ROWS.read_whole(spark, data), excluded_users)
    writer.report(n_rows=writer.write_csv("train", filtered_df))
    return filtered_df.drop(WHOLE_ROW)


@frees_scratch
def aligned_split_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_repeat_rows: int = MIN_REPEAT_ROWS,
) -> DataFrame:
    """Write train and test sets for common users, with and without a minimum train row count.

    Writes ``common_train`` and ``common_test`` for all common users; ``repeat_train`` and
    ``repeat_test`` for those with at least ``min_repeat_rows``; ``repeat_train_without_excluded``;
    and ``common_test_sorted``. Both variants are read back to validate their alignment.
    """
    writer = Output(spark, output)
    train, test = read_split(spark, data)
    excluded_users = distinct_users(EXCLUDED_USERS.read(spark, data))
    aligned_df = materialize(align_train_test(train, test, min_repeat_rows))

    datasets = _build_variant_datasets(aligned_df)
    datasets["repeat_train_without_excluded"] = exclude_users(
        datasets["repeat_train"], excluded_users
    )
    datasets["common_test_sorted"] = sort_by_user(datasets["common_test"])
    written = writer.write_all_csv(datasets)

    variants = {
        variant: [written[f"{variant}_{side}"] for side in SPLIT_SIDES]
        for variant in VARIANTS
    }
    writer.report(**verify_all_aligned(variants))
    return aligned_df.drop(WHOLE_ROW)


@frees_scratch
def aligned_split_profile(
    spark: SparkSession,
    data: Locations,
    *,
    min_repeat_rows: int = MIN_REPEAT_ROWS,
    min_active_rows: int = MIN_ACTIVE_ROWS,
) -> DataFrame:
    """Compute row and user counts for each aligned dataset, to help choose between variants."""
    train = TRAIN_ROWS.read(spark, data)
    test = TEST_ROWS.read(spark, data)
    aligned_df = align_train_test(
        train.select("user_no"), test.select("user_no"), min_repeat_rows
    )
    return profile_datasets(
        _build_variant_datasets(materialize(aligned_df)), min_active_rows
    )


def _build_variant_datasets(aligned_df: DataFrame) -> dict[str, DataFrame]:
    """Return each variant's train and test sets, keyed by names such as ``common_train``."""
    variants = zip(VARIANTS, (aligned_df, aligned_df.filter("is_repeat_user")))
    return {
        f"{variant}_{side}": split_df.drop("is_repeat_user")
        for variant, variant_df in variants
        for side, split_df in split_by_side(variant_df).items()
    }
