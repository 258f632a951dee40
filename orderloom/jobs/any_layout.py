"""Jobs that filter and sort text files of any schema by user, leaving each line unmodified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.jobs.alignment import VARIANTS
from orderloom.operators.users import (
    MIN_ACTIVE_ROWS,
    MIN_REPEAT_ROWS,
    SPLIT_SIDES,
    distinct_users,
    exclude_users,
    profile_datasets,
    split_by_side,
    user_overlap,
    verify_all_aligned,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import with_shuffle_join_hint, join_lookup
from orderloom.plans.ordering import sort_globally, with_position
from orderloom.plans.scratch import frees_scratch, materialize, materialize_ordered
from orderloom.plans.shapes import union_with_label
from orderloom.plans.sizing import get_hot_key_threshold, materialize_if_large
from orderloom.sources.datasets import EXCLUDED_USERS, Locations
from orderloom.sources.user_files import (
    CANDIDATE_FILE,
    LABEL_FILE,
    ORDER_FILE,
    read_user_file,
)

_FLAG_BY_VARIANT = {
    "active": "is_active",
    "common": "is_common",
    "repeat": "is_repeat_user",
}

# Maps each output dataset to its source split and the user flag column to filter on.
_DATASETS = {
    f"{variant}_{side}": (side, flag)
    for variant, flag in _FLAG_BY_VARIANT.items()
    for side in SPLIT_SIDES
} | {"repeat_train_without_excluded": ("train", "is_allowed")}


@frees_scratch
def any_width_split_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    train_file: str | None = None,
    test_file: str | None = None,
    train_user_field: int = 0,
    test_user_field: int = 0,
    strip_quotes: bool = False,
    min_active_rows: int = MIN_ACTIVE_ROWS,
    min_repeat_rows: int = MIN_REPEAT_ROWS,
) -> DataFrame:
    """Filter train and test files of any schema to their active users and their common users.

    Writes ``active_``, ``common_`` and ``repeat_`` variants of ``train`` and ``test``, plus
    ``repeat_train_without_excluded``. Returns all lines that belong to an active or common user.
    If neither file is given, train defaults to the order export and test to the candidate lists.
    """
    if train_file and test_file:
        train = read_user_file(spark, train_file, train_user_field, strip_quotes)
        test = read_user_file(spark, test_file, test_user_field, strip_quotes)
    elif train_file or test_file:
        raise ConfigurationError("name both the train and the test file, or neither")
    else:
        train = ORDER_FILE.read(spark, data)
        test = CANDIDATE_FILE.read(spark, data)
    writer = Output(spark, output)
    excluded_users = distinct_users(EXCLUDED_USERS.read(spark, data))

    count_cols = "n_train_rows", "n_test_rows"
    n_train = F.col("n_train_rows")
    is_common = F.col("membership") == "both"
    users = user_overlap(train, test).select(
        "user_no",
        (n_train >= min_active_rows).alias("is_active"),
        is_common.alias("is_common"),
        (is_common & (n_train >= min_repeat_rows)).alias("is_repeat_user"),
        *count_cols,
    )
    # Keep the counts of ineligible hot keys too: they still skew the join unless spread over tasks.
    is_eligible = F.col("is_active") | F.col("is_common")
    users = materialize_if_large(
        users.filter(
            is_eligible | (F.greatest(*count_cols) > get_hot_key_threshold(spark))
        )
    )
    eligible_users = materialize_if_large(
        _flag_allowed_users(users.filter(is_eligible).drop(*count_cols), excluded_users)
    )

    def filter_split(lines: DataFrame, count_col: str) -> DataFrame:
        key_counts = users.select("user_no", F.col(count_col).alias("n_rows"))
        return materialize(
            join_lookup(lines, eligible_users, "user_no", key_counts=key_counts)
        )

    # Materialize train and test separately so that each write scans only the split it needs.
    splits = run_concurrently(
        spark,
        train=partial(filter_split, train, "n_train_rows"),
        test=partial(filter_split, test, "n_test_rows"),
    )
    filtered_df = union_with_label("side", splits)

    datasets = {
        name: split_by_side(filtered_df.filter(flag))[side].select("line")
        for name, (side, flag) in _DATASETS.items()
    }
    results = run_concurrently(
        spark,
        profile=partial(_verify_and_profile, filtered_df),
        **{
            name: partial(writer.write_lines, name, df) for name, df in datasets.items()
        },
    )
    writer.report(**results["profile"])
    return filtered_df.drop("is_allowed")


@frees_scratch
def user_file_sort(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    file: str | None = None,
    user_field: int = 0,
    strip_quotes: bool = False,
) -> DataFrame:
    """Globally sort a text file of any schema by user and write it to the ``sorted`` directory.

    Users are sorted lexicographically, with missing users first. If ``file`` is not given, the
    candidate, label and order files are each sorted into a directory named after the dataset.
    Returns the lines with their ``row_position``.
    """
    writer = Output(spark, output)
    if file:
        datasets = {"sorted": read_user_file(spark, file, user_field, strip_quotes)}
    else:
        default_sources = CANDIDATE_FILE, LABEL_FILE, ORDER_FILE
        datasets = {
            source.dataset.name: source.read(spark, data) for source in default_sources
        }

    def sort_and_write(name: str) -> DataFrame:
        sorted_df = materialize_ordered(
            sort_globally(datasets[name], ["user_no", "line_id"])
        )
        writer.write_lines(name, sorted_df.select("line"))
        return with_position(sorted_df, "row_position")

    sorted_datasets = run_concurrently(
        spark, **{name: partial(sort_and_write, name) for name in datasets}
    )
    writer.report(**sorted_datasets)
    lines = union_with_label("dataset", sorted_datasets)
    return lines.select("dataset", "row_position", "user_no", "line_id", "line")


def _flag_allowed_users(users: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Add an ``is_allowed`` column: true for non-excluded repeat users, null otherwise."""
    allowed_users = exclude_users(
        users.filter("is_repeat_user").select("user_no"), excluded_users
    )
    flags_df = allowed_users.withColumn("is_allowed", F.lit(True))
    return users.join(with_shuffle_join_hint(flags_df), "user_no", "left")


def _verify_and_profile(kept: DataFrame) -> dict[str, dict[str, int]]:
    """Validate variant alignment and return each dataset's row and user counts in a single scan."""
    per_user = materialize(
        kept.groupBy("user_no", *_FLAG_BY_VARIANT.values(), "is_allowed").agg(
            *(F.count_if(F.col("side") == side).alias(side) for side in SPLIT_SIDES)
        )
    )
    line_counts = {
        name: F.when(F.col(flag), F.col(side))
        for name, (side, flag) in _DATASETS.items()
    }
    variant_counts = {
        name: [line_counts[f"{name}_{side}"] for side in SPLIT_SIDES]
        for name in VARIANTS
    }
    verify_all_aligned(variant_counts, per_user=per_user)
    profile = profile_datasets(line_counts, per_user=per_user)
    metrics = profile.select("dataset", F.struct("n_rows", "n_users")).collect()
    return {name: counts.asDict() for name, counts in metrics}
