"""Feature importance of subscriber labels for predicting a user's orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import split_fields
from orderloom.operators.features import bucketize_label
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    distinct_pairs,
    count_products_per_user,
)
from orderloom.operators.users import filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import rank_globally
from orderloom.plans.scratch import ScratchTable, frees_scratch, materialize
from orderloom.plans.shapes import hash_salt
from orderloom.plans.sizing import get_hot_key_threshold, estimate_task_count
from orderloom.sources.datasets import LABEL_LINES, ORDER_RECORDS, Locations
from orderloom.sources.labels import (
    STANDARD_LABEL_LAYOUT,
    LabelLayout,
    is_label_field,
    filter_lines_with_device,
)

# Each threshold defines a binary volume target: the user has at least this many distinct products.
_VOLUME_THRESHOLDS = (1, MIN_ACTIVE_PRODUCTS, 4 * MIN_ACTIVE_PRODUCTS)

# Smoothing prior: at this many users, a label value's rate and the global rate have equal weight.
_PRIOR_USERS = 20

_FIELDS_PER_LINE = 260
_LEVEL_KEY = ("field_no", "level")


@frees_scratch
def label_importance_ranking(
    spark: SparkSession, data: Locations, *, layout: LabelLayout = STANDARD_LABEL_LAYOUT
) -> DataFrame:
    """Rank all label fields by how well they predict orders, for use in feature selection.

    Each field is used on its own to predict binary targets for every labelled user: whether they
    ordered each product, and whether they reached each volume threshold. ``product_gain`` and
    ``volume_gain`` are the relative reductions in squared error over the base-rate baseline, and
    ``importance`` is their mean. Predictions are leave-one-out, so a field that only identifies
    users has no gain, and products with a single user are excluded from the targets.
    """
    users = ScratchTable(_encode_label_levels(LABEL_LINES.read(spark, data), layout))
    pairs = distinct_pairs(filter_by_users(ORDER_RECORDS.read(spark, data), users.rows))
    positives = materialize(_positive_targets(pairs))
    target_stats = materialize(
        positives.groupBy("question", "on_volume")
        .agg(
            (F.count("*") / max(users.n_rows, 1)).alias("rate"),
            F.ceil(F.count("*") / get_hot_key_threshold(spark)).alias("n_parts"),
            F.count("*").alias("n_askers"),
        )
        .filter(F.col("n_askers") > 1)
    )
    importances = _compute_field_gains(
        users.rows, positives.drop("on_volume"), target_stats, layout
    ).select(
        "field_no",
        ((F.col("product_gain") + F.col("volume_gain")) / 2).alias("importance"),
        "product_gain",
        "volume_gain",
        F.col("field_no").isin(list(layout.feature_fields)).alias("is_model_feature"),
    )
    ranked = rank_globally(
        materialize(importances), [F.desc("importance"), "field_no"], "rank"
    )
    return ranked.select(F.col("rank").cast("int"), *importances.columns)


def _encode_label_levels(lines: DataFrame, layout: LabelLayout) -> DataFrame:
    """Bucketize and hash each field of every user's latest label line into ``levels``."""
    levels = F.transform(
        split_fields("line"), lambda value: F.xxhash64(bucketize_label(value))
    )
    return (
        filter_lines_with_device(lines, layout)
        .groupBy("user_no")
        .agg(F.max_by("line", "line_id").alias("line"))
        .repartition(estimate_task_count(lines), "user_no")
        .select("user_no", levels.alias("levels"))
    )


def _positive_targets(pairs: DataFrame) -> DataFrame:
    """Return one row per user and positive target, with the target ID in ``question``."""
    thresholds = count_products_per_user(pairs).withColumn(
        "step", F.explode(F.lit(list(_VOLUME_THRESHOLDS)))
    )
    reached = thresholds.filter(F.col("n_products") >= F.col("step"))
    volume_targets = reached.select(
        "user_no", F.col("step").cast("bigint"), F.lit(True)
    )
    product_targets = pairs.select("user_no", F.xxhash64("product_code"), F.lit(False))
    return volume_targets.union(product_targets).toDF(
        "user_no", "question", "on_volume"
    )


def _compute_field_gains(
    users: DataFrame, positives: DataFrame, target_stats: DataFrame, layout: LabelLayout
) -> DataFrame:
    """Compute each field's relative reduction in leave-one-out squared error over the baseline.

    Positives are sparse, so errors are first computed as if all outcomes were negative, which needs
    only the sum of squared base rates, and then corrected for the levels that have positives.
    """

    def explode_levels(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("levels").alias(*_LEVEL_KEY)).filter(
            is_label_field(layout)
        )

    level_counts = materialize(
        explode_levels(users).groupBy(*_LEVEL_KEY).agg(F.count("*").alias("n_users"))
    )
    # Repartition by salted target before exploding, so the exploded rows are aggregated map-side.
    joined = join_lookup(
        join_lookup(positives, target_stats, "question"), users, "user_no"
    ).repartition(
        estimate_task_count(positives, _FIELDS_PER_LINE),
        "question",
        hash_salt("user_no", "n_parts"),
    )
    positive_counts = (
        explode_levels(joined)
        .groupBy(*_LEVEL_KEY, "question", "on_volume", "rate")
        .count()
    )

    n_users = F.col("n_users")
    n_positive = F.col("count")
    rate = F.col("rate")
    weight = n_users - 1 + _PRIOR_USERS
    pred_if_negative = (n_positive + _PRIOR_USERS * rate) / weight
    shrinkage = _PRIOR_USERS / weight
    error = (
        n_positive * (1 - pred_if_negative + 1 / weight) ** 2
        + (n_users - n_positive) * pred_if_negative**2
    )
    errors = join_lookup(positive_counts, level_counts, _LEVEL_KEY).select(
        "field_no",
        "on_volume",
        (n_positive * (1 - 2 * rate)).alias("guessing"),
        (error - n_users * (shrinkage * rate) ** 2).alias("predicting"),
    )
    for is_volume, sum_squared_rates in (
        target_stats.groupBy("on_volume").agg(F.sum(rate * rate)).collect()
    ):
        baseline_error = n_users * sum_squared_rates
        all_negative = level_counts.select(
            "field_no", F.lit(is_volume), baseline_error, baseline_error * shrinkage**2
        )
        errors = errors.union(all_negative)

    def compute_gain(condition: Column) -> Column:
        model_sse, baseline_sse = (
            F.sum(F.when(condition, F.col(name))) for name in ("predicting", "guessing")
        )
        return F.when(
            baseline_sse > 1e-9, F.round(1 - model_sse / baseline_sse, 12)
        ).otherwise(0.0)

    is_volume = F.col("on_volume")
    gains = errors.groupBy("field_no").agg(
        compute_gain(~is_volume).alias("product_gain"),
        compute_gain(is_volume).alias("volume_gain"),
    )
    return (
        level_counts.select("field_no")
        .distinct()
        .join(gains, "field_no", "left")
        .fillna(0.0)
    )
