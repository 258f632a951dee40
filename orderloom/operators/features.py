"""User features for modeling: label features and the mean vector of each user's products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import SEPARATOR
from orderloom.functions.vectors import (
    VECTOR_SIZE,
    is_nonzero,
    vector_mean,
    l2_normalize,
)
from orderloom.plans.joins import join_vectors

_QUANTITY_PATTERN = r"\A-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?\z"


def latest_label_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that keep a device's latest line, including its nulls."""
    return {"line_id": F.max("line_id"), "features": F.max_by("features", "line_id")}


def get_latest_features(labels: DataFrame) -> DataFrame:
    """Return the ``features`` of each device's latest parsed label line, keyed by ``user_no``."""
    by_user = labels.groupBy(F.col("device_no").alias("user_no"))
    return by_user.agg(latest_label_aggregates()["features"].alias("features"))


def format_feature_line() -> Column:
    """Format parsed labels as a ``line``: the device number, then each feature (empty if null)."""
    features = F.array_join("features", SEPARATOR, null_replacement="")
    return F.concat_ws(SEPARATOR, "device_no", features).alias("line")


def bucketize_label(value: Column) -> Column:
    """Convert a label to a category, binning counts and amounts into log2 buckets.

    All other values are returned unchanged, including codes with leading zeros and single
    characters, which make up most labels.
    """
    amount = value.try_cast("double")
    bucket = (F.signum(amount) * F.log2(F.abs(amount) + 1)).cast("int").cast("string")
    is_quantity = (F.octet_length(value) > 1) & value.rlike(_QUANTITY_PATTERN)
    # Labels never contain a comma, so the prefix keeps buckets from colliding with codes.
    return F.when(is_quantity, F.concat(F.lit(SEPARATOR), bucket)).otherwise(value)


def user_profiles(
    pairs: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return each user's ``mean_vector`` and ``n_products``, over products that have a vector."""
    return (
        join_vectors(pairs, vectors, "product_code")
        .groupBy("user_no")
        .agg(
            F.count("*").alias("n_products"),
            vector_mean("vector", size).alias("mean_vector"),
        )
    )


def normalize_vectors(df: DataFrame, column: str) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest, so inner products equal cosine similarity."""
    return df.filter(is_nonzero(column)).withColumn(column, l2_normalize(column))
