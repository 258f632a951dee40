"""Jobs that enrich users and training rows with subscriber labels and product vectors."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.filesystem import Location
from orderloom.operators.features import get_latest_features, format_feature_line
from orderloom.operators.users import distinct_users
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.sizing import materialize_if_large, ensure_parallelism
from orderloom.sources.datasets import (
    LABEL_LINES,
    TEST_ROWS,
    TRAIN_ROWS,
    VECTOR_LINES,
    Locations,
)
from orderloom.sources.labels import (
    STANDARD_LABEL_LAYOUT,
    LabelLayout,
    extract_device_number,
    parse_labels,
)
from orderloom.sources.vectors import usable_vectors


@frees_scratch
def user_feature_export(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: LabelLayout = STANDARD_LABEL_LAYOUT,
) -> DataFrame:
    """Extract the model's features from the wide label file, for every line with a device number.

    Writes ``user_features`` as lines of device number and features. Lines without a device number
    are written to the ``set_aside`` table.
    """
    writer = Output(spark, output)
    lines = LABEL_LINES.read(spark, data)
    labels = parse_labels(lines, layout)
    rejected = lines.filter(extract_device_number(layout).isNull())
    metrics = run_concurrently(
        spark,
        n_rows=lambda: writer.write_lines(
            "user_features", labels.select(format_feature_line())
        ),
        n_lines_without_device=lambda: writer.store("set_aside", rejected),
    )
    writer.report(**metrics)
    return labels


@frees_scratch
def train_rows_enriched(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: LabelLayout = STANDARD_LABEL_LAYOUT,
) -> DataFrame:
    """Build the model input by joining user features and vectors to test users' training rows.

    Features are null if the user has no label line, and the vector is null if the product has no
    valid vector. Writes the ``train_rows_enriched`` table.
    """
    features = get_latest_features(parse_labels(LABEL_LINES.read(spark, data), layout))
    test_users = distinct_users(TEST_ROWS.read(spark, data))
    test_user_features = materialize_if_large(
        test_users.join(features, "user_no", "left")
    )
    vectors = usable_vectors(VECTOR_LINES.read(spark, data))

    train_with_features = join_lookup(
        ensure_parallelism(TRAIN_ROWS.read(spark, data)), test_user_features, "user_no"
    )
    enriched = join_lookup(train_with_features, vectors, "product_code", "left")
    return Output(spark, output).store("train_rows_enriched", enriched)
