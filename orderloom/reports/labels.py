"""Reports on the wide label file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import ensure_parallelism
from orderloom.sources.datasets import LABEL_LINES, Locations
from orderloom.sources.labels import (
    STANDARD_LABEL_LAYOUT,
    LabelLayout,
    explode_fields,
    is_label_field,
    filter_lines_with_device,
)


@frees_scratch
def label_field_profile(
    spark: SparkSession, data: Locations, *, layout: LabelLayout = STANDARD_LABEL_LAYOUT
) -> DataFrame:
    """Profile the completeness, cardinality and most frequent value of each label field.

    A field that is mostly empty or nearly constant is not worth selecting.
    """
    lines = filter_lines_with_device(
        ensure_parallelism(LABEL_LINES.read(spark, data)), layout
    )
    value_counts = (
        explode_fields(lines.select("line")).groupBy("field_no", "value").count()
    )
    non_empty_count = F.when(F.col("value") != "", F.col("count"))
    frequency_order = F.when(
        non_empty_count.isNotNull(), F.struct(-non_empty_count, "value")
    )
    field_stats = materialize(
        value_counts.groupBy("field_no").agg(
            F.sum("count").alias("n_reached"),
            F.zeroifnull(F.sum(non_empty_count)).alias("n_filled"),
            F.count(non_empty_count).alias("n_distinct"),
            F.min_by("value", frequency_order).alias("top_value"),
            F.zeroifnull(F.max(non_empty_count)).alias("top_count"),
        )
    )
    n_lines = field_stats.agg(F.max("n_reached")).first()[0] or 0
    return field_stats.filter(is_label_field(layout)).select(
        "field_no",
        "n_filled",
        (n_lines - F.col("n_filled")).alias("n_missing"),
        "n_distinct",
        "top_value",
        "top_count",
    )
