"""Readers for plain text files."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.plans.sizing import estimate_size_bytes
from orderloom.sinks.files import CSV_DIALECT

# At roughly a hundred bytes per path, broadcasting this many file splits takes a few megabytes.
MAX_BROADCAST_SPLITS = 20_000


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files. Empty and missing fields are read as null.

    ``multiline`` allows line breaks inside quoted values, but limits reads to one task per file.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(location)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``line`` from a Spark text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` (the full path) and ``line``."""
    text_df = spark.read.text(location)
    return assign_line_ids(with_file_metadata(text_df), text_df.inputFiles())


def assign_line_ids(df: DataFrame, files: list[str]) -> DataFrame:
    """Add a sequential ``line_id`` to ``with_file_metadata`` output, from 1 in file name order.

    Files remain splittable: a first pass counts the lines in each split. A cumulative sum of those
    counts is computed within bands (ranges of files), and each band's total is carried over to all
    later bands. Spark prunes this pass from plans that do not use ``line_id``.
    """
    split_key = ["file_name", "split_start"]
    lines = df.withColumn("scan_id", F.monotonically_increasing_id())
    band_starts = sorted(files)[:: math.isqrt(len(files)) + 1]
    split_counts = (
        lines.groupBy(*split_key)
        .agg(F.min("scan_id").alias("first_scan_id"), F.count("*").alias("n_lines"))
        .withColumn("band", _count_names_up_to(band_starts, F.col("file_name")))
    )
    carryover_totals = (
        split_counts.groupBy("band")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_scan_id").alias("first_scan_id"),
        )
        .withColumn(
            "band",
            F.explode(F.sequence(F.col("band") + 1, F.lit(len(band_starts) + 1))),
        )
    )
    # Carryover rows have a null file name, so they sort first within their band.
    running_total = F.sum("n_lines").over(
        Window.partitionBy("band").orderBy(*split_key)
    )
    offsets = (
        split_counts.unionByName(carryover_totals, allowMissingColumns=True)
        .withColumn(
            "shift", running_total - F.col("n_lines") + 1 - F.col("first_scan_id")
        )
        .groupBy(*split_key)
        .agg(F.min("shift").alias("shift"))
    )
    max_split_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    if len(files) + estimate_size_bytes(df) // max_split_bytes <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    line_id = (F.col("scan_id") + F.col("shift")).alias("line_id")
    return lines.join(offsets, split_key, "left").select(line_id, "file_name", "line")


def _count_names_up_to(names: list[str], upper_bound: Column) -> Column:
    return F.size(
        F.filter(F.lit(names).cast("array<string>"), lambda name: name <= upper_bound)
    )
