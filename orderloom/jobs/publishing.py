"""Jobs that export datasets as text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import DataCheckError
from orderloom.filesystem import Location
from orderloom.functions.text import empty_to_null
from orderloom.operators.users import sort_sides_by_user
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.ordering import with_position
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import count_rows, diff_rows, union_with_label
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations, read_split


@frees_scratch
def split_sorted_export(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Export train, test and their union sorted by user, for trainers that read user by user.

    Writes ``train``, ``test`` and ``all``. Read in file name order, each dataset is in ascending
    lexicographic order of user. Returns the rows with their ``row_position`` within their dataset.
    """
    writer = Output(spark, output)
    datasets = sort_sides_by_user(*read_split(spark, data))
    numbering_actions = {
        name: partial(with_position, df, "row_position")
        for name, df in datasets.items()
    }
    results = run_concurrently(
        spark,
        written=lambda: writer.write_all_csv(datasets),
        counts=lambda: count_rows(**datasets),
        **numbering_actions,
    )
    writer.report(**results["counts"])
    numbered = union_with_label("dataset", {name: results[name] for name in datasets})
    return numbered.select("dataset", "row_position", *TRAIN_ROWS.columns)


@frees_scratch
def dataset_overwrite(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Verify that a storage location overwrites a dataset correctly, before jobs rely on it.

    Writes the train set as ``dataset``, then overwrites it with the smaller test set. Returns the
    resulting rows, and fails if any row is missing, changed or left over from the first write.
    """
    writer = Output(spark, output)
    writer.write_csv("dataset", TRAIN_ROWS.read(spark, data))
    return publish_verified(TEST_ROWS.read(spark, data), writer, "dataset")


def publish_verified(df: DataFrame, writer: Output, name: str) -> DataFrame:
    """Write train or test rows as CSV, verify the round trip and return the rows read back.

    The CSV output does not distinguish null from an empty string: both are read back as null.
    """
    written = writer.write_csv(name, df)
    expected = df.select(
        *(empty_to_null(column).alias(column) for column in df.columns)
    )
    if n_mismatches := diff_rows(expected, written).count():
        raise DataCheckError(
            f"{n_mismatches} distinct rows differ in {writer.path(name)}"
        )
    writer.report(n_rows=written)
    return written
