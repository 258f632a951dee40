"""Write a job's datasets and report to its output folder."""

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.filesystem import Location
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import new_scratch_path
from orderloom.plans.shapes import count_rows
from orderloom.sinks import files
from orderloom.sources.datasets import WHOLE_ROW, parse_split_lines
from orderloom.sources.text_files import read_csv

REPORT_FILE_NAME = "report.json"

logger = logging.getLogger(__name__)


class Output:
    """Writes each of a job's datasets to a named subfolder, which is overwritten on rerun.

    Every write returns the data read back from the output, for validation or report counts.
    If no folder is given, output goes to scratch space, which suits callers that only need the
    DataFrame the job returns.
    """

    def __init__(self, spark: SparkSession, folder: Location | None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the output path of a dataset."""
        return filesystem.join(self.folder, name)

    def write_lines(self, name: str, lines: DataFrame) -> DataFrame:
        """Write a single string column as text files."""
        files.write_lines(lines, self.path(name))
        return self.spark.read.text(self.path(name), lineSep="\n")

    def write_csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a dataset as CSV, optionally partitioned by a column.

        For train and test data with a ``WHOLE_ROW`` column, that column is written verbatim.
        """
        if WHOLE_ROW in df.columns:
            return parse_split_lines(self.write_lines(name, df.select(WHOLE_ROW))).drop(
                WHOLE_ROW
            )
        files.write_csv(df, self.path(name), partition_by)
        string_schema = ", ".join(f"{column} string" for column in df.columns)
        return read_csv(self.spark, self.path(name), string_schema, multiline=True)

    def write_all_csv(self, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several datasets as CSV concurrently."""
        writes = {
            name: partial(self.write_csv, name, df) for name, df in datasets.items()
        }
        return run_concurrently(self.spark, **writes)

    def store(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Write a dataset as Parquet."""
        files.write_parquet(df, self.path(name), **options)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, **figures) -> None:
        """Log the job's metrics and write them as JSON to the output folder.

        DataFrame values are replaced by their row counts, all computed in one pass.
        """
        dfs = {
            name: value
            for name, value in figures.items()
            if isinstance(value, DataFrame)
        }
        figures.update(count_rows(**dfs))
        logger.info("%s: %s", self.folder, figures)
        report_json = json.dumps(figures, indent=2, default=str) + "\n"
        filesystem.write_text_file(self.spark, self.path(REPORT_FILE_NAME), report_json)
