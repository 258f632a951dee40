"""Definitions and readers for the nine input datasets.

Every job takes its inputs as ``data``, which is one of:

* a directory containing a ``<dataset>.parquet`` table for each dataset the job needs;
* a mapping from dataset names to locations. A location is a file, a directory or a glob pattern.
  It is read as Parquet with the schema declared here if it ends in ``.parquet`` or contains
  Parquet files, and as text otherwise.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.errors import MissingInputError
from orderloom.filesystem import Location
from orderloom.sinks.files import CSV_DIALECT
from orderloom.sources.text_files import (
    with_file_metadata,
    read_csv,
    read_numbered_lines,
)

Locations = Location | Mapping[str, Location]

# Column holding the raw text of a train or test row, including any fields after the first three.
WHOLE_ROW = "whole_row"

_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class Dataset:
    """An input with an explicit schema, so opening it triggers no schema inference or Spark job."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def holds_lines(self) -> bool:
        """Whether the rows are unparsed text lines."""
        return "line" in self.columns

    def locate(self, data: Locations) -> str:
        """Resolve this dataset's location from ``data``."""
        if not isinstance(data, Mapping):
            return filesystem.join(str(data), f"{self.name}.parquet")
        if self.name not in data:
            raise MissingInputError(f"no location given for {self.name}")
        return str(data[self.name]).rstrip("/")

    def is_text(self, spark: SparkSession, data: Locations) -> bool:
        """Return whether the dataset is stored as text rather than Parquet."""
        location = self.locate(data)
        if location.endswith(".parquet"):
            return False
        return (
            filesystem.read_first_bytes(spark, location, len(_PARQUET_MAGIC))
            != _PARQUET_MAGIC
        )

    def read(self, spark: SparkSession, data: Locations) -> DataFrame:
        """Read all rows with the declared schema. Use ``read_whole`` to keep extra text fields."""
        location = self.existing_location(spark, data)
        if not self.is_text(spark, data):
            return spark.read.schema(self.schema).parquet(location)
        if self.holds_lines:
            return read_numbered_lines(spark, location).select(*self.columns)
        return read_csv(spark, location, self.schema)

    def read_whole(self, spark: SparkSession, data: Locations) -> DataFrame:
        """Read train or test rows for pass-through, keeping raw text input in ``WHOLE_ROW``.

        This lets jobs publish rows unchanged, regardless of field count or quoting.
        """
        if self.is_text(spark, data):
            return parse_split_lines(
                spark.read.text(self.existing_location(spark, data))
            )
        return self.read(spark, data)

    def stream(
        self, spark: SparkSession, data: Locations, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the dataset as a streaming file source.

        Plain text lines have the ``with_file_metadata`` schema; ``run_stream`` assigns their IDs.
        """
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        pattern = _to_glob_pattern(self.locate(data))
        if not self.is_text(spark, data):
            return reader.schema(self.schema).parquet(pattern)
        if self.holds_lines:
            return with_file_metadata(reader.text(pattern))
        return reader.options(**CSV_DIALECT).csv(pattern, self.schema)

    def existing_location(self, spark: SparkSession, data: Locations) -> str:
        """Like ``locate``, but raise ``MissingInputError`` if the location does not exist."""
        location = self.locate(data)
        if not filesystem.exists(spark, location):
            raise MissingInputError(f"{self.name} is not at {location}")
        return location


def read_split(spark: SparkSession, data: Locations) -> tuple[DataFrame, DataFrame]:
    """Read the full train and test rows. If only one is text, add ``WHOLE_ROW`` to the other."""
    splits = TRAIN_ROWS.read_whole(spark, data), TEST_ROWS.read_whole(spark, data)
    if splits[0].columns == splits[1].columns:
        return splits
    csv_line = F.to_csv(
        F.struct(*TRAIN_ROWS.columns), {**CSV_DIALECT, "emptyValue": ""}
    )
    return tuple(
        df if WHOLE_ROW in df.columns else df.withColumn(WHOLE_ROW, csv_line)
        for df in splits
    )


def parse_split_lines(text_df: DataFrame) -> DataFrame:
    """Parse the first three fields of each non-blank line, keeping the raw text in ``WHOLE_ROW``."""
    lines = text_df.toDF(WHOLE_ROW).filter(F.trim(WHOLE_ROW) != "")
    fields = F.from_csv(WHOLE_ROW, SPLIT_SCHEMA, CSV_DIALECT)
    return lines.select(F.inline(F.array(fields)), WHOLE_ROW)


def _to_glob_pattern(location: str) -> str:
    """Convert a location to a glob, since a file stream accepts a single file only in that form."""
    parent, separator, name = location.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


LINE_SCHEMA = "line_id bigint, line string"
SPLIT_SCHEMA = "user_no string, product_code string, order_date string"

ORDER_LINES = Dataset("order_lines", "line_id bigint, file_name string, line string")
ORDER_RECORDS = Dataset("order_records", f"{SPLIT_SCHEMA}, loaded_at timestamp_ntz")
CATALOG_LINES = Dataset("catalog_lines", LINE_SCHEMA)
TRAIN_ROWS = Dataset("train_rows", SPLIT_SCHEMA)
TEST_ROWS = Dataset("test_rows", SPLIT_SCHEMA)
LABEL_LINES = Dataset("label_lines", LINE_SCHEMA)
CANDIDATE_LINES = Dataset("candidate_lines", LINE_SCHEMA)
VECTOR_LINES = Dataset("vector_lines", LINE_SCHEMA)
EXCLUDED_USERS = Dataset("excluded_users", "user_no string, reason string")

ALL_DATASETS = (
    ORDER_LINES,
    ORDER_RECORDS,
    CATALOG_LINES,
    TRAIN_ROWS,
    TEST_ROWS,
    LABEL_LINES,
    CANDIDATE_LINES,
    VECTOR_LINES,
    EXCLUDED_USERS,
)
