"""File writers. Each one overwrites its output folder."""

from pyspark.sql import DataFrame

from orderloom.functions.dates import DAY_FORMAT

# Headerless CSV that escapes quotes by doubling them and preserves whitespace.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DAY_FORMAT,
}

# Readers strip a byte order mark (BOM) at the start of a file. Setting it as the comment character
# makes the writer quote a first value that starts with a BOM, which preserves it.
_CSV_WRITE_OPTIONS = {"lineSep": "\n", "emptyValue": "", "comment": "\ufeff"}

# Overwrite the whole folder and write a _SUCCESS marker, regardless of the cluster's defaults.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Parquet options for long lines with repeated substrings. Pages are compressed independently, so
# exploiting the repetition takes large pages and a codec with a large window.
REPETITIVE_TEXT_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": str(16 * 1024 * 1024),
    "parquet.block.size": str(64 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
}


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write a single text column, one value per line."""
    write_folder(lines, folder, "text")


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as CSV. Null and empty values both become an empty field."""
    write_folder(df, folder, "csv", partition_by, **CSV_DIALECT, **_CSV_WRITE_OPTIONS)


def write_parquet(df: DataFrame, folder: str, **options: str) -> None:
    """Write a DataFrame as Parquet."""
    write_folder(df, folder, "parquet", **options)


def write_folder(
    df: DataFrame,
    folder: str,
    file_format: str,
    partition_by: str | None = None,
    **options: str
) -> None:
    """Write a DataFrame in any Spark file format, optionally partitioned by a column."""
    writer = df.write.options(**STATIC_OVERWRITE_OPTIONS, **options)
    writer.save(folder, file_format, mode="overwrite", partitionBy=partition_by)
