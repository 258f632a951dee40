"""Readers that extract only the user field from text files of any layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.functions.text import empty_to_null, extract_field, remove_quotes
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    LABEL_LINES,
    LINE_SCHEMA,
    ORDER_LINES,
    Dataset,
    Locations,
)
from orderloom.sources.labels import STANDARD_LABEL_LAYOUT
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT


@dataclass(frozen=True)
class UserFile:
    """A dataset of text lines and the zero-based position of its user field."""

    dataset: Dataset
    user_field: int = 0
    strip_quotes: bool = False

    def __post_init__(self):
        if self.user_field < 0:
            raise ConfigurationError("fields are counted from 0")

    def read(self, spark: SparkSession, data: Locations) -> DataFrame:
        """Read ``line_id``, ``user_no`` (null if empty or missing) and the raw ``line``."""
        field = extract_field(F.col("line"), self.user_field)
        user = empty_to_null(remove_quotes(field) if self.strip_quotes else field)
        lines = with_column_no_pushdown(self.dataset.read(spark, data), "user_no", user)
        return lines.select("line_id", "user_no", "line")


CANDIDATE_FILE = UserFile(CANDIDATE_LINES)
LABEL_FILE = UserFile(LABEL_LINES, STANDARD_LABEL_LAYOUT.device_field)
ORDER_FILE = UserFile(ORDER_LINES, STANDARD_ORDER_LAYOUT.user_field, strip_quotes=True)


def read_user_file(
    spark: SparkSession, location: str, user_field: int = 0, strip_quotes: bool = False
) -> DataFrame:
    """Apply ``UserFile.read`` to a file, directory or glob that is not a predefined dataset."""
    user_file = UserFile(Dataset("file", LINE_SCHEMA), user_field, strip_quotes)
    return user_file.read(spark, {"file": location})
