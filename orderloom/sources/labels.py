"""Parsers for the subscriber snapshot: unquoted lines of about 260 labels, keyed by device number."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.functions.text import (
    empty_to_null,
    field_at,
    extract_field,
    split_fields,
)
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.plans.sizing import ensure_parallelism

SNAPSHOT_MONTH_FIELD = 0

# Zero-based positions of the 35 labels used as recommender features, in model input order.
MODEL_FEATURE_FIELDS = (
    229,
    18,
    205,
    19,
    41,
    126,
    43,
    36,
    35,
    156,
    202,
    23,
    44,
    258,
    158,
    199,
    21,
    201,
    243,
    203,
    148,
    247,
    115,
    34,
    209,
    51,
    14,
    38,
    16,
    20,
    212,
    118,
    17,
    15,
    25,
)


@dataclass(frozen=True)
class LabelLayout:
    """Zero-based positions of the device number and the features to select."""

    device_field: int = 50
    feature_fields: tuple[int, ...] = MODEL_FEATURE_FIELDS

    def __post_init__(self):
        if not self.feature_fields or min(self.device_field, *self.feature_fields) < 0:
            raise ConfigurationError(
                f"name at least one feature, by positions from 0: {self}"
            )


STANDARD_LABEL_LAYOUT = LabelLayout()


def extract_device_number(layout: LabelLayout = STANDARD_LABEL_LAYOUT) -> Column:
    """Extract the device number from ``line`` without splitting all fields; null if missing."""
    return empty_to_null(extract_field("line", layout.device_field))


def filter_lines_with_device(
    lines: DataFrame, layout: LabelLayout = STANDARD_LABEL_LAYOUT
) -> DataFrame:
    """Return the unsplit lines that have a device number, adding it as ``user_no``."""
    return with_column_no_pushdown(
        lines, "user_no", extract_device_number(layout)
    ).dropna(subset="user_no")


def parse_labels(
    lines: DataFrame, layout: LabelLayout = STANDARD_LABEL_LAYOUT
) -> DataFrame:
    """Return ``line_id``, ``device_no`` and ``features`` for each line with a device number.

    Features that are empty or past the end of the line become null elements.
    """
    features = F.array(
        *(field_at("fields", position) for position in layout.feature_fields)
    )
    labels = with_column_no_pushdown(
        ensure_parallelism(lines), "fields", split_fields("line")
    ).select(
        "line_id",
        field_at("fields", layout.device_field).alias("device_no"),
        features.alias("features"),
    )
    return labels.filter(F.col("device_no").isNotNull())


def explode_fields(lines: DataFrame) -> DataFrame:
    """Explode to one row per field, replacing ``line`` with ``field_no`` and ``value``."""
    other_columns = [name for name in lines.columns if name != "line"]
    return lines.select(
        *other_columns, F.posexplode(split_fields("line")).alias("field_no", "value")
    )


def is_label_field(layout: LabelLayout = STANDARD_LABEL_LAYOUT) -> Column:
    """Return whether ``field_no`` refers to a label rather than the month or device number."""
    return ~F.col("field_no").isin(SNAPSHOT_MONTH_FIELD, layout.device_field)
