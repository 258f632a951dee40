"""Column expressions for comma-separated text.

Values are always compared as exact strings, with no trimming, case folding or numeric parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","

_MAX_FIELDS = 1 << 30


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing ``Column`` inputs through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_present(value: Column | str) -> Column:
    """Return true if the value is neither null nor empty. Whitespace counts as present."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def empty_to_null(value: Column | str) -> Column:
    """Convert empty strings to null so that missing values have a single representation."""
    return F.nullif(value, F.lit(""))


def remove_quotes(line: Column | str) -> Column:
    """Remove all double quotes from a line."""
    return F.replace(line, F.lit('"'))


def strip_trailing_separators(line: Column | str) -> Column:
    """Remove trailing empty fields from a line."""
    return F.rtrim(line, F.lit(SEPARATOR))


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving empty ones."""
    return F.split(line, SEPARATOR)


def tail_fields(line: Column | str) -> Column:
    """Return all fields except the first, preserving empty ones."""
    return F.slice(split_fields(line), 2, _MAX_FIELDS)


def first_field(line: Column | str) -> Column:
    """Return the text before the first comma, or the whole line if it has none."""
    return F.substring_index(line, SEPARATOR, 1)


def after_first_field(line: Column | str) -> Column:
    """Return the rest of the line, starting at and including the first comma."""
    return F.substr(line, F.length(first_field(line)) + 1)


def extract_field(line: Column | str, index: int) -> Column:
    """Extract one possibly empty field without splitting the line; null if out of range."""
    if index == 0:
        return first_field(line)
    has_field = F.octet_length(
        F.substring_index(line, SEPARATOR, index)
    ) < F.octet_length(line)
    prefix = F.substring_index(line, SEPARATOR, index + 1)
    return F.when(has_field, F.substring_index(prefix, SEPARATOR, -1))


def field_at(fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return empty_to_null(F.get(fields, index))
