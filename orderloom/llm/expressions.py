"""Column expressions for strings and arrays. All run in near-linear time in the input length."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.bits import single_bit_mask


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array literal in one call, whereas ``F.lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def all_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def located_matches(text: Column, pattern: str) -> Column:
    """Return ``all_matches`` as structs of ``value``, ``start``, ``end`` (0-based code points)."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            cumulative_sum(segment_lengths),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(all_matches(text, pattern), add_offsets)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the i-th match of a pattern with the i-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.array_join(segments, "")


def cumulative_sum(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, doubling the stride on each pass. A fold that appends would copy its
    array at every step.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = single_bit_mask(exponent).cast("int")
        return F.transform(
            acc, lambda x, i: F.when(i >= stride, x + acc[i - stride]).otherwise(x)
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(exponents, values.cast("array<int>"), scan_step)

    return let(numbers, scan)
