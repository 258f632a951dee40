"""Bitmask expressions for small bitsets stored in a ``bigint``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_bit_mask(position: Column) -> Column:
    """Return a mask with only bit ``position`` (mod 64) set. ``F.shiftleft`` needs a literal."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def low_bits_mask(position: Column) -> Column:
    """Return a mask with bit ``position`` and all lower bits set."""
    all_bits = F.lit(-1).cast("bigint")
    return F.call_function("shiftrightunsigned", all_bits, (63 - position).cast("int"))
