"""A DataFrame-backed Bloom filter that represents a user set in two bytes per user."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.bits import single_bit_mask
from orderloom.operators.users import MIN_ACTIVE_ROWS, active_users, rows_per_user
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import ScratchTable, frees_scratch
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.datasets import ORDER_RECORDS, TRAIN_ROWS, Locations

# Four users per 64-bit word and five bits per user give a false positive rate of about 0.5%.
_USERS_PER_WORD = 4
_BITS_PER_USER = 5


@frees_scratch
def approx_allow_list_filter(
    spark: SparkSession, data: Locations, *, min_rows: int = MIN_ACTIVE_ROWS
) -> DataFrame:
    """Pre-filter the order history with a Bloom filter of the active training users.

    Returns the order count per matching user, with a few false positives but no false negatives.
    """
    bloom_filter = UserFilter.of(active_users(TRAIN_ROWS.read(spark, data), min_rows))
    matched_orders = bloom_filter.keep_possible_members(
        ORDER_RECORDS.read(spark, data).select("user_no")
    )
    return rows_per_user(matched_orders).withColumnRenamed("n_rows", "n_orders")


@dataclass(frozen=True)
class UserFilter:
    """A blocked Bloom filter. A user's bits share one word, so a membership test is one lookup.

    The filter can still be broadcast when the user list itself is far too large. Once it exceeds
    the broadcast limit, it is joined like any other table.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, users: DataFrame) -> "UserFilter":
        """Build a Bloom filter from a set of users."""
        members = ScratchTable(users.select("user_no"))
        n_words = max(1, math.ceil(members.n_rows / _USERS_PER_WORD))
        by_word = members.rows.groupBy(_bloom_word_index(n_words).alias("_word"))
        return cls(
            materialize_if_large(
                by_word.agg(F.bit_or(_bloom_bitmask()).alias("_bits"))
            ),
            n_words,
        )

    def keep_possible_members(self, df: DataFrame) -> DataFrame:
        """Return all rows whose user matches the filter, including false positives."""
        indexed_df = df.withColumn("_word", _bloom_word_index(self.n_words))
        missing_bits = _bloom_bitmask().bitwiseAND(F.bitwise_not("_bits"))
        return (
            join_lookup(indexed_df, self.words, "_word")
            .filter(missing_bits == 0)
            .select(*df.columns)
        )


def _bloom_word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("user_no"), F.lit(n_words))


def _bloom_bitmask() -> Column:
    """Build a user's bitmask, using consecutive 6-bit slices of a second hash as bit positions."""
    digest = F.xxhash64(F.lit("bits"), "user_no")
    masks = (
        single_bit_mask(F.shiftright(digest, 6 * i).bitwiseAND(63))
        for i in range(_BITS_PER_USER)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
