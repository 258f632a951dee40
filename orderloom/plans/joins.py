"""Skew-safe joins between a large table and a lookup table.

One reseller account or best seller can account for a third of all rows, and a plain shuffle join
sends all of them to one task. Spark's adaptive skew handling does not apply when a side of the
join is an aggregate on the join key, which is the usual case here. So the strategy is explicit:

* a lookup table that passes the size check is broadcast, and the large table is not shuffled;
* otherwise hot keys are detected from a sample, their rows are distributed across several salts,
  and their lookup rows are replicated once per salt.

Sampling affects only the partitioning, never the join result. It reads just the key column of a
stored table, so a large table that is expensive to compute is materialized first. Callers can pass
precomputed row counts per key to skip both materialization and sampling. A streaming DataFrame
cannot be sampled; join its micro-batches instead.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.inspection import is_simple_scan
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.plans.shapes import explode_salts, deterministic_salt
from orderloom.plans.sizing import (
    fits_broadcast,
    fits_vector_broadcast,
    get_hot_key_threshold,
    is_estimated_small,
    get_shuffle_partitions,
)

# Caps the broadcast list of hot keys. A key that is not on the list is joined unsalted; it holds
# at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 32_768

_SAMPLED_ROWS_PER_SALT = 100
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class LookupJoiner:
    """Joins one table with any number of lookup tables, detecting its hot keys at most once.

    Shuffle joins use ``n_tasks`` partitions if given, and the session configuration otherwise.
    ``key_counts`` holds ``n_rows`` per join key; keys that are not hot may be omitted.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        n_tasks: int | None = None,
        key_counts: DataFrame | None = None,
    ):
        self._rows = df
        self._n_tasks = n_tasks
        self._key_counts = key_counts
        self._keys = [on] if isinstance(on, str) else list(on)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with a table that has one or a few rows per key. Left-side columns come first."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
        strategy = _choose_shuffle_strategy(lookup)
        if fits_broadcast(lookup):
            joined = self._rows.join(F.broadcast(lookup), self._keys, how)
        elif is_estimated_small(self._rows):
            joined = self._shuffle_join(self._rows, lookup, self._keys, how, strategy)
        elif self._hot_keys.n_rows:
            joined = self._salted_join(lookup, how, strategy)
        else:
            joined = self._shuffle_join(
                self._stored_rows, lookup, self._keys, how, strategy
            )
        left_columns = self._rows.columns
        return joined.select(
            *left_columns,
            *(name for name in joined.columns if name not in left_columns),
        )

    @cached_property
    def _stored_rows(self) -> DataFrame:
        should_materialize = self._key_counts is None and not is_simple_scan(self._rows)
        return materialize(self._rows) if should_materialize else self._rows

    @cached_property
    def _hot_keys(self) -> ScratchTable:
        """Salt count per hot key, materialized so both sides and all retries see the same sample."""
        rows_per_salt = get_hot_key_threshold(self._rows.sparkSession)
        if self._key_counts is None:
            fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
            salt_counts = (
                self._stored_rows.select(*self._keys)
                .sample(fraction=fraction, seed=0)
                .groupBy(*self._keys)
                .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts"))
            )
        else:
            n_salts = F.ceil(F.col("n_rows") / rows_per_salt)
            salt_counts = self._key_counts.select(*self._keys, n_salts.alias("_salts"))
        return ScratchTable(
            salt_counts.filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Use null-safe equality: null keys match nothing in the join but can still cause skew.
        aliases = [f"_hot_{key}" for key in self._keys]
        hot_keys = self._hot_keys.rows.toDF(*aliases, "_salts")
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self._keys, aliases)
        ]
        n_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))
        joined = df.join(F.broadcast(hot_keys), join_condition, "left")
        return joined.withColumn("_salts", n_salts).drop(*aliases)

    def _salted_join(self, lookup: DataFrame, how: str, strategy: str) -> DataFrame:
        # In a materialized copy, the row index distinguishes duplicates and is stable on retry.
        row_index = (
            0 if self._stored_rows is self._rows else F.col("_metadata.row_index")
        )
        salted = self._stored_rows.withColumn(
            "_salt", deterministic_salt(self._rows).bitwiseXOR(row_index)
        )
        salted = self._with_salt_count(salted).withColumn(
            "_salt", F.pmod("_salt", "_salts")
        )
        exploded_salts = explode_salts("_salts")
        replicated_lookup = (
            self._with_salt_count(lookup)
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        joined = self._shuffle_join(
            salted, replicated_lookup, [*self._keys, "_salt"], how, strategy
        )
        return joined.drop("_salt", "_salts")

    def _shuffle_join(
        self, df: DataFrame, lookup: DataFrame, keys: list[str], how: str, strategy: str
    ) -> DataFrame:
        if self._n_tasks:
            df, lookup = (
                side.repartition(self._n_tasks, *keys) for side in (df, lookup)
            )
        return df.join(lookup.hint(strategy), keys, how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    n_tasks: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``df.join(lookup, on, how)``, handling skew from hot keys in ``df``."""
    return LookupJoiner(df, on, n_tasks, key_counts).join(lookup, how)


def join_vectors(df: DataFrame, vectors: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join with ``vectors``, by broadcast if they fit and by ``join_lookup`` otherwise."""
    if not fits_vector_broadcast(vectors):
        return join_lookup(df, vectors, on)
    added_columns = (name for name in vectors.columns if name not in df.columns)
    return df.join(F.broadcast(vectors), on).select(*df.columns, *added_columns)


def with_shuffle_join_hint(lookup: DataFrame) -> DataFrame:
    """Add a shuffle join hint so that Spark does not broadcast ``lookup`` based on file size."""
    return lookup.hint(_choose_shuffle_strategy(lookup))


def _choose_shuffle_strategy(lookup: DataFrame) -> str:
    """Prefer a hash join, which avoids sorting, if each lookup partition fits in task memory."""
    n_partitions = get_shuffle_partitions(lookup.sparkSession)
    return "shuffle_hash" if is_estimated_small(lookup, n_partitions) else "merge"
