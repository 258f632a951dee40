"""Look up every element of an array column, preserving element order.

The looked-up values can be many times larger than their keys, so the goal is not to shuffle them.
A lookup table that passes the broadcast size check is sent to every task as a scalar subquery and
probed row by row, with no shuffle. A larger one is joined on the exploded elements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import materialize, materialize_ordered
from orderloom.plans.shapes import with_column_no_pushdown
from orderloom.plans.sizing import fits_broadcast, fits_vector_broadcast

_N_BUCKETS = 4096

# The scalar subquery's value is copied several times while it is built.
_N_COPIES = 4


def look_up_array_elements(
    df: DataFrame, keys_col: str, lookup: DataFrame, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``found``: the ``lookup`` value for each element of the array ``keys_col``, or null.

    ``lookup`` has two columns, a unique key and its value. If ``df`` is already sorted by the
    ``sorted_by`` columns, the result keeps that order and can be reread without another shuffle.
    """
    lookup = lookup.toDF("_key", "_value")
    if fits_broadcast(lookup) or fits_vector_broadcast(lookup, _N_COPIES):
        return _look_up_by_broadcast(df, keys_col, lookup)
    joined = _look_up_by_join(df, keys_col, lookup)
    return materialize_ordered(joined.orderBy(*sorted_by)) if sorted_by else joined


def _look_up_by_broadcast(
    df: DataFrame, keys_col: str, small_lookup: DataFrame
) -> DataFrame:
    """Hash-bucket the table into small maps and probe those, as Spark scans a map linearly."""
    entries = small_lookup.select(
        _bucket(F.col("_key")).alias("id"), F.struct("*").alias("entry")
    )
    buckets = (
        df.sparkSession.range(_N_BUCKETS)
        .select("id")
        .unionByName(entries, allowMissingColumns=True)
        .coalesce(1)
        .groupBy("id")
        .agg(F.collect_list("entry").alias("entries"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "entries"))).alias("buckets"))
        .select(
            F.transform("buckets", lambda bucket: F.map_from_entries(bucket["entries"]))
        )
        .scalar()
    )
    values = F.transform(
        keys_col, lambda key: F.try_element_at(F.get("_buckets", _bucket(key)), key)
    )
    # A lambda cannot contain a subquery, so bind it to a column first. Spark collapses the two
    # projections; with any operator between them it would copy the whole table into every row.
    probed = df.withColumn("_buckets", buckets).select(
        *df.columns, values.alias("found")
    )
    return with_column_no_pushdown(probed, "found", F.col("found"))


def _bucket(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(_N_BUCKETS))


def _look_up_by_join(df: DataFrame, keys_col: str, lookup: DataFrame) -> DataFrame:
    with_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded = with_ids.select("_row", F.posexplode(keys_col).alias("_slot", "_key"))
    ordered_values = F.sort_array(F.collect_list(F.struct("_slot", "_value"))).getField(
        "_value"
    )
    values_by_row = (
        join_lookup(exploded, lookup, "_key", "left")
        .groupBy("_row")
        .agg(ordered_values.alias("found"))
    )
    joined = with_ids.join(values_by_row, "_row", "left").drop("_row")
    return joined.withColumn("found", F.coalesce("found", F.array()))
