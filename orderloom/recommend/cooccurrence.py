"""Exact top-k neighbours of each product by co-occurrence: the number of users who ordered both.

Counting product pairs with a self-join per basket works for typical users. It does not scale to a
reseller with a million products, whose basket alone yields half a trillion pairs. The widest
baskets therefore use bitmasks, which are also exact and need only a few rows per basket item:

* Each wide basket is assigned one bit, widest first, and each product gets a mask of the wide
  baskets that contain it. The co-occurrence count of two products in those baskets is the bit
  count of the AND of their masks, regardless of basket size.
* That leaves the neighbours that co-occur only in wide baskets. The count for two such products
  depends only on their mask prefixes, up to the bit of the narrowest wide basket they share.
  Products with the same prefix are interchangeable and ties are broken by smallest code, so only
  the first k + 1 codes of each prefix are candidate neighbours.
* A prefix with fewer set bits than the product's current k-th highest count cannot improve the
  result and is pruned. The rest are compared with their basket's prefixes in a blocked search,
  which stops early at the same bound.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.functions.bits import single_bit_mask, low_bits_mask
from orderloom.kernels.overlaps import find_top_k_overlaps
from orderloom.operators.history import count_products_per_user
from orderloom.operators.users import exclude_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import rank_globally, top_k_per_group
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.plans.shapes import explode_salts, hash_salt
from orderloom.plans.sizing import materialize_if_large, get_shuffle_partitions

# Baskets with more products than this are considered wide.
WIDE_BASKET_THRESHOLD = 128

_WORD_BITS = 64
_PREFIXES_PER_TASK = 4096
_CANDIDATE_WORDS_PER_TASK = 1 << 18

_LINK_KEY = ("product_code", "neighbour_code")
_NEIGHBOUR_RENAMES = {"product_code": "neighbour_code", "mask": "neighbour_mask"}


def find_wide_baskets(
    pairs: DataFrame, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the users with more than ``wide_basket`` products in the distinct ``pairs``.

    The result is materialized and includes ``n_products`` and ``n_slices``, the number of slices
    needed to split the basket down to that size.
    """
    wide_baskets = count_products_per_user(pairs).filter(
        F.col("n_products") > wide_basket
    )
    return materialize(
        wide_baskets.withColumn("n_slices", F.ceil(F.col("n_products") / wide_basket))
    )


def top_neighbours(pairs: DataFrame, wide_baskets: DataFrame, k: int) -> DataFrame:
    """Return each product's top ``k`` neighbours by shared users, breaking ties by smallest code.

    ``pairs`` must be distinct and is scanned several times. ``wide_baskets`` is the result of
    ``find_wide_baskets`` on it. Returns ``product_code``, ``neighbour_code``, ``n_shared`` and
    ``rank``.
    """
    bitmask_baskets = ScratchTable(_select_bitmask_baskets(wide_baskets))
    if not bitmask_baskets.n_rows:
        return _top_k_links(
            _symmetrize_links(_cooccurring_pairs(pairs, wide_baskets)), k
        )

    basket_items = join_lookup(pairs, bitmask_baskets.rows, "user_no").select(
        "product_code", "basket"
    )
    masks = materialize(
        _build_bitmasks(basket_items, math.ceil(bitmask_baskets.n_rows / _WORD_BITS))
    )
    remaining_pairs = join_lookup(
        exclude_users(pairs, bitmask_baskets.rows), masks, "product_code", "left"
    )
    cooccurrences = _cooccurring_pairs(remaining_pairs, wide_baskets)
    cooccurrences = cooccurrences.withColumn(
        "n_shared", F.col("n_shared") + F.zeroifnull(_count_shared_bits())
    )
    self_join_links = materialize(_top_k_links(_symmetrize_links(cooccurrences), k))

    lower_bounds = self_join_links.filter(F.col("rank") == k).selectExpr(
        "product_code", "n_shared AS floor"
    )
    products = masks.join(lower_bounds, "product_code", "left").fillna(1, "floor")
    basket_items = products.select("*", F.explode("baskets").alias("basket")).drop(
        "baskets"
    )
    bitmask_links = _links_by_bitmask(
        materialize(basket_items.withColumn("prefix", _mask_prefix())), k
    )

    # Both paths yield few links per product. Take the max, as self-join links have the full count.
    grouped_links = (
        self_join_links.drop("rank").unionByName(bitmask_links).groupBy(*_LINK_KEY)
    )
    return _top_k_links(grouped_links.agg(F.max("n_shared").alias("n_shared")), k)


def _select_bitmask_baskets(wide_baskets: DataFrame) -> DataFrame:
    """Select the users to encode in the masks, with a zero-based ``basket`` index, widest first.

    Each bit lengthens every mask, so a basket only gets one if its size exceeds its index.
    """
    ranked = rank_globally(wide_baskets, [F.desc("n_products"), "user_no"], "place")
    indexed = ranked.withColumn("basket", F.col("place") - 1)
    return indexed.filter(F.col("n_products") > F.col("basket")).select(
        "user_no", "basket"
    )


def _top_k_links(links: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        links, ["product_code"], [F.desc("n_shared"), "neighbour_code"], k
    )


def _cooccurring_pairs(pairs: DataFrame, wide_baskets: DataFrame) -> DataFrame:
    """Count co-occurrences once per unordered product pair, keeping the masks if present.

    Wide baskets that were not assigned a bit are salted to spread the self-join across tasks.
    Counts are partially aggregated on the map side, before they are shuffled.
    """
    sized_pairs = join_lookup(pairs, wide_baskets, "user_no", "left").fillna(
        {"n_slices": 1}
    )
    product_cols = [name for name in _NEIGHBOUR_RENAMES if name in pairs.columns]
    left = sized_pairs.select(
        "user_no", *product_cols, hash_salt("product_code", "n_slices").alias("slice")
    )
    right = sized_pairs.select(
        "user_no", *product_cols, explode_salts("n_slices").alias("slice")
    )
    return (
        left.join(right.withColumnsRenamed(_NEIGHBOUR_RENAMES), ["user_no", "slice"])
        .filter(F.col("product_code") < F.col("neighbour_code"))
        .groupBy(*product_cols, *(_NEIGHBOUR_RENAMES[name] for name in product_cols))
        .agg(F.count("*").alias("n_shared"))
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.select(
        F.stack(F.lit(2), *_LINK_KEY, *reversed(_LINK_KEY)).alias(*_LINK_KEY),
        "n_shared",
    )


def _build_bitmasks(basket_items: DataFrame, n_words: int) -> DataFrame:
    """Collect each product's wide ``baskets`` and encode them as a ``mask`` of 64-bit words."""

    def build_word(word_offset: Column) -> Column:
        word_baskets = F.filter(
            "baskets", lambda n: n.between(word_offset, word_offset + _WORD_BITS - 1)
        )
        return F.aggregate(
            word_baskets,
            F.lit(0).cast("bigint"),
            lambda acc, n: acc.bitwiseOR(single_bit_mask(n)),
        )

    word_offsets = F.sequence(
        F.lit(0), F.lit((n_words - 1) * _WORD_BITS), F.lit(_WORD_BITS)
    )
    product_baskets = basket_items.groupBy("product_code").agg(
        F.collect_list("basket").alias("baskets")
    )
    return product_baskets.withColumn("mask", F.transform(word_offsets, build_word))


def _mask_prefix() -> Column:
    """Return the prefix of ``mask`` up to and including the bit for ``basket``."""
    word_index = F.floor(F.col("basket") / _WORD_BITS).cast("int")
    bit_index = F.col("basket") % _WORD_BITS
    truncated_word = F.get("mask", word_index).bitwiseAND(low_bits_mask(bit_index))
    return F.array_append(F.slice("mask", 1, word_index), truncated_word)


def _bit_count(words: Column | str) -> Column:
    return F.aggregate(words, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def _count_shared_bits() -> Column:
    return _bit_count(
        F.zip_with("mask", "neighbour_mask", lambda a, b: a.bitwiseAND(b))
    )


def _links_by_bitmask(basket_items: DataFrame, k: int) -> DataFrame:
    """Find candidate top-``k`` links by mask overlap alone. ``n_shared`` is only that overlap."""
    eligible_items = basket_items.filter(_bit_count("prefix") >= F.col("floor"))
    queries = eligible_items.groupBy("basket", "prefix").agg(
        F.min("floor").alias("floor")
    )
    # Keep k + 1 throughout, since a product may match itself.
    top_per_prefix = top_k_per_group(
        basket_items, ["prefix"], ["product_code"], k + 1
    ).drop("floor", "rank")
    candidates = top_per_prefix.withColumnsRenamed(
        {**_NEIGHBOUR_RENAMES, "prefix": "rival_prefix"}
    )
    n_shards = F.ceil(F.count("*") / _PREFIXES_PER_TASK).alias("n_shards")
    n_parts = F.ceil(F.sum(F.size("neighbour_mask")) / _CANDIDATE_WORDS_PER_TASK).alias(
        "n_parts"
    )
    split_counts = queries.groupBy("basket").agg(n_shards), candidates.groupBy(
        "basket"
    ).agg(n_parts)
    tile_layout = materialize(split_counts[0].join(split_counts[1], "basket"))

    def search_tile(query_batch: pa.Table, candidate_batch: pa.Table) -> pa.Table:
        return find_top_k_overlaps(query_batch, candidate_batch, k + 1)

    query_salt = hash_salt("prefix", "n_shards")
    candidate_salt = hash_salt("neighbour_code", "n_parts")
    query_tiles = _group_by_tile(
        queries, tile_layout, query_salt, explode_salts("n_parts")
    )
    candidate_tiles = _group_by_tile(
        candidates, tile_layout, explode_salts("n_shards"), candidate_salt
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile,
        "neighbour_code string, neighbour_mask array<long>, prefix array<long>, overlap long",
    )
    top_matches = top_k_per_group(
        matches, ["prefix"], [F.desc("overlap"), "neighbour_code"], k + 1
    )
    neighbour = F.struct(*_NEIGHBOUR_RENAMES.values())
    neighbours_by_prefix = top_matches.groupBy("prefix").agg(
        F.collect_list(neighbour).alias("best")
    )
    return (
        join_lookup(
            eligible_items, materialize_if_large(neighbours_by_prefix), "prefix"
        )
        .select("product_code", "mask", F.inline("best"))
        .filter(F.col("product_code") != F.col("neighbour_code"))
        .select(*_LINK_KEY, _count_shared_bits().alias("n_shared"))
    )


def _group_by_tile(
    df: DataFrame, tile_layout: DataFrame, shard: Column, part: Column
) -> GroupedData:
    salted_df = (
        join_lookup(df, tile_layout, "basket")
        .withColumn("shard", shard)
        .withColumn("part", part)
    )
    tile_key = F.concat_ws("/", "basket", "shard", "part").alias("tile")
    tiled_df = salted_df.select(tile_key, *df.drop("basket").columns)
    return tiled_df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).groupBy("tile")
