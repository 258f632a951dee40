"""For every user vector, the product vectors with the largest inner product.

The products are clustered into cells. A user first searches the likeliest cells, which gives a
floor: their k-th best score so far. They then search every other cell whose bound on the score is
above that floor. No skipped product could have entered the list, so the result is exact at any
size. How much is skipped depends on how well the products cluster.

Cells that together pass the size check are sent to the users, who are then shuffled only once.
Otherwise each user is sent to the cells that they search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.functions.vectors import dot, vector_mean, squared_distance
from orderloom.kernels import search
from orderloom.operators.clustering import with_cluster
from orderloom.plans.joins import with_shuffle_join_hint, join_lookup, join_vectors
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.plans.shapes import explode_salts, hash_salt
from orderloom.plans.sizing import (
    fits_vector_broadcast,
    materialize_if_large,
    get_shuffle_partitions,
)

_MATCH_SCHEMA = "user_no string, product_code string, score double"
_BLOCK_KEY = ("cell", "part")
_CLUSTERING_ITERATIONS = 5


@dataclass(frozen=True)
class SearchLimits:
    """How the work is cut up. None of these changes a result.

    There are at most ``max_cells``, whose centres go to every task. A task searches a part of a
    cell of about ``matrix_rows`` vectors at most, for about ``users_per_task`` users at most.
    """

    products_per_cell: int = 256
    max_cells: int = 16_384
    matrix_rows: int = 16_384
    users_per_task: int = 20_000


DEFAULT_SEARCH_LIMITS = SearchLimits()


def retrieve_top_unseen(
    users: DataFrame,
    products: DataFrame,
    pairs: DataFrame,
    k: int,
    limits: SearchLimits = DEFAULT_SEARCH_LIMITS,
) -> DataFrame:
    """Per user, the ``k`` best products that are not among their distinct ``pairs``.

    ``users`` has ``user_no`` and ``vector``; ``products`` has ``product_code`` and ``vector``.
    Returns ``user_no``, ``product_code``, ``score`` and ``rank``.
    """

    def best(matches: DataFrame) -> DataFrame:
        return top_k_per_group(
            matches, ["user_no"], [F.desc("score"), "product_code"], k
        )

    catalogue = ScratchTable(products.select("product_code", "vector"))
    if not catalogue.n_rows:
        return best(users.sparkSession.createDataFrame([], _MATCH_SCHEMA))
    index = _IVFIndex(catalogue, pairs, limits)
    if fits_vector_broadcast(catalogue.rows):
        return index.search_by_broadcast(users, k)
    n_owned = index.owned.groupBy("user_no").agg(
        F.sum(F.size("owned")).alias("n_owned")
    )
    likeliest = index.cells_by(search.likeliest_cells, F.zeroifnull("n_owned") + k)
    sized = users.select("user_no", "vector").join(n_owned, "user_no", "left")
    queries = materialize(sized.select("user_no", "vector", likeliest.alias("cells")))
    found = materialize(
        best(index.search(queries.withColumn("floor", F.lit(-math.inf)), k))
    )

    floors = found.filter(F.col("rank") == k).select(
        "user_no", F.col("score").alias("floor")
    )
    floored = queries.join(floors, "user_no", "left").fillna(-math.inf, "floor")
    others = F.array_except(
        index.cells_by(search.possible_cells, F.col("floor")), "cells"
    )
    open_queries = materialize(floored.withColumn("cells", others))
    return best(found.drop("rank").union(index.search(open_queries, k)))


class _IVFIndex:
    """The products in cells, a large cell in parts, and what each user owns in each part."""

    def __init__(self, catalogue: ScratchTable, pairs: DataFrame, limits: SearchLimits):
        self._limits, self._pairs = limits, pairs
        n_cells = min(
            math.ceil(catalogue.n_rows / limits.products_per_cell), limits.max_cells
        )
        clustered = with_cluster(
            catalogue.rows, "vector", n_cells, "cell", _CLUSTERING_ITERATIONS
        )
        clustered = materialize(clustered)
        size = len(catalogue.rows.first().vector)
        n_parts = F.ceil(F.count("*") / limits.matrix_rows).alias("n_parts")
        centres = clustered.groupBy("cell").agg(
            vector_mean("vector", size).alias("centre"), n_parts
        )
        members = join_lookup(clustered, materialize_if_large(centres), "cell")
        part = hash_salt("product_code", "n_parts")
        self._products = materialize(members.withColumn("part", part))

        cells = self._products.groupBy("cell", "centre", "n_parts").agg(
            F.count("*").alias("n_members"),
            F.sqrt(F.max(squared_distance("vector", "centre"))).alias("radius"),
            F.sqrt(F.max(dot("vector", "vector", size))).alias("longest"),
        )
        self._cells = cells.toArrow()
        self._parts = pairs.sparkSession.createDataFrame(
            self._cells.select(["cell", "n_parts"])
        )

    @cached_property
    def owned(self) -> DataFrame:
        """Each user's ``owned`` codes in each part of a cell."""
        places = self._products.select("product_code", *_BLOCK_KEY)
        placed = join_lookup(self._pairs, places, "product_code").groupBy(
            "user_no", *_BLOCK_KEY
        )
        return materialize(placed.agg(F.collect_list("product_code").alias("owned")))

    def search_by_broadcast(self, users: DataFrame, k: int) -> DataFrame:
        """Each user's ``k`` best new products, ranked. The products must fit every task."""
        listed = join_vectors(
            self._pairs, self._products.select("product_code"), "product_code"
        )
        owned = listed.groupBy("user_no").agg(
            F.collect_list("product_code").alias("owned")
        )
        queries = users.select("user_no", "vector").join(
            with_shuffle_join_hint(owned), "user_no", "left"
        )
        products = self._products.select("product_code", "vector", "cell").toArrow()
        find = partial(search.search_cells, products=products, cells=self._cells, k=k)
        return queries.mapInArrow(find, f"{_MATCH_SCHEMA}, rank int")

    def cells_by(self, rule: Callable[..., pa.Array], value: Column) -> Column:
        """The cells that a rule of the search kernel picks for ``vector`` and a value."""
        cells = self._cells

        @F.arrow_udf("array<int>")
        def pick(vectors: pa.Array, values: pa.Array) -> pa.Array:
            return rule(vectors, values, cells)

        return pick("vector", value)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """In each part of a stored query's ``cells``, its ``k`` best new products above ``floor``.

        The users of a popular cell share it out among several tasks.
        """
        probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
        n_shards = F.ceil(F.count("*") / self._limits.users_per_task).alias("n_shards")
        # One row per cell, so ``max_cells`` bounds this broadcast.
        layout = F.broadcast(
            probes.groupBy("cell").agg(n_shards).join(self._parts, "cell")
        )
        by_part = probes.join(layout, "cell").withColumn(
            "part", explode_salts("n_parts")
        )
        users = by_part.join(self.owned, ["user_no", *_BLOCK_KEY], "left")
        products = self._products.select("product_code", "vector", *_BLOCK_KEY).join(
            layout, "cell"
        )

        def search_tile(some_users: pa.Table, block: pa.Table) -> pa.Table:
            matches = search.find_top_k_matches(some_users, block, k).drop_columns(
                "rank"
            )
            rows = pc.index_in(
                matches["user_no"], some_users["user_no"].combine_chunks()
            )
            return matches.filter(
                pc.greater(matches["score"], some_users["floor"].take(rows))
            )

        user_tiles = _group_by_tile(users, hash_salt("user_no", "n_shards"))
        product_tiles = _group_by_tile(products, explode_salts("n_shards"))
        return user_tiles.cogroup(product_tiles).applyInArrow(
            search_tile, _MATCH_SCHEMA
        )


def _group_by_tile(rows: DataFrame, shard: Column) -> GroupedData:
    tiled = rows.withColumn("shard", shard).withColumn(
        "tile", F.concat_ws("/", *_BLOCK_KEY, "shard")
    )
    tiled = tiled.drop(*_BLOCK_KEY, "shard", "n_shards", "n_parts")
    return tiled.repartition(get_shuffle_partitions(rows.sparkSession), "tile").groupBy(
        "tile"
    )
