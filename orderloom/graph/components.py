"""Connected components of the order graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.history import PAIR_KEY, identified
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import ScratchTable, frees_scratch, materialize
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.datasets import ORDER_RECORDS, Locations

_ITERATIONS_PER_HASH = 3


@frees_scratch
def order_graph_components(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the connected components of the user-product graph.

    Collaborative filtering cannot recommend across components. Each user is labeled with the
    smallest user number in their component, along with the component's user and product counts.
    """
    return user_components(
        identified(ORDER_RECORDS.read(spark, data)).select(*PAIR_KEY)
    )


def user_components(pairs: DataFrame) -> DataFrame:
    """Return ``user_no``, ``component``, ``n_users`` and ``n_products`` for each user in ``pairs``.

    Most nodes are users, so they are contracted first: each user is represented by one of their
    products (the anchor), which gets an edge to each of their other products. Iteration runs only
    on this much smaller product graph. ``pairs`` may contain duplicates and is scanned three times.
    """
    anchors = materialize(
        pairs.groupBy("user_no").agg(F.min("product_code").alias("node"))
    )
    edges = join_lookup(pairs, anchors, "user_no").select("node", "product_code")
    roots = find_roots(edges)

    anchor_stats = anchors.groupBy("node").agg(
        F.min("user_no").alias("first_user"), F.count("*").alias("n_anchored")
    )
    nodes = pairs.select(F.col("product_code").alias("node")).distinct()
    nodes = nodes.join(anchor_stats, "node", "left").withColumn("island", F.col("node"))
    nodes = materialize(_replace_with_roots(nodes, "island", roots))
    components = nodes.groupBy("island").agg(
        F.min("first_user").alias("component"),
        F.sum("n_anchored").alias("n_users"),
        F.count("*").alias("n_products"),
    )
    node_components = join_lookup(
        nodes.select("node", "island"), components, "island"
    ).drop("island")
    return join_lookup(anchors, materialize_if_large(node_components), "node").drop(
        "node"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    Nodes missing from the result are their own root. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node is merged into the node with the smallest hash in its neighbourhood.
    Each new hash seed shrinks the graph by a constant factor in expectation, so even a long path
    converges in O(log n) iterations. A seed is reused for several iterations so that a large
    component, now labeled by its minimum-hash node, keeps absorbing adjacent nodes.
    """
    graph = _build_simple_graph(edges.toDF("a", "b"))
    roots = graph.rows.toDF("node", "root").limit(0)
    mappings = []
    while graph.n_rows:
        seed = F.lit(len(mappings) // _ITERATIONS_PER_HASH)
        a_has_lower_hash = F.xxhash64("a", seed) < F.xxhash64("b", seed)
        candidates = graph.rows.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("near"),
        )
        min_hash_node = F.min_by("near", F.xxhash64("near", seed))
        mappings.append(
            materialize(candidates.groupBy("node").agg(min_hash_node.alias("root")))
        )
        contracted = _build_simple_graph(
            _replace_with_roots(
                _replace_with_roots(graph.rows, "a", mappings[-1]), "b", mappings[-1]
            )
        )
        graph.drop()
        graph = contracted

    for mapping in reversed(mappings):
        roots = materialize_if_large(_replace_with_roots(mapping, "root", roots))
    return roots


def _build_simple_graph(edges: DataFrame) -> ScratchTable:
    """Materialize the edges as an undirected graph without self-loops or duplicates."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return ScratchTable(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = join_lookup(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
