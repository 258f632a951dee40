"""Iterative algorithms on the bipartite user-product graph.

Each iteration is materialized to the shared scratch directory, which truncates the lineage and
limits recomputation after an executor failure to at most one iteration.
"""
