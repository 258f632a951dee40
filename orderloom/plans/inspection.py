"""Helpers for inspecting a DataFrame's logical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

_CHEAP_PLAN_NODES = {"Project", "Filter", "Union", "LogicalRelation", "LocalRelation"}
_MAX_CHEAP_EXPRESSION_DEPTH = 2


def get_scan_locations(df: DataFrame) -> list[str]:
    """Return the root paths of all file-based relations that ``df`` reads."""
    plan = df._jdf.queryExecution().analyzed()
    return [
        path.toString()
        for query in (plan, *_iter_scala_seq(plan.subqueriesAll()))
        for leaf in _iter_scala_seq(query.collectLeaves())
        if _is_file_relation(leaf)
        for path in _iter_scala_seq(leaf.relation().location().rootPaths())
    ]


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a simple Parquet scan, so that a single column is cheap to read."""
    return _is_simple_plan(df._jdf.queryExecution().optimizedPlan())


def _is_simple_plan(step) -> bool:
    node_name = step.nodeName()
    if node_name == "LogicalRelation":
        return _is_file_relation(step) and step.relation().toString() == "parquet"
    if node_name == "Project" and any(
        column.height() > _MAX_CHEAP_EXPRESSION_DEPTH
        for column in _iter_scala_seq(step.projectList())
    ):
        return False
    return node_name in _CHEAP_PLAN_NODES and all(
        map(_is_simple_plan, _iter_scala_seq(step.children()))
    )


def _is_file_relation(leaf) -> bool:
    return (
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _iter_scala_seq(sequence) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))
