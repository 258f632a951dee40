"""The best segmentation of words into pieces, as a relational lattice and a Viterbi fold.

Every substring up to the longest piece's length is joined to the piece table. The matches are the
edges of a word's lattice. They are grouped by word, and a higher-order aggregate relaxes them from
left to right, keeping the cheapest path to each position.

In a unigram model a path costs the sum of its pieces' negated log-probabilities. The scores of a
BPE model are merge priorities, and their sum means nothing. There a path's cost is the sorted list
of all merges that build its pieces. BPE always makes the earliest possible merge, so its result is
the path whose list is lexicographically smallest, and the same fold finds it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import all_matches, array_literal
from orderloom.llm.piece_model import PieceModel

# Viterbi over edges sorted by end and length. Every position has an edge of length 1, which sorts
# first and initialises its best path; longer edges replace it if they cost less. ``settled`` holds
# the best paths to earlier positions, most recent first, going back as far as the longest piece.
_VITERBI_SQL = """
    aggregate(
        edges,
        cast(struct(struct({no_cost}, array()), array())
             AS struct<best: {path}, settled: array<{path}>>),
        (state, edge) -> if(
            edge.length = 1,
            struct(
                struct({cost_by_character} AS cost, array_append(state.best.ids, edge.id) AS ids)
                    AS best,
                concat(array(state.best), slice(state.settled, 1, {reach})) AS settled),
            struct(
                least(
                    state.best,
                    struct({cost_by_piece} AS cost,
                           array_append(state.settled[edge.length - 1].ids, edge.id) AS ids))
                    AS best,
                state.settled AS settled)),
        state -> state.best.ids)
"""

_UNIGRAM_COSTS = {
    "path": "struct<cost: double, ids: array<int>>",
    "no_cost": "0",
    "cost_by_character": "state.best.cost + edge.cost",
    "cost_by_piece": "state.settled[edge.length - 1].cost + edge.cost",
}

# Every merge list ends with a max-bigint sentinel, so a path with an additional merge sorts first.
_BPE_COSTS = {
    "path": "struct<cost: array<bigint>, ids: array<int>>",
    "no_cost": f"array({2**63 - 1})",
    "cost_by_character": "state.best.cost",
    "cost_by_piece": """aggregate(
        edge.cost,
        state.settled[edge.length - 1].cost,
        (merges, merge) -> array_append(merges, merge + edge.end - edge.length),
        merges -> sort_array(merges))""",
}

# Added to a unigram model's maximum piece cost to get the cost of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


def segment_words(
    words_df: DataFrame, model: PieceModel, n_partitions: int
) -> DataFrame:
    """Return each distinct non-empty ``word`` with its piece ``ids``.

    Only the words are shuffled. Their edges, about twenty times as many, stay within the partition.
    """
    partitioned_df = (
        words_df.select("word")
        .filter(F.col("word") != "")
        .repartition(n_partitions, "word")
    )
    edge = F.expr("struct(end, length, id, cost)")
    lattices_df = (
        build_lattice_edges(partitioned_df.distinct(), model)
        .groupBy("word")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )
    costs = _BPE_COSTS if model.is_bpe else _UNIGRAM_COSTS
    viterbi = F.expr(_VITERBI_SQL.format(reach=model.longest_piece, **costs))
    paths_df = lattices_df.select("word", viterbi.alias("path"))
    return paths_df.select(
        "word", _expand_unknown_pieces(F.col("path"), model).alias("ids")
    )


def build_lattice_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return the ``end``, ``length``, ``id`` and ``cost`` of every piece within each ``word``.

    An out-of-vocabulary character also gets an edge, whose id is the negated ``end``.
    """
    pieces_df = words_df.sparkSession.createDataFrame(model.piece_table)
    end = F.col("end")
    length = F.col("length")
    max_length = F.lit(model.longest_piece)
    if model.is_bpe:
        unknown_cost = F.array()
    else:
        unknown_cost = F.lit(
            max(model.piece_table["cost"].to_pylist()) + _UNKNOWN_PENALTY
        )
    return (
        words_df.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.least(end, max_length))))
        .withColumn("piece", F.substr("word", end - length + 1, length))
        .join(F.broadcast(pieces_df), "piece", "left")
        .filter(F.isnotnull("id") | (length == 1))
        .withColumns(
            {"id": F.coalesce("id", -end), "cost": F.coalesce("cost", unknown_cost)}
        )
    )


def _expand_unknown_pieces(path: Column, model: PieceModel) -> Column:
    def get_fallback_ids(position: Column) -> Column:
        if not model.byte_ids:
            return F.array(F.lit(model.unknown_id))
        byte_ids = array_literal(model.byte_ids, "int")
        hex_pairs = all_matches(F.hex(F.substr("word", position, F.lit(1))), "..")
        return F.transform(
            hex_pairs, lambda pair: byte_ids[F.conv(pair, 16, 10).cast("int")]
        )

    nested_ids = F.transform(
        path, lambda x: F.when(x < 0, get_fallback_ids(-x)).otherwise(F.array(x))
    )
    return F.when(F.array_min(path) < 0, F.flatten(nested_ids)).otherwise(path)
