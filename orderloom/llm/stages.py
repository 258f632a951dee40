"""Corpus pipeline stages, from raw documents to token ids.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns, whatever their names. Null, empty, long and duplicate rows are handled
by the underlying operator, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.filesystem import Location
from orderloom.llm.corpus import document_operator, read_documents, read_table
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.piece_coding import encode_pieces
from orderloom.llm.quality_classifier import drop_rejected
from orderloom.llm.resources import load_piece_model, train_quality_model
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.output import Output
from orderloom.plans.scratch import ScratchTable

Stage = Callable[[SparkSession, DataFrame, Location], DataFrame]


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, data: Location
) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the data directory's labels."""
    return drop_rejected(docs, train_quality_model(spark, data))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data: Location
) -> DataFrame:
    """Keep each duplicate line only in its first document. Other documents may end up empty."""
    return _drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data: Location
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data: Location
) -> DataFrame:
    """Drop documents that contain a passage from the data directory's benchmark."""
    return drop_contaminated(docs, read_table(spark, data, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, data: Location) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids``."""
    return encode_pieces(docs, load_piece_model())


def run_stages(
    spark: SparkSession,
    data: Location,
    stages: Sequence[tuple[str, Stage]],
    output: Location | None = None,
) -> DataFrame:
    """Run the stages on the data directory's documents, checkpointing each result to Parquet.

    If ``output`` is set, each result is persisted there under its stage name, and a rerun resumes
    from the first incomplete stage. Otherwise, each table is dropped once the next is written.
    """
    docs = read_documents(spark, data)
    if output is not None:
        writer, can_skip = Output(spark, output), True
        for name, stage in stages:
            can_skip = can_skip and filesystem.is_complete(spark, writer.path(name))
            if can_skip:
                docs = spark.read.parquet(writer.path(name))
            else:
                docs = writer.store(name, stage(spark, docs, data))
        return docs

    previous_checkpoint = None
    for _, stage in stages:
        checkpoint = ScratchTable(stage(spark, docs, data))
        if previous_checkpoint:
            previous_checkpoint.drop()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


@document_operator
def _drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    return dedup_lines(docs).select(*docs.columns)
