"""Default tokenizer vocabularies and quality model for the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.llm.corpus import read_documents, read_table
from orderloom.llm.kernels.ngrams import LinearModel
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.quality_classifier import train_classifier

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

N_FOLDS = 5


def get_tokenizer_path(filename: str) -> Path:
    """Resolve a filename against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ConfigurationError(
            f"pass a tokenizer file or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, filename)


def load_piece_model(path: Location | None = None) -> PieceModel:
    """Load the SentencePiece model from ``path``, or the default model if no path is given."""
    return PieceModel.load(path or get_tokenizer_path(PIECE_MODEL_FILE))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: Location) -> LinearModel:
    """Train a classifier on the data directory's ``labels.quality``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_classifier(read_documents(spark, data_dir), labels)
