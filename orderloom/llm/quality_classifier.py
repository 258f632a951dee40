"""A supervised document quality classifier: a linear SVM over naive Bayes features (NBSVM).

Training uses a bounded sample, whose ids are broadcast and whose n-grams are extracted on the
executors. Scoring takes a single pass. Document text is therefore never shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_operator, apply_text_kernel
from orderloom.llm.kernels.ngrams import (
    FEATURE_TYPE,
    LinearModel,
    packed_ngram_sets,
    scores,
)
from orderloom.llm.svm import allocate_rows, fit_calibrated
from orderloom.plans.scratch import ScratchTable
from orderloom.plans.shapes import with_column_no_pushdown

THRESHOLD = 0.3
MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_NGRAMS = 12_000_000


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_docs: int = MAX_TRAINING_DOCS,
    max_ngrams: int = MAX_TRAINING_NGRAMS,
    cost: float = 1.0,
) -> LinearModel:
    """Train a binary classifier on the full texts, joined to ``labels`` on ``doc_id``.

    Sampling is hash-based, so it does not depend on row order. The sample is limited to
    ``max_docs`` documents and a total of ``max_ngrams`` distinct n-grams of four bytes each.

    Labels that are null, not 0 or 1, conflicting, or have no matching document are ignored.
    Duplicate rows count once, and null text is treated as empty. With fewer than two classes, the
    model scores every text with the smoothed positive rate, which is 0.5 if there are no labels.
    """
    valid_labels_df = (
        labels.filter(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    examples_table = ScratchTable(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("lot"),
            "label",
            apply_text_kernel(packed_ngram_sets, "binary").alias("ngrams"),
        )
        .withColumn(
            "n_ngrams", (F.length("ngrams") / FEATURE_TYPE.itemsize).cast("int")
        )
    )
    try:
        ngrams, is_positive = _collect_training_sample(
            examples_table.rows, max_docs, max_ngrams
        )
    finally:
        examples_table.drop()
    return fit_calibrated(ngrams, is_positive, cost)


@document_operator
def score_documents(
    docs: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the full text, so duplicate rows and rows with a null id are scored
    like any other. Null text is scored as the empty string.
    """
    scored_df = with_column_no_pushdown(
        docs, "score", apply_text_kernel(scores, "double", model=model)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


@document_operator
def drop_rejected(
    docs: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents for which ``score_documents`` predicts 1."""
    return (
        score_documents(docs, model, threshold)
        .filter("predicted = 1")
        .select(*docs.columns)
    )


def _collect_training_sample(
    examples_df: DataFrame, max_docs: int, max_ngrams: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the n-grams and labels of distinct examples to the driver.

    Examples are taken in ascending order of their sampling hash (``lot``), up to the ``max_docs``
    and ``max_ngrams`` limits.
    """
    key_cols = ["lot", "label", "n_ngrams"]
    keys = examples_df.select(key_cols).distinct().orderBy(key_cols).take(max_docs)
    keys = keys[
        : np.searchsorted(
            np.cumsum([row.n_ngrams for row in keys]), max_ngrams, "right"
        )
    ]
    ngrams_by_key = dict(
        zip(keys, allocate_rows([row.n_ngrams for row in keys], FEATURE_TYPE))
    )
    sample_df = examples_df.filter(
        F.col("lot") <= keys[-1].lot if keys else F.lit(False)
    ).distinct()
    # Fetch one partition at a time so that Spark never holds a second full copy of the sample.
    for *key, packed_ngrams in sample_df.select(*key_cols, "ngrams").toLocalIterator():
        ngrams_by_key[tuple(key)][:] = np.frombuffer(packed_ngrams, FEATURE_TYPE)
    return list(ngrams_by_key.values()), np.array(
        [row.label == 1 for row in keys], bool
    )
