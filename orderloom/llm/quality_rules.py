"""Unsupervised quality rules based on a text's divergence from per-language profiles.

Natural prose has a stable distribution of character classes and common words. All-caps text,
symbol noise, keyword lists and menus do not. Each text is scored by its Jensen-Shannon distance
to the nearest language profile, so an incorrect language tag does not penalise it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_operator, apply_text_kernel
from orderloom.llm.kernels.histograms import (
    CHAR_CLASSES,
    LanguageProfile,
    corpus_counts,
    measure,
)
from orderloom.plans.ordering import top_k_per_group

N_COMMON_WORDS = 24
MIN_REFERENCE_WORDS = 1_000
MAX_LANGUAGES = 256

_METRIC_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    Short texts diverge from any distribution because of sampling noise, so each distance check is
    skipped below its minimum length. Above it, the threshold is relaxed by ``noise_allowance``
    times the expected divergence of a sample of that length drawn from the reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.25
    min_chars_to_judge: int = 80
    min_words_to_judge: int = 30
    noise_allowance: float = 1.5


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = N_COMMON_WORDS,
    min_words: int = MIN_REFERENCE_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageProfile]:
    """Build a profile from exact counts for each ``lang`` with at least ``min_words`` words.

    A null ``lang`` is treated as its own language, as is the whole table if the column is missing.
    Word frequency ties are broken alphabetically. Only the ``max_languages`` largest languages are
    collected; texts in other languages are scored against the nearest collected profile.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    counts = (
        docs.select(lang.cast("string").alias("lang"), "text")
        .mapInArrow(corpus_counts, "lang string, kind string, item string, n bigint")
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
    )
    n_items = max(n_common_words, len(CHAR_CLASSES))
    languages = (
        top_k_per_group(counts, ["lang", "kind"], [F.desc("n"), "item"], n_items)
        .groupBy("lang")
        .agg(
            F.max(F.when(F.col("kind") == "total", F.col("n"))).alias("n_words"),
            F.sort_array(F.collect_list(F.struct("rank", "kind", "item", "n"))).alias(
                "items"
            ),
        )
        .filter(F.col("n_words") >= max(1, min_words))
    )
    top_languages = languages.orderBy(F.desc("n_words"), "lang").limit(max_languages)
    return [
        _to_language_profile(row, n_common_words) for row in top_languages.collect()
    ]


@document_operator
def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated 8-grams). Texts that are too short or too repetitive fail the base rules. The rest
    are kept unless their ``char_distance`` or ``word_distance`` to the ``nearest_lang`` profile
    exceeds the threshold.

    Null or empty texts get zero counts and null distances, and are rejected. If ``references`` is
    empty, the distances are null and only the base rules apply. Each row is evaluated independently
    on its full text, regardless of its id or any duplicates.
    """
    metrics = apply_text_kernel(measure, _METRIC_COLUMNS, references=list(references))
    with_metrics = docs.select("*", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_word_bins = max(
        (len(reference.word_counts) for reference in references), default=1
    )

    def is_outlier(
        distance_col: str, threshold: float, n_samples: Column, n_bins: int
    ) -> Column:
        expected_noise = F.try_divide(
            F.lit((n_bins - 1) / (8 * math.log(2))), n_samples
        )
        exceeds = (
            F.col(distance_col) ** 2
            > threshold**2 + limits.noise_allowance * expected_noise
        )
        return F.coalesce(exceeds, F.lit(False))

    char_outlier = is_outlier(
        "char_distance", limits.max_char_distance, n_chars, len(CHAR_CLASSES)
    )
    word_outlier = is_outlier(
        "word_distance", limits.max_word_distance, n_words, n_word_bins
    )
    diverges = ((n_chars >= limits.min_chars_to_judge) & char_outlier) | (
        (n_words >= limits.min_words_to_judge) & word_outlier
    )
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    )


def _to_language_profile(row: Row, n_common_words: int) -> LanguageProfile:
    char_counts = {
        entry.item: entry.n for entry in row["items"] if entry.kind == "char"
    }
    common_words = [entry for entry in row["items"] if entry.kind == "word"][
        :n_common_words
    ]
    word_counts = [entry.n for entry in common_words]
    return LanguageProfile(
        row.lang,
        [char_counts[name] for name in CHAR_CLASSES],
        [entry.item for entry in common_words],
        [*word_counts, row.n_words - sum(word_counts)],
    )
