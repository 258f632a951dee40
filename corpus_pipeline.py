"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Quality filtering runs first so that a low-quality document is never the copy that deduplication
retains. Line deduplication runs before near-duplicate detection so that shared boilerplate does not
make distinct documents look similar.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from orderloom.cli import main
from orderloom.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_contaminated),
    ("sentencepiece", stages.encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all pipeline stages on the documents in a data directory.

    If ``output`` is set, each stage's result is persisted there so that a rerun can resume.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output)


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
