"""Clean, deduplicate and pack raw documents into training sequences.

    spark-submit --py-files clickmill.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory must contain `documents.parquet` and `labels.parquet`. See
`clickmill.llm.stages` for how each stage handles nulls, empty text, ties and duplicate rows. Every
stage reads the full text and returns empty output for empty input. Extra columns, regardless of
name, are preserved until the packing stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm import stages
from clickmill.llm.blocks import prompt_shuffle_cleanup
from clickmill.llm.packing import assemble_sequences
from clickmill.session import start_session
from clickmill.sources.scratch import materialize_and_clean_up

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("line_dedup", stages.dedup_lines),
    ("jaccard_join", stages.dedup_documents),
    ("substring_dedup", stages.dedup_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in `corpus_dir` and return the packed token chunks.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, read by the
    next stage, and cleaned up once that stage has written its own output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return stages.read_table(spark, corpus_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, name, lambda: stage(spark, run_stages(n_stages - 1), corpus_dir)
        )

    with prompt_shuffle_cleanup(spark):
        return run_stages(len(STAGES))


def main() -> None:
    """Write one row per training sequence to a new directory."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(start_session(), args.corpus)).write.parquet(args.out)


if __name__ == "__main__":
    main()
