"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last return the columns of ``documents``.
Every stage reads text without truncation, passes through extra columns regardless of their names, and
returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.boilerplate import drop_boilerplate
from grantloom.llm.decontamination import drop_contaminated
from grantloom.llm.mixing import assign_cyclic_weights, mix_sources
from grantloom.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
    configure_arrow_batch_size,
)
from grantloom.llm.simhash import drop_near_duplicates
from grantloom.llm.toxicity import fit_toxicity
from grantloom.session import build_session
from grantloom.workspace import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity model on the labelled documents and drop those it classifies as toxic.

    Null text is scored as an empty string. IDs are only used to join labels, so identical texts get the same result.
    """
    configure_arrow_batch_size(spark)
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop documents left empty, and recompute ``n_chars``.

    A text duplicated across many sources keeps its body so that the next stage can retain one copy. Null and
    empty texts are kept, null counts as a distinct source, and duplicate rows are treated identically.
    """
    return drop_boilerplate(docs, spare_copies=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash cluster.

    Null and empty texts form one cluster. Exactly one row is kept when rows are duplicated or tie on ID.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 5, 2 and 1; add or replace ``copy_no``.

    Null text counts as zero words, and a null source sorts last. Duplicate rows count as separate documents.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
