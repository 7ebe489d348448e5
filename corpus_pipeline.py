"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the columns
of ``docs``. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import (
    decontamination,
    jobs,
    language_id,
    near_duplicates,
    packing,
    substring_dedup,
    tables,
)
from logtally.session import build_session
from logtally.sources.scratch import materialize, release


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on ``lang``; drop texts that are null, lack letters or match none."""
    return language_id.filter_by_language_score(docs, language_id.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return near_duplicates.dedupe_documents(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, recompute ``n_chars``, and drop documents left empty."""
    return substring_dedup.dedupe_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ids."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the assembled sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--cores", help='run on this machine, with so many cores or "*"'
    )
    args = parser.parse_args(argv)
    segments_df = run(build_session("corpus pipeline", args.cores), args.input)
    packing.assemble_sequences(segments_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
