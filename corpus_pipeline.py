"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and
`benchmark` tables. All stages but the last only filter rows and preserve the input schema. Nulls, empty
tables and extra columns of any name are supported; each stage documents how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bidsift.llm.decontamination import drop_contaminated
from bidsift.llm.exact_dedup import drop_exact_duplicates
from bidsift.llm.mixing import MixPlan
from bidsift.llm.near_dedup import drop_near_duplicates
from bidsift.llm.quality import drop_low_quality
from bidsift.llm.queries import read_corpus_table, rotating_weights
from bidsift.session import build_session
from bidsift.sources.storage import resolve_output_dir
from bidsift.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality ranker rejects. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Null and blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Empty texts are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a shorter item in full.

    Empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the shuffled training mix, with one row per sampled copy of a document.

    A null source is treated as its own source, and texts with no words are excluded.
    """
    return MixPlan.plan(docs, rotating_weights).shuffled()


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each output is written under `folder` and read by the next stage."""
    folder = resolve_output_dir(spark, folder)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder that gets one table per stage; the last is the mix"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
