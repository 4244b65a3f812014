"""Queries that apply each corpus operator to a full table in a data directory. Each takes `(spark, data_dir)`."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns
from bidsift.llm import pii_labelers, secret_scan
from bidsift.llm.decontamination import find_overlaps
from bidsift.llm.exact_dedup import find_exact_duplicates
from bidsift.llm.language import LanguageModel
from bidsift.llm.line_dedup import drop_similar_lines
from bidsift.llm.mixing import MixPlan, Source
from bidsift.llm.near_dedup import MinHashSettings, find_near_duplicates
from bidsift.llm.pii import PiiClassifier
from bidsift.llm.quality import PASS_SCORE, QualityRanker, features
from bidsift.llm.spans import span_summary_columns
from bidsift.llm.warc import read_archives, resolve_revisits, write_archives
from bidsift.sources.storage import checkpoint, resolve_output_dir
from bidsift.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a corpus table, or all columns by default."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the given fold, based on the CRC32 of `doc_id`. A null id yields null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report what each removed line matched."""
    deduplicated_df = drop_similar_lines(_read_documents(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "CAST(size(removed) AS LONG) AS n_removed", "removed", "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password assignments, access keys, hexadecimal keys and random tokens in each document."""
    documents = _read_documents(spark, data_dir)
    scanned_df = secret_scan.SecretScanner.fit(documents).scan(documents)
    return scanned_df.select("doc_id", *span_summary_columns(secret_scan.BASE_KINDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards for a mix 1.5 times the corpus size."""
    mix = MixPlan.plan(_read_documents(spark, data_dir, "source"), rotating_weights)
    shards_df = (
        mix.placements()
        .groupBy("serial")
        .agg(*aliased_columns(shards="sort_array(collect_list(shard))"))
    )
    sampling_cols = aliased_columns(
        taken="size * coalesce(array_size(shards), 0)",
        shards="coalesce(shards, array())",
    )
    return mix.rows.join(shards_df, "serial", "left").select(
        "doc_id", "size", "source_size", "target", *sampling_cols, "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers, and other PII in each document."""
    documents = _read_documents(spark, data_dir)
    return (
        PiiClassifier.fit(documents)
        .scan(documents)
        .select("doc_id", *span_summary_columns(pii_labelers.BASE_KINDS))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, with revisit records for duplicate payloads, and read the records back."""
    folder = resolve_output_dir(spark, folder)
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching benchmark items."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    metric_cols = aliased_columns(
        n_items="CAST(size(item_ids) AS LONG)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
        longest_match="coalesce(array_max(matches.n_words), 0L)",
    )
    return overlaps.select("doc_id", "n_words", "n_hit", *metric_cols, "matches")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir, "lang")
    held_out = _is_held_out(4, 2)
    predictions = LanguageModel.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on four-word shingles."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), MinHashSettings(shingle_words=4)
    )
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "component_size",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    features_df = checkpoint(
        _read_documents(spark, data_dir).select("doc_id", features())
    )
    held_out = _is_held_out(5, 0)
    ranker = QualityRanker.fit(
        features_df, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = features_df.select("doc_id", held_out, ranker.score())
    return scored_df.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicate_groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicate_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
