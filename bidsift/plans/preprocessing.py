"""Preprocessing job that builds feature tables from raw requests.

The job writes the following to its output directory, with one `dataset=<name>` partition per dataset:

    enriched/          labelled and scoring requests with repaired labels and row-level features
    features/          all features for all requests
    variants/<name>/   the same rows with a single encoder and term weighting scheme

It also saves the fitted `FeatureState` to `state/`, and table shapes and label counts to `report/`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import HOLDOUT, LABELLED, SCORING, TRAIN
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.learning.tasks import FEATURE_COLUMNS, KEY_COLUMNS
from bidsift.operators.encoders import ENCODED_COLUMNS
from bidsift.operators.enrichment import enrich
from bidsift.operators.features import FeatureSettings, FeatureState
from bidsift.operators.labels import LabelRepair, union_datasets
from bidsift.operators.sampling import split_by_user, stratified_split
from bidsift.plans.inputs import Inputs
from bidsift.session import run_concurrently
from bidsift.sources.storage import list_names, write_json
from bidsift.sources.tables import (
    validate_overwrite_path,
    rebalance_if_underpartitioned,
    write_table,
)

log = logging.getLogger(__name__)

# Maps each variant name to (encoder column suffix, term value field).
VARIANTS = {
    "mee_tfidf": ("mee", "weight"),
    "mee_counts": ("mee", "n_occurrences"),
    "ce_tfidf": ("ce", "weight"),
    "ce_counts": ("ce", "n_occurrences"),
}
MODEL_VARIANT = "mee_tfidf"

# Each request is written up to six times, so use a codec that compresses better than Spark's default.
_WRITE_OPTIONS = {"compression": "zstd"}

# These columns are not needed for fitting once the row-level features have been derived.
_COLUMNS_TO_DROP = (
    "bidrequestip",
    "useragent",
    "url",
    "channeltype",
    "taxonomy",
    "code",
    "classification",
    "tax1",
)


def select_variant(features: DataFrame, name: str) -> DataFrame:
    """Keep only the variant's encoder columns and term value field, passing unrelated columns through."""
    encoder, value_field = VARIANTS[name]
    other_encoder = "ce" if encoder == "mee" else "mee"
    terms_expr = f"arrays_zip(terms.term, terms.term_rank, terms.{value_field})"
    return with_columns(features, terms=terms_expr).drop(
        *(f"{column}_{other_encoder}" for column in ENCODED_COLUMNS)
    )


@dataclass(frozen=True)
class FeatureTables:
    """The saved outputs of a preprocessing run."""

    path: str
    features: DataFrame
    state: FeatureState

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTables:
        """Load the outputs of a previous run."""
        return cls(
            path,
            spark.read.parquet(f"{path}/features"),
            FeatureState.load(spark, f"{path}/state"),
        )

    def variant(self, name: str, dataset: str) -> DataFrame:
        """Read one dataset partition of a saved variant."""
        return self.features.sparkSession.read.parquet(
            f"{self.path}/variants/{name}/dataset={dataset}"
        )


def write_enriched_snapshot(
    inputs: Inputs,
    path: str,
    settings: FeatureSettings = FeatureSettings(),
    without: Sequence[str] = (),
) -> DataFrame:
    """Write the enriched 'labelled' and 'scoring' datasets with a shared schema, as the input to all fitting."""

    def repair_labels() -> DataFrame:
        options = (settings.class_from_user_mode, settings.min_class_rows)
        return LabelRepair.fit(inputs.bid_requests, inputs.specialties, *options).apply(
            rebalance_if_underpartitioned(inputs.bid_requests)
        )

    parse_user_agents = partial(
        inputs.agent_rules.describe,
        union_datasets(inputs.bid_requests, inputs.scoring_requests),
    )
    _, labelled_df, user_agents = run_concurrently(
        inputs.spark, [inputs.check_ids, repair_labels, parse_user_agents]
    )
    enriched_df = enrich(
        union_datasets(
            labelled_df, rebalance_if_underpartitioned(inputs.scoring_requests)
        ),
        user_agents,
    ).drop(*without)
    run_concurrently(
        inputs.spark,
        [
            partial(_write_dataset, enriched_df, path, name)
            for name in (LABELLED, SCORING)
        ],
    )
    return (
        inputs.spark.read.schema(enriched_df.schema)
        .parquet(path)
        .select(*enriched_df.columns)
    )


def build_feature_tables(
    inputs: Inputs,
    path: str,
    settings: FeatureSettings = FeatureSettings(),
    variants: Sequence[str] = tuple(VARIANTS),
    with_holdout: bool = True,
) -> FeatureTables:
    """Run the preprocessing job, overwriting previous outputs.

    The feature state is fitted on 'train' and applied to 'train', 'holdout' and 'scoring'. Without a
    holdout (for final training), it is fitted on the full 'labelled' dataset. Variants from previous
    runs in the output directory are also rewritten to keep them consistent with the new state.
    """
    enriched_df = write_enriched_snapshot(inputs, f"{path}/enriched", settings)
    tables = _write_features(
        inputs, enriched_df, path, settings, with_holdout, lambda features: features
    )

    write_tasks = [partial(_write_report, inputs, tables.features, f"{path}/report")]
    for name in dict.fromkeys(
        [*variants, *(VARIANTS.keys() & list_names(inputs.spark, f"{path}/variants"))]
    ):
        variant_df = select_variant(tables.features, name)
        write_tasks.append(
            partial(
                _write_datasets,
                variant_df,
                f"{path}/variants/{name}",
                _get_dataset_names(with_holdout),
            )
        )
    run_concurrently(inputs.spark, write_tasks)
    return tables


def build_model_table(
    inputs: Inputs,
    path: str,
    settings: FeatureSettings = FeatureSettings(),
    with_holdout: bool = True,
) -> FeatureTables:
    """Run preprocessing, keeping only the model inputs: keys, labels, default features and term weights."""

    def select_model_columns(features: DataFrame) -> DataFrame:
        label_cols = ("is_hcp", "is_h", "taxonomy_pred")
        return select_variant(features, MODEL_VARIANT).select(
            *KEY_COLUMNS, *label_cols, *FEATURE_COLUMNS, "terms"
        )

    enriched_df = write_enriched_snapshot(
        inputs, f"{path}/enriched", settings, without=_COLUMNS_TO_DROP
    )
    return _write_features(
        inputs, enriched_df, path, settings, with_holdout, select_model_columns
    )


def _write_features(
    inputs: Inputs,
    enriched_df: DataFrame,
    path: str,
    settings: FeatureSettings,
    with_holdout: bool,
    select_columns: Callable[[DataFrame], DataFrame],
) -> FeatureTables:
    if with_holdout:
        split_fn = split_by_user if settings.split_by_user else stratified_split
        labelled_df = split_fn(
            enriched_df.filter(f"dataset = '{LABELLED}'"),
            share=settings.holdout_share,
            seed=settings.seed,
        )
        enriched_df = labelled_df.unionByName(
            enriched_df.filter(f"dataset = '{SCORING}'")
        )
    fit_filter = f"dataset = '{TRAIN if with_holdout else LABELLED}'"
    state, features = FeatureState.fit_transform(
        enriched_df, fit_filter, inputs.agent_rules, settings
    )
    log.info(
        "Fitted on %d rows with %d terms",
        state.level_stats.totals["n_rows"],
        state.vocabulary.n_terms,
    )

    output_df = select_columns(features)
    features_path = f"{path}/features"
    validate_overwrite_path(inputs.spark, features_path)
    write_task = partial(
        _write_datasets, output_df, features_path, _get_dataset_names(with_holdout)
    )
    run_concurrently(inputs.spark, [write_task, partial(state.save, f"{path}/state")])
    return FeatureTables(
        path,
        inputs.spark.read.schema(output_df.schema)
        .parquet(features_path)
        .select(*output_df.columns),
        state,
    )


def _get_dataset_names(with_holdout: bool) -> list[str]:
    return [TRAIN, HOLDOUT, SCORING] if with_holdout else [LABELLED, SCORING]


def _write_dataset(rows: DataFrame, path: str, dataset: str) -> None:
    """Write one dataset directly to its partition directory.

    When datasets are already read separately, this avoids the sort required by a partitioned write.
    """
    write_table(
        rows.filter(f"dataset = '{dataset}'").drop("dataset"),
        f"{path}/dataset={dataset}",
        **_WRITE_OPTIONS,
    )


def _write_datasets(rows: DataFrame, path: str, datasets: Sequence[str]) -> None:
    """Write each dataset partition separately, or overwrite the whole table if it has stale partitions."""
    spark = rows.sparkSession
    partitions = {f"dataset={dataset}": dataset for dataset in datasets}
    if any(
        name.startswith("dataset=") and name not in partitions
        for name in list_names(spark, path)
    ):
        write_table(rows, path, ["dataset"], **_WRITE_OPTIONS)
        datasets = [
            partitions[name] for name in partitions.keys() - list_names(spark, path)
        ]
    run_concurrently(
        spark, [partial(_write_dataset, rows, path, dataset) for dataset in datasets]
    )


def _write_report(inputs: Inputs, features: DataFrame, path: str) -> None:
    label_counts = features.groupBy("dataset", "is_h", "taxonomy_pred").agg(
        *aliased_columns(n_rows="count(*)")
    )
    dataset_sizes = (
        write_table(label_counts, f"{path}/labels")
        .groupBy("dataset")
        .sum("n_rows")
        .collect()
    )

    raw_tables = {
        "bid_requests": inputs.bid_requests,
        "scoring_requests": inputs.scoring_requests,
    }
    shapes = {
        name: {"n_rows": df.count(), "n_columns": len(df.columns)}
        for name, df in raw_tables.items()
    }
    shapes |= {
        dataset: {"n_rows": n_rows, "n_columns": len(features.columns)}
        for dataset, n_rows in dataset_sizes
    }
    write_json(inputs.spark, f"{path}/shapes.json", shapes)
    log.info("Table shapes: %s", shapes)
