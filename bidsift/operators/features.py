"""Fitted feature state and the shared transform applied to every dataset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import HOLDOUT_FRACTION, SEED, UNKNOWN
from bidsift.functions.fields import bucket_by_list
from bidsift.functions.sql import add_codegen_barrier, with_columns
from bidsift.operators.agents import AGENT_FEATURES, AgentRule, AgentRules
from bidsift.operators.buckets import MIN_COUNTS, MIN_SHARES, LevelAllowlists
from bidsift.operators.encoders import (
    ENCODED_COLUMNS,
    encode_levels,
    encode_out_of_fold,
    fit_target_stats,
)
from bidsift.operators.enrichment import (
    OCTETS,
    enrich,
    with_normalized_keywords,
    with_postal_code,
)
from bidsift.operators.imputation import impute_mode
from bidsift.operators.keywords import Vocabulary, add_terms
from bidsift.operators.labels import MIN_CLASS_ROWS
from bidsift.operators.levels import LevelStats
from bidsift.operators.sampling import assign_hash_folds
from bidsift.session import run_concurrently
from bidsift.sources.storage import read_json, write_json


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for the preprocessing job.

    Attributes:
        class_from_user_mode: Label a request with its user's most frequent specialty instead of its own code.
        min_class_rows: Classes with fewer rows are merged into 'Others'.
        holdout_share: The fraction of labelled rows held out from all fitting.
        split_by_user: Keep each user in a single split, so that holdout scores reflect unseen users.
        seed: Random seed for the split.
        min_shares: Per column, the fraction of rows that a level must exceed to be kept.
        min_counts: Per column, the number of rows that a level must exceed to be kept.
        smoothing: The smoothing parameter `m` of the target encoding.
        encode_octets: If false, the encoding columns of the IP octets hold the raw octet values.
        encode_out_of_fold: Use out-of-fold target encodings for the training rows, to prevent
            target leakage.
    """

    class_from_user_mode: bool = False
    min_class_rows: int = MIN_CLASS_ROWS
    holdout_share: float = HOLDOUT_FRACTION
    split_by_user: bool = False
    seed: int = SEED
    min_shares: Mapping[str, float] = field(default_factory=MIN_SHARES.copy)
    min_counts: Mapping[str, int] = field(default_factory=MIN_COUNTS.copy)
    smoothing: float = 1.0
    encode_octets: bool = True
    encode_out_of_fold: bool = False

    @property
    def encoded_columns(self) -> list[str]:
        """The columns that get target and count encodings."""
        return [
            column
            for column in ENCODED_COLUMNS
            if self.encode_octets or column not in OCTETS
        ]


def fill_unknown(enriched: DataFrame) -> DataFrame:
    """Fill missing postal codes, user-agent features and sites with 'Unknown'."""
    return with_postal_code(enriched).fillna(UNKNOWN, [*AGENT_FEATURES, "base_path"])


def _fit_level_stats(
    enriched: DataFrame, settings: FeatureSettings
) -> tuple[LevelStats, LevelAllowlists]:
    columns = list(
        dict.fromkeys(
            ["devicetype", *settings.min_shares, *settings.min_counts, *ENCODED_COLUMNS]
        )
    )
    stats = fit_target_stats(fill_unknown(enriched), columns)
    return stats, LevelAllowlists.fit(stats, settings.min_shares, settings.min_counts)


@dataclass(frozen=True)
class FeatureState:
    """The fitted state needed to transform raw requests into features without refitting."""

    settings: FeatureSettings
    agent_rules: AgentRules
    level_stats: LevelStats
    keep_lists: LevelAllowlists
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, enriched: DataFrame, agent_rules: AgentRules, settings: FeatureSettings
    ) -> FeatureState:
        """Fit on enriched, labelled rows in two scans: one for the categorical columns and one for the keywords."""
        fit_tasks = [
            partial(_fit_level_stats, enriched, settings),
            partial(Vocabulary.fit, enriched, "term_rank"),
        ]
        level_state, vocabulary = run_concurrently(enriched.sparkSession, fit_tasks)
        return cls(settings, agent_rules, *level_state, vocabulary)

    @classmethod
    def fit_transform(
        cls,
        enriched: DataFrame,
        train_filter: str,
        agent_rules: AgentRules,
        settings: FeatureSettings,
    ) -> tuple[FeatureState, DataFrame]:
        """Fit on the enriched rows that match `train_filter`, then transform all rows."""
        fit_tasks = [
            partial(_fit_level_stats, enriched.filter(train_filter), settings),
            partial(Vocabulary.fit_and_weigh, enriched, train_filter, "term_rank"),
        ]
        level_state, (vocabulary, terms_by_text) = run_concurrently(
            enriched.sparkSession, fit_tasks
        )
        state = cls(settings, agent_rules, *level_state, vocabulary)
        features_df = state._with_level_features(enriched)
        if settings.encode_out_of_fold:
            train_df = assign_hash_folds(
                features_df.filter(train_filter), seed=settings.seed
            )
            encoded_df = encode_out_of_fold(
                train_df, settings.encoded_columns, m=settings.smoothing
            ).drop("cv_fold")
            features_df = encoded_df.unionByName(
                features_df.filter(f"NOT ({train_filter})")
            )
        return state, add_terms(features_df, terms_by_text)

    def featurize(self, requests_df: DataFrame) -> DataFrame:
        """Enrich raw requests, impute `devicetype` and add the buckets, both encodings and `terms`."""
        parse_agents = partial(self.agent_rules.describe, requests_df)
        compute_term_weights = partial(
            self.vocabulary.weigh, with_normalized_keywords(requests_df)
        )
        agent_features, terms_by_text = run_concurrently(
            requests_df.sparkSession, [parse_agents, compute_term_weights]
        )
        return add_terms(
            self._with_level_features(
                add_codegen_barrier(enrich(requests_df, agent_features))
            ),
            terms_by_text,
        )

    def _with_level_features(self, enriched: DataFrame) -> DataFrame:
        df = impute_mode(fill_unknown(enriched), self.level_stats, "devicetype")
        df = self.keep_lists.bucket(
            with_columns(df, platformtype_top=bucket_by_list("platformtype"))
        )
        encoded_columns = self.settings.encoded_columns
        df = add_codegen_barrier(
            encode_levels(
                add_codegen_barrier(df),
                self.level_stats,
                encoded_columns,
                self.settings.smoothing,
            )
        )
        passthrough_columns = [
            column for column in ENCODED_COLUMNS if column not in encoded_columns
        ]
        return with_columns(
            df,
            **{
                f"{column}_mee": f"CAST({column} AS DOUBLE)"
                for column in passthrough_columns
            },
            **{
                f"{column}_ce": f"CAST({column} AS BIGINT)"
                for column in passthrough_columns
            },
        )

    def save(self, path: str) -> None:
        """Save the state, overwriting any existing one."""
        spark = self.level_stats.table.sparkSession
        artifacts = {
            "level_stats": self.level_stats,
            "keep_lists": self.keep_lists,
            "vocabulary": self.vocabulary,
        }
        run_concurrently(
            spark,
            [
                partial(artifact.save, f"{path}/{name}")
                for name, artifact in artifacts.items()
            ],
        )
        rules = [rule._asdict() for rule in self.agent_rules.rules]
        write_json(
            spark,
            f"{path}/state.json",
            {"settings": asdict(self.settings), "agent_rules": rules},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Load a state written by `save`."""
        metadata = read_json(spark, f"{path}/state.json")
        return cls(
            FeatureSettings(**metadata["settings"]),
            AgentRules(AgentRule(**rule) for rule in metadata["agent_rules"]),
            LevelStats.load(spark, f"{path}/level_stats"),
            LevelAllowlists.load(spark, f"{path}/keep_lists"),
            Vocabulary.load(spark, f"{path}/vocabulary"),
        )
