"""PII detection with weak supervision (Dawid and Skene, 1979; Ratner et al., 2017), in native Spark SQL.

1. Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
2. Spark counts each combination of votes and span features across the corpus. There are at most a few
   thousand combinations, regardless of corpus size.
3. Expectation-maximisation (EM) uses those counts to estimate how each labeler votes on PII and non-PII
   candidates, without labelled data, and assigns every combination a soft label.
4. A logistic regression span classifier is trained on the soft labels and applied as a SQL expression.

No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bidsift.functions.sql import double
from bidsift.llm.fitting import fit_logistic, sigmoid
from bidsift.llm.pii_labelers import PII_DETECTORS, SPAN_FEATURES, PiiDetector
from bidsift.llm.spans import let, prefix_scan

LABELERS = ("regex", "gazetteer", "context")

# Prior pseudo-counts for the votes -1, 0 and 1 per class (non-PII, PII), and for the classes themselves.
# They keep the model close to a majority vote on a small corpus and prevent label switching.
_PRIOR_VOTES = np.array([[10.0, 8.0, 2.0], [2.0, 8.0, 10.0]])
_PRIOR_CLASSES = np.array([12.0, 8.0])

_MAX_EM_ITERATIONS = 200
_EM_TOLERANCE = 1e-6
_PENALTY = 0.01
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the PII class prior and each labeler's per-class probabilities of voting -1, 0 and 1."""

    real_share: float
    reliabilities: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM, weighting each row of `votes` by its number of candidates in `counts`."""
        one_hot_votes = np.eye(3)[votes + 1]

        def m_step(expected_counts: np.ndarray) -> LabelModel:
            vote_counts = (
                np.einsum("rc,rlv->lcv", expected_counts, one_hot_votes) + _PRIOR_VOTES
            )
            class_counts = expected_counts.sum(axis=0) + _PRIOR_CLASSES
            return cls(
                class_counts[1] / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )

        model = m_step(np.zeros((len(votes), 2)))
        for _ in range(_MAX_EM_ITERATIONS):
            pii_probs = model.posterior(votes)
            model = m_step(
                np.column_stack([1 - pii_probs, pii_probs]) * counts[:, None]
            )
            if (
                np.abs(model.posterior(votes) - pii_probs).max(initial=0)
                < _EM_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each row of votes."""
        log_ratios = np.log(self.reliabilities[:, 1] / self.reliabilities[:, 0])
        log_odds = log_ratios[np.arange(votes.shape[1]), votes + 1].sum(axis=1)
        return sigmoid(log_odds + np.log(self.real_share / (1 - self.real_share)))


@dataclass(frozen=True)
class PiiClassifier:
    """PII span classifier with a label model and logistic regression weights per detector name."""

    label_models: Mapping[str, LabelModel]
    weights: Mapping[str, np.ndarray]
    finders: Sequence[PiiDetector] = PII_DETECTORS

    @classmethod
    def fit(
        cls, documents: DataFrame, detectors: Sequence[PiiDetector] = PII_DETECTORS
    ) -> PiiClassifier:
        """Fit on all candidates in the corpus. A detector with no candidates falls back to the priors."""
        candidates = documents.selectExpr(f"inline({_candidates_expr(detectors)})")
        combinations = sorted(
            candidates.groupBy("finder", "votes", "traits").count().collect()
        )
        fits = {
            detector.name: _fit_detector(
                [row for row in combinations if row.finder == index]
            )
            for index, detector in enumerate(detectors)
        }
        return cls(
            {name: fit[0] for name, fit in fits.items()},
            {name: fit[1] for name, fit in fits.items()},
            detectors,
        )

    def scan(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add a `spans` column with all base matches and any other candidates scoring above `min_score`.

        Non-base candidates also need at least one positive vote. Null or empty text yields no spans.
        Rows are scored independently.
        """
        weight_arrays = ", ".join(
            f"array({', '.join(map(double, self.weights[detector.name]))})"
            for detector in self.finders
        )
        features = "concat(array(1), transform(c.votes, v -> int(v > 0)), transform(c.votes, v -> int(v < 0)), c.traits)"
        terms = f"zip_with({features}, array({weight_arrays})[c.finder], (x, weight) -> x * weight)"
        score = (
            f"1 / (1 + exp(-aggregate({terms}, 0D, (margin, term) -> margin + term)))"
        )
        fields = f"c.start, c.finder, c.end, c.is_base, array_max(c.votes) > 0 AS is_backed, {score} AS score"
        scored = f"transform({_candidates_expr(self.finders)}, c -> struct({fields}))"
        accepted = f"sort_array(filter({scored}, s -> s.is_base OR s.is_backed AND s.score > {double(min_score)}))"
        kinds = ", ".join(f"'{detector.kind}'" for detector in self.finders)
        span = f"struct(s.start, s.end, array({kinds})[s.finder] AS kind, s.is_base, s.score)"
        return documents.withColumn(
            "spans", F.expr(f"transform({accepted}, s -> {span})")
        )


def _fit_detector(combinations: list[Row]) -> tuple[LabelModel, np.ndarray]:
    votes = np.array([row.votes for row in combinations], int).reshape(
        -1, len(LABELERS)
    )
    span_features = np.array([row.traits for row in combinations], int).reshape(
        -1, len(SPAN_FEATURES)
    )
    counts = np.array([row["count"] for row in combinations], float)
    label_model = LabelModel.fit(votes, counts)

    # Add one synthetic candidate per possible vote combination so the classifier also learns unseen ones.
    vote_grid = np.indices([3] * len(LABELERS)).reshape(len(LABELERS), -1).T - 1
    votes = np.vstack([votes, vote_grid])
    counts = np.append(counts, np.ones(len(vote_grid)))
    span_features = np.vstack(
        [span_features, np.zeros((len(vote_grid), len(SPAN_FEATURES)))]
    )
    features = np.column_stack(
        [np.ones(len(votes)), votes > 0, votes < 0, span_features]
    )
    return label_model, fit_logistic(
        features, label_model.posterior(votes), counts, _PENALTY
    )


def _candidates_expr(detectors: Sequence[PiiDetector]) -> str:
    """Build SQL for all candidates in `text`, each with its detector index, offsets, votes and span features."""
    span_features = ", ".join(f"int({feature})" for feature in SPAN_FEATURES.values())
    candidate_exprs = []
    for index, detector in enumerate(detectors):
        votes = f"array({detector.regex_vote}, {detector.gazetteer_vote}, {detector.context_vote})"
        scoring_fields = f"{detector.base} AS is_base, {votes} AS votes, array({span_features}) AS traits"
        fields = f"{index} AS finder, c.start, c.end, {scoring_fields}"
        candidate_exprs.append(
            f"if({detector.hint}, transform({_regex_matches_expr(detector.pattern)}, c -> struct({fields})), array())"
        )
    return f"""coalesce({let("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(candidate_exprs)})")}, array())"""


def _regex_matches_expr(pattern: str) -> str:
    """Build SQL for the regex matches in `text`, with offsets from a cumulative sum of match and gap lengths."""
    end_offsets = prefix_scan(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "try_add"
    )
    fields = (
        "stop - length(hits[i]) AS start, stop AS end, hits[i] AS value, "
        f"lower(substr(gaps[i], -{_CONTEXT_CHARS})) AS before, lower(substr(gaps[i + 1], 1, {_CONTEXT_CHARS})) AS after"
    )
    spans = let(
        "gaps",
        f"split(text, r'{pattern}')",
        f"transform({end_offsets}, (stop, i) -> struct({fields}))",
    )
    return let(
        "hits",
        f"regexp_extract_all(text, r'{pattern}', 0)",
        f"if(size(hits) > 0, {spans}, array())",
    )
