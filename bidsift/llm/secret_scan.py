"""Secret detection using fixed regex patterns and statistical randomness tests.

Each long token is interpreted in the smallest encoding whose alphabet covers it. The symbols of a generated
key should be uniform and independent. Chi-squared tests check uniformity, while a runs test and a
serial-correlation test check independence. Fisher's method combines the results into one p-value.

The Benjamini-Hochberg procedure then identifies the non-random tokens among the corpus's distinct tokens.
It is stratified by encoding and length bucket, since the tests gain power with length, and bounds the
fraction of real keys among the discarded tokens. The remaining tokens are reported as `random`.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.llm.spans import SPANS_TYPE
from bidsift.llm.text import map_texts

MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01

# Maps each base kind to (pattern, capture group, minimum length of that group).
_BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
BASE_KINDS = tuple(_BASE_RULES)

# Each encoding's alphabet, split into character classes. Ordered from smallest to largest alphabet.
_ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(char_classes))}
    for name, char_classes in _ENCODINGS.items()
}

# P-values are rounded up to log-scale bins, this many per decade, to bound the histogram size.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "is_base": pa.bool_(),
        "score": pa.float64(),
    }
)
_TESTED_TOKEN_TYPE = pa.struct(
    {"token": pa.string(), "stratum": pa.string(), "step": pa.int32()}
)


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers the token, or None if there is none.

    Letter-only tokens that are not hex are treated as base62. No encoding uses only letters, and the
    missing digits and missing letter case are what distinguish a long word from a key.
    """
    if token.isalpha() and token.lower().strip("abcdef"):
        return "base62"
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of the chi-squared distribution with `dof` degrees of freedom."""
    half_statistic = max(statistic, 1e-12) / 2
    powers = (dof % 2 / 2 + index for index in range(dof // 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_statistic)))


def uniformity_test(counts: Sequence[int], expected_probs: Sequence[float]) -> float:
    """Return the p-value of Pearson's chi-squared test of observed counts against expected probabilities."""
    total = sum(counts)
    statistic = (
        sum(count * count / prob for count, prob in zip(counts, expected_probs)) / total
        - total
    )
    return chi_squared_tail(statistic, len(counts) - 1)


def runs_test(values: Sequence[int], n_symbols: int) -> float:
    """Return the p-value of a runs test around the alphabet's midpoint. `n_symbols` must be even."""
    crossings = sum(
        (2 * prev < n_symbols) != (2 * curr < n_symbols)
        for prev, curr in pairwise(values)
    )
    n_pairs = len(values) - 1
    return chi_squared_tail((2 * crossings - n_pairs) ** 2 / n_pairs, 1)


def serial_correlation_test(values: Sequence[int], n_symbols: int) -> float:
    """Return the p-value of a lag-1 serial correlation test."""
    mean = (n_symbols - 1) / 2
    variance = (n_symbols**2 - 1) / 12
    products = (
        sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values)) / variance
    )
    return chi_squared_tail(products**2 / (len(values) - 1), 1)


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value of all tests: small for structured tokens, roughly uniform for random ones."""
    symbol_values = _SYMBOL_VALUES[encoding]
    char_classes = _ENCODINGS[encoding]
    values = [symbol_values[symbol] for symbol in token]
    counts = Counter(token)
    n_symbols = len(symbol_values)
    class_counts = [
        sum(counts[symbol] for symbol in counts if symbol in symbols)
        for symbols in char_classes
    ]
    p_values = (
        uniformity_test(
            [counts.get(symbol, 0) for symbol in symbol_values],
            [1 / n_symbols] * n_symbols,
        ),
        uniformity_test(
            class_counts, [len(symbols) / n_symbols for symbols in char_classes]
        ),
        runs_test(values, n_symbols),
        serial_correlation_test(values, n_symbols),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, _MIN_P_VALUE**2)) for p in p_values), 2 * len(p_values)
    )


def benjamini_hochberg_threshold(counts: Mapping[float, int], rate: float) -> float:
    """Return the largest p-value that Benjamini-Hochberg rejects, or 0 if none, given test counts per p-value."""
    total = sum(counts.values())
    rank = 0
    threshold = 0.0
    for p_value in sorted(counts):
        rank += counts[p_value]
        if p_value <= rate * rank / total:
            threshold = p_value
    return threshold


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with a p-value cutoff per encoding and length bucket. Tokens at or below it are non-random."""

    cutoffs: Mapping[str, float]
    min_length: int = MIN_TOKEN_LENGTH
    rate: float = FALSE_DISCOVERY_RATE

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        min_length: int = MIN_TOKEN_LENGTH,
        rate: float = FALSE_DISCOVERY_RATE,
    ) -> SecretScanner:
        """Fit the cutoffs on the distinct tokens in the corpus."""

        def score_tokens(texts: pa.Array) -> pa.Array:
            tokens_by_row = [set() for _ in range(len(texts))]
            for row, match, stratum, p_value in _iter_token_p_values(texts, min_length):
                tokens_by_row[row].add(
                    (
                        match[0],
                        stratum,
                        math.floor(
                            -_STEPS_PER_DECADE * math.log10(max(p_value, _MIN_P_VALUE))
                        ),
                    )
                )
            return pa.array(map(list, tokens_by_row), pa.list_(_TESTED_TOKEN_TYPE))

        tokens = map_texts(
            score_tokens, "array<struct<token: string, stratum: string, step: int>>"
        )
        tokens_df = documents.select(tokens.alias("tokens")).select(F.inline("tokens"))
        counts_df = tokens_df.groupBy("stratum", "step").agg(
            F.count_distinct(F.xxhash64("token"))
        )
        histograms = defaultdict(dict)
        for stratum, step, count in counts_df.collect():
            histograms[stratum][10 ** (-step / _STEPS_PER_DECADE)] = count
        cutoffs = {
            stratum: benjamini_hochberg_threshold(counts, rate)
            for stratum, counts in histograms.items()
        }
        return cls(cutoffs, min_length, rate)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a `spans` column with all base matches and any random tokens they do not fully cover.

        A random token's score is its p-value. Null or empty text yields no spans. Tokens in a stratum
        not seen during fitting are tested without multiple-testing correction.
        """
        return documents.withColumn("spans", map_texts(self._spans, SPANS_TYPE))

    def _spans(self, texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        coverage_masks: dict[int, np.ndarray] = {}
        for kind, (pattern, group, min_length) in _BASE_RULES.items():
            for row, match in _iter_regex_matches(texts, pattern):
                if len(match[group]) >= min_length:
                    spans[row].append((*match.span(), kind, True, 1.0))
                    if row not in coverage_masks:
                        coverage_masks[row] = np.zeros(len(match.string), bool)
                    coverage_masks[row][match.start() : match.end()] = True
        for row, match, stratum, p_value in _iter_token_p_values(
            texts, self.min_length
        ):
            is_covered = (
                row in coverage_masks
                and coverage_masks[row][match.start() : match.end()].all()
            )
            if p_value > self.cutoffs.get(stratum, self.rate) and not is_covered:
                spans[row].append((*match.span(), "random", False, p_value))
        return pa.array(
            [sorted(row_spans, key=lambda span: span[0]) for row_spans in spans],
            pa.list_(_SPAN_TYPE),
        )


def _iter_regex_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match, prefiltering texts with Arrow's faster regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _iter_token_p_values(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[int, re.Match, str, float]]:
    """Yield (row index, match, stratum, p-value) for every long token. Length buckets grow by a factor of sqrt(2)."""
    for row, match in _iter_regex_matches(texts, f"[A-Za-z0-9+/_-]{{{min_length},}}"):
        if encoding := infer_encoding(token := match[0]):
            yield row, match, f"{encoding}/{math.floor(2 * math.log2(len(token)))}", randomness_p_value(
                token, encoding
            )
