"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one linear classifier over hashed byte n-grams predicts each bit.
N-grams are counted per language over all labelled documents. A bit's weights are a linear combination
of the per-language log-frequencies, fitted by logistic regression on a bounded sample.

Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword with the lowest loss,
weighting each bit by its accuracy for that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.llm.fitting import distributed_bincount, fit_logistic
from bidsift.llm.rows import unpack_rows
from bidsift.llm.text import (
    CHUNK_BYTES,
    map_texts,
    matrix_to_list_array,
    pack_texts,
    iter_row_chunks,
    to_struct_array,
    list_array_to_matrix,
)
from bidsift.sources.storage import collect_bounded

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
_NUM_HASH_BUCKETS = 2**_HASH_BITS

# Added to a text's byte length when averaging scores, so that short texts get low confidence.
_SMOOTHING_BYTES = 20
# Shrink frequencies towards the mean over all languages to avoid favouring languages with few texts.
_SHRINKAGE = 0.01
_PENALTY = 0.1

_MAX_EXHAUSTIVE_LANGUAGES = 6
_NUM_RANDOM_CODEBOOKS = 200


def build_codewords(n_languages: int) -> np.ndarray:
    """Return a codebook with one row of -1 and 1 values per language.

    Use an exhaustive code for few languages. Otherwise, pick the random code with the largest minimum distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (split_masks >> np.arange(n_languages)[:, None] & 1) - 1

    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_NUM_RANDOM_CODEBOOKS)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def decode(
    margins: np.ndarray, codebook: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Convert each row of bit margins to language probabilities using each codeword's weighted logistic loss."""
    weights = accuracies / accuracies.mean(axis=1, keepdims=True)
    losses = (
        np.logaddexp(0, -margins) @ (weights * (codebook > 0)).T
        + np.logaddexp(0, margins) @ (weights * (codebook < 0)).T
    )
    # Scale the losses, since two codewords differ in about half their bits and those bits are redundant.
    likelihoods = np.exp(
        (losses.min(axis=1, keepdims=True) - losses) / math.ceil(codebook.shape[1] / 2)
    )
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding the codebook, each bit's n-gram weights and each bit's accuracy per language."""

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
        """Fit on the rows with a non-null `lang` and at least one letter in `text`.

        The per-bit coefficients are fitted on at most `sample_rows` rows, sampled evenly across languages.
        """
        labelled_df = documents.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        labelled_df = labelled_df.selectExpr(
            "make_valid_utf8(text) AS text", "CAST(lang AS STRING) AS lang"
        )
        doc_counts = dict(
            sorted(
                collect_bounded(
                    labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
                )
            )
        )
        languages = list(doc_counts) or [UNDETERMINED]
        indexed_df = labelled_df.withColumn(
            "lang", F.array_position(F.lit(languages), F.col("lang")) - 1
        )

        profiles = _build_language_profiles(indexed_df, len(languages))
        profile_scores, labels = _sample_profile_scores(
            indexed_df, profiles, list(doc_counts.values()) or [1], sample_rows
        )
        codebook = build_codewords(len(languages))
        sample_weights = np.ones(len(labels))
        coefficients = np.column_stack(
            [
                fit_logistic(profile_scores, bits[labels] > 0, sample_weights, _PENALTY)
                for bits in codebook.T
            ]
        )

        is_correct = profile_scores @ coefficients * codebook[labels] > 0
        one_hot_labels = np.eye(len(languages))[labels].T
        accuracies = (one_hot_labels @ is_correct + 1) / (
            one_hot_labels.sum(axis=1, keepdims=True) + 2
        )
        return cls(
            languages, codebook, profiles @ coefficients.astype(np.float32), accuracies
        )

    def predict(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add `lang_pred`, its probability `score` and `ambiguous`, based only on each row's full text.

        A text is ambiguous if its top two probabilities differ by less than `min_score_gap`. Ties are broken
        by language name. Null texts and texts without letters get `und` with score 0, as do all texts
        if the model was fitted without any languages.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        languages = np.array(self.languages)
        codebook = self.code
        accuracies = self.accuracies

        def predict_batch(texts: pa.Array) -> pa.Array:
            probabilities = decode(
                _mean_ngram_weights(texts, broadcast_weights.value),
                codebook,
                accuracies,
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = np.where(
                has_letter, languages[probabilities.argmax(axis=1)], UNDETERMINED
            )
            second_score, top_score = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
                :, -2:
            ].T * (predictions != UNDETERMINED)
            is_ambiguous = top_score - second_score < min_score_gap
            return to_struct_array(
                lang_pred=pa.array(predictions.tolist()),
                score=top_score.copy(),
                ambiguous=is_ambiguous,
            )

        prediction_col = map_texts(
            predict_batch, "lang_pred string, score double, ambiguous boolean"
        )
        predictions_df = documents.select(
            F.struct("*").alias("row"), prediction_col.alias("found")
        )
        return unpack_rows(
            predictions_df,
            **{
                name: F.col(f"found.{name}")
                for name in ("lang_pred", "score", "ambiguous")
            },
        )


def _iter_ngrams(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """Hash the byte n-grams of lowercased texts in chunks of at most `chunk_bytes`.

    Yields the slice of texts that overlap a chunk, their offsets in it, and for each n-gram length the
    hash bucket of the n-gram starting at each byte. N-grams never extend past the end of a line.
    """
    data, offsets = pack_texts(pc.utf8_lower(texts))
    padded = np.frombuffer(data + bytes(_MAX_NGRAM_LENGTH), np.uint8)
    for start in range(0, len(data), chunk_bytes):
        stop = min(start + chunk_bytes, len(data))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        hashes = np.zeros(stop - start, np.uint32)
        within_line = np.ones(stop - start, bool)
        buckets_by_length = []
        for shift in range(_MAX_NGRAM_LENGTH):
            next_bytes = padded[start + shift : stop + shift]
            hashes = (hashes + next_bytes * within_line + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            within_line &= next_bytes != ord("\n")
            buckets_by_length.append(
                (hashes >> np.uint32(32 - _HASH_BITS)).astype(np.int64)
            )
        yield slice(first, last), np.clip(
            offsets[first : last + 1], start, stop
        ) - start, buckets_by_length


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum each text's n-gram weights per column of `weights` and divide by the text's smoothed byte length."""
    sums = np.zeros((len(texts), weights.shape[1]))
    lengths = np.full(len(texts), _SMOOTHING_BYTES)
    for text_slice, offsets, buckets_by_length in _iter_ngrams(
        texts, CHUNK_BYTES // (4 * weights.shape[1])
    ):
        byte_weights = sum(
            weights.take(buckets, axis=0) for buckets in buckets_by_length
        )
        sums[text_slice] += np.add.reduceat(
            byte_weights, offsets[:-1], dtype=np.float64
        )
        lengths[text_slice] += np.diff(offsets)
    return sums / lengths[:, None]


def _build_language_profiles(indexed_df: DataFrame, n_languages: int) -> np.ndarray:
    """Return each hash bucket's log-frequency per language, mean-centred across languages."""

    def get_bin_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_row_chunks([batch], "text"):
            for text_slice, offsets, buckets_by_length in _iter_ngrams(
                chunk["text"], CHUNK_BYTES // 8
            ):
                language_offsets = np.repeat(
                    chunk["lang"].to_numpy()[text_slice] * _NUM_HASH_BUCKETS,
                    np.diff(offsets),
                )
                yield from (language_offsets + buckets for buckets in buckets_by_length)

    counts = (
        distributed_bincount(
            indexed_df, get_bin_indices, n_languages * _NUM_HASH_BUCKETS
        )
        .reshape(n_languages, _NUM_HASH_BUCKETS)
        .astype(np.float32)
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequency_floor = 1 / max(counts.sum() / n_languages, 1)
    log_frequencies = np.log(
        frequencies + _SHRINKAGE * frequencies.mean(axis=0) + frequency_floor
    )
    return np.ascontiguousarray(
        (log_frequencies - log_frequencies.mean(axis=0)).T, np.float32
    )


def _sample_profile_scores(
    indexed_df: DataFrame, profiles: np.ndarray, doc_counts: list[int], sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score a deduplicated, stratified sample against each language profile and return the scores and labels."""
    broadcast_profiles = indexed_df.sparkSession.sparkContext.broadcast(profiles)
    scores_col = map_texts(
        lambda texts: matrix_to_list_array(
            _mean_ngram_weights(texts, broadcast_profiles.value)
        ),
        "array<double>",
    )
    # Keys are uniform from 0 to the language's document count, so one threshold samples about as many rows of each.
    sample_key = (
        F.pmod(F.xxhash64("text"), F.lit(2**52))
        / 2**52
        * F.get(F.lit(doc_counts), F.col("lang").cast("int"))
    )
    sampled_df = indexed_df.withColumn("draw", sample_key).filter(
        F.col("draw") < sample_rows / len(doc_counts)
    )
    scored_df = sampled_df.select(
        "draw", "lang", scores_col.alias("fits")
    ).dropDuplicates(["draw", "lang"])
    table = scored_df.orderBy("draw", "lang").limit(sample_rows).toArrow()
    return (
        list_array_to_matrix(table["fits"], len(doc_counts)),
        table["lang"].to_numpy(),
    )
