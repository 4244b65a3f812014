"""Vectorized helpers for tokenizing batches of texts without a Python call per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE for byte in range(256))

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 32

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into chunks of at most `max_bytes`. An oversized text gets its own chunk."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries that `chunks` computes for `column`."""
    for batch in batches:
        start = 0
        for texts in chunks(batch[column]):
            yield batch.slice(start, len(texts))
            start += len(texts)


def map_texts(
    func: Callable[[pa.Array], pa.Array], data_type: str, max_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF. Invalid UTF-8 is replaced with U+FFFD."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, max_bytes)])

    # Marking the UDF nondeterministic stops the optimizer from duplicating the call in downstream filters.
    return F.arrow_udf(apply, data_type).asNondeterministic()(
        F.make_valid_utf8(F.col("text").cast("string"))
    )


class PackedTexts(NamedTuple):
    """A contiguous UTF-8 buffer of newline-terminated texts, with their boundary offsets."""

    data: bytes
    offsets: np.ndarray


def pack_texts(texts: pa.Array) -> PackedTexts:
    """Concatenate texts into one buffer, treating nulls as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return PackedTexts(terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets)


def find_words(
    data: bytes, word_byte_mask: bytes = NON_WHITESPACE_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word in packed texts, given a 256-entry lookup table of word bytes."""
    in_word = np.frombuffer(data.translate(word_byte_mask), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values to well-distributed hashes with the bijective SplitMix64 finalizer."""
    values = values + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_word_ids = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_extra_blocks)
    block_offsets = 8 * (positions_within_groups(n_extra_blocks) + 1)
    blocks = (
        uint64_view[starts[word_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_ids,
        splitmix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO),
    )
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its group."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of integers. Empty groups sum to 0, and hash sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


class PackedSets(NamedTuple):
    """Sets of 64-bit values stored contiguously, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray


def to_packed_sets(values: np.ndarray, offsets: np.ndarray) -> PackedSets:
    """Sort and deduplicate the values within each group."""
    order = np.argsort(values)
    sort_keys = np.sort(
        offsets_to_group_ids(offsets)[order] << 32 | np.arange(len(values))
    )
    group_ids = sort_keys >> 32
    sorted_values = values[order[sort_keys & 0xFFFFFFFF]]
    is_first = np.ones(len(values), bool)
    is_first[1:] = (sorted_values[1:] != sorted_values[:-1]) | (
        group_ids[1:] != group_ids[:-1]
    )
    unique_indices = np.flatnonzero(is_first)
    return PackedSets(
        sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def hash_sets(sets: PackedSets, seed: int = 0) -> np.ndarray:
    """Return a signed 64-bit hash of each set. Use two seeds for a 128-bit fingerprint."""
    return group_sums(
        splitmix64(sets.values ^ splitmix64(np.array([seed], np.uint64))), sets.offsets
    ).view(np.int64)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
