"""Benchmark decontamination with suffix arrays of the training text (Lee et al., 2022).

The corpus is split into shards of whole documents. A task builds a word-level suffix array for each shard
and binary-searches it for every suffix of every benchmark item, extending one word at a time. This finds
all verbatim matches with their lengths and positions. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. They are
compared by value, not by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.llm.rows import join_on_row_key, with_row_key, unpack_rows
from bidsift.llm.text import (
    positions_within_groups,
    find_words,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    offsets_to_group_ids,
    pack_texts,
    to_struct_array,
)
from bidsift.operators.lookup import Lookup
from bidsift.sources.storage import checkpoint

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 4 * 2**20

_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_WORD_BYTES = bytes(byte for byte in range(256) if not _WORD_BYTE_MASK[byte])

# Token ID that marks the end of a text and replaces any word outside the benchmark vocabulary.
_SENTINEL = -1
_ITEM_OVERHEAD_BYTES = 32

_MATCHES_TYPE = (
    "array<struct<start: long, n_words: long, item_id: string, item_start: long>>"
)
_OVERLAPS_SCHEMA = f"n_words long, item_ids array<string>, matches {_MATCHES_TYPE}"


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `matches` to each row, given a benchmark with `item_id` and `text`.

    A match is at least `window_words` consecutive words of one item, or all of a shorter item. `matches`
    lists the maximal matches with their zero-based word offsets in the document and in one matching item.
    `n_hit` counts the words covered by any match, and `item_ids` lists all matching items as sorted
    strings. Documents and items without words never match. Items that share an ID count as one, and a
    null ID is treated as an empty string. Each row is evaluated independently.

    The benchmark is broadcast in blocks of about `block_bytes`, with one corpus scan per block.
    """
    items_df = benchmark.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id",
        "CAST(text AS STRING) AS text",
    )
    items_df = items_df.filter("text IS NOT NULL").distinct()
    total_bytes = items_df.selectExpr(
        f"sum(octet_length(text) + octet_length(item_id) + {_ITEM_OVERHEAD_BYTES}L)"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def build_overlaps_column(block_id: int) -> Column:
        block_items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        sorted_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        broadcast_items = documents.sparkSession.sparkContext.broadcast(sorted_items)
        block_cache: list[_Block] = []

        def search(texts: pa.Array) -> pa.Array:
            if not block_cache:
                block_cache.append(_Block.of(broadcast_items.value, window_words))
            return block_cache[0].search(texts)

        return map_texts(search, _OVERLAPS_SCHEMA, shard_bytes).alias("found")

    keyed_df = with_row_key(documents, "text")
    overlaps_df = keyed_df.select("row_key", "row", build_overlaps_column(0)).select(
        "row_key", "row", "found.*"
    )
    if n_blocks > 1:
        overlaps_df = _merge_block_matches(
            overlaps_df,
            [
                keyed_df.select("row_key", build_overlaps_column(block_id))
                for block_id in range(1, n_blocks)
            ],
        )

    new_hits_expr = (
        "greatest(0L, m.start + m.n_words - greatest(m.start, so_far.reach))"
    )
    merge_expr = f"named_struct('hit', so_far.hit + {new_hits_expr}, 'reach', greatest(so_far.reach, m.start + m.n_words))"
    n_hit = F.expr(
        f"aggregate(matches, named_struct('hit', 0L, 'reach', 0L), (so_far, m) -> {merge_expr}).hit"
    )
    item_ids = F.array_distinct("item_ids")
    return unpack_rows(
        overlaps_df,
        n_words=F.col("n_words"),
        n_hit=n_hit,
        item_ids=item_ids,
        matches=F.col("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows with no benchmark match, with their columns unchanged."""
    wrapped_df = documents.select("text", F.struct("*").alias("document"))
    return (
        find_overlaps(wrapped_df, benchmark, window_words)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _merge_block_matches(
    overlaps_df: DataFrame, block_dfs: list[DataFrame]
) -> DataFrame:
    """Merge in the matches from the remaining blocks, which are searched sequentially."""
    matched_dfs = (
        checkpoint(block_df.filter("size(found.matches) > 0").distinct())
        for block_df in block_dfs
    )
    agg_exprs = {
        f"more_{name}": f"flatten(collect_list(found.{name}))"
        for name in ("item_ids", "matches")
    }
    row_matches_df = (
        reduce(DataFrame.union, matched_dfs)
        .groupBy("row_key")
        .agg(*aliased_columns(**agg_exprs))
    )
    return with_columns(
        join_on_row_key(overlaps_df, Lookup.stage(row_matches_df, "row_key")),
        item_ids="sort_array(array_union(item_ids, coalesce(more_item_ids, array())))",
        matches="sort_array(concat(matches, coalesce(more_matches, array())))",
    )


def build_suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Sort the suffixes that start with a word by prefix doubling, comparing up to their first sentinel.

    `token_ids` must end with a sentinel. Each iteration sorts only the suffixes that are still tied.
    """
    is_sentinel = token_ids == _SENTINEL
    suffixes = np.flatnonzero(~is_sentinel)
    # Each sentinel gets a unique rank below all words, so ties never extend past a sentinel.
    ranks = np.cumsum(is_sentinel) - 1
    n_sentinels = len(token_ids) - len(suffixes)
    tied = np.arange(len(suffixes))
    keys = token_ids[suffixes]
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        starts, keys = suffixes[tied][order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = starts
        ranks[starts] = n_sentinels + np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * len(token_ids) + ranks[starts + depth]
        depth = 2 * depth
    return suffixes


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offset into it."""
    data, offsets = pack_texts(pc.ascii_lower(texts))
    starts, lengths = find_words(data, _WORD_BYTE_MASK)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths)),
        pa.py_buffer(data.translate(None, _NON_WORD_BYTES)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, offsets)


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' token IDs, with a sentinel after each text, and the adjusted text offsets."""
    token_ids = pc.index_in(words, vocabulary).fill_null(_SENTINEL).to_numpy()
    return np.insert(token_ids, offsets[1:], _SENTINEL), offsets + np.arange(
        len(offsets)
    )


def _bisect(
    token_ids: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each suffix array range for the first suffix whose token ID is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = token_ids[suffixes[middle]] < targets[active]
        low[active] = np.where(is_below, middle + 1, low[active])
        high[active] = np.where(is_below, high[active], middle)
        active = active[low[active] < high[active]]
    return low


@dataclass(frozen=True)
class _Block:
    """Benchmark items encoded as token IDs. `needed` holds the minimum match length in words at each position."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Block":
        words, word_offsets = _tokenize(items["text"].combine_chunks())
        vocabulary = pc.unique(words)
        token_ids, offsets = _encode_words(words, word_offsets, vocabulary)
        item_indices = offsets_to_group_ids(offsets)
        min_match_lengths = np.minimum(np.diff(word_offsets), window_words)[
            item_indices
        ]
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            token_ids,
            offsets,
            item_indices,
            min_match_lengths,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matching item IDs and matches for each text in a shard."""
        token_ids, offsets = _encode_words(*_tokenize(texts), self.vocabulary)
        suffixes = build_suffix_array(token_ids)
        n_items = max(len(self.item_ids), 1)
        match_lengths, match_queries = np.zeros((2, len(token_ids)), np.int64)
        doc_item_pairs = [np.zeros(0, np.int64)]
        for depth, queries, low, high in self._matching_ranges(token_ids, suffixes):
            # Queries with the same prefix share a range, so expand each range only once.
            distinct = np.unique(low, return_index=True)[1]
            positions, source_queries = _expand_suffix_ranges(
                suffixes, queries, low, high, distinct
            )
            match_lengths[positions], match_queries[positions] = depth, source_queries

            at_min_length = np.flatnonzero(self.needed[queries] == depth)
            if len(at_min_length):
                distinct = np.unique(
                    low[at_min_length] * n_items + self.items[queries[at_min_length]],
                    return_index=True,
                )[1]
                positions, source_queries = _expand_suffix_ranges(
                    suffixes, queries, low, high, at_min_length[distinct]
                )
                doc_item_pairs.append(
                    (np.searchsorted(offsets, positions, "right") - 1) * n_items
                    + self.items[source_queries]
                )

        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(doc_item_pairs)), n_items
        )
        return to_struct_array(
            n_words=np.diff(offsets) - 1,
            item_ids=to_list_array(
                self.item_ids.take(item_indices),
                np.searchsorted(doc_indices, np.arange(len(offsets))),
            ),
            matches=self._maximal_matches(match_lengths, match_queries, offsets),
        )

    def _matching_ranges(
        self, token_ids: np.ndarray, suffixes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each match length with the item suffixes that match at that length and their suffix array ranges."""
        remaining_words = self.offsets[self.items + 1] - 1 - np.arange(len(self.codes))
        queries = np.flatnonzero(
            (remaining_words >= self.needed) & (remaining_words > 0)
        )
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(suffixes))
        depth = 0
        while len(queries):
            targets = self.codes[queries + depth]
            low = _bisect(token_ids[depth:], suffixes, targets, low, high)
            high = _bisect(token_ids[depth:], suffixes, targets + 1, low, high)
            active = np.flatnonzero((low < high) & (targets != _SENTINEL))
            queries = queries[active]
            low = low[active]
            high = high[active]
            depth = depth + 1
            if len(long_enough := np.flatnonzero(self.needed[queries] <= depth)):
                yield depth, queries[long_enough], low[long_enough], high[long_enough]

    def _maximal_matches(
        self, match_lengths: np.ndarray, match_queries: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return each text's matches, excluding those contained in an earlier match."""
        starts = np.flatnonzero(match_lengths)
        starts = starts[
            np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0)
            > 0
        ]
        list_offsets = np.searchsorted(starts, offsets)
        item_indices = self.items[match_queries[starts]]
        matches = to_struct_array(
            start=starts - offsets[offsets_to_group_ids(list_offsets)],
            n_words=match_lengths[starts],
            item_id=self.item_ids.take(item_indices),
            item_start=match_queries[starts] - self.offsets[item_indices],
        )
        return to_list_array(matches, list_offsets)


def _expand_suffix_ranges(
    suffixes: np.ndarray,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    selected: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected queries' suffix array ranges into token positions and the query for each position."""
    sizes = high[selected] - low[selected]
    return suffixes[
        np.repeat(low[selected], sizes) + positions_within_groups(sizes)
    ], np.repeat(queries[selected], sizes)
