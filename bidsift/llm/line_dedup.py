"""Line deduplication using an exact set-similarity join (PPJoin; Xiao, Wang, Lin and Yu, 2008).

Each line is split on ASCII whitespace into a set of tokens, with A to Z lowercased. A line is removed
if its Jaccard similarity to any earlier line in the corpus meets the threshold.

1. Count tokens across the corpus and sort each line's tokens by ascending frequency.
2. Apply the prefix filter: similar lines share one of their first few tokens, so only those are indexed.
3. Prune the posting lists with length and positional filters, tightened by a parity bitmap of the
   suffix tokens (Sandes, Teodoro and Melo, 2020). Most lines have no candidates after this step.
4. Collapse identical lines, self-join the rest on token using the same filters, and verify the
   Jaccard similarity on the actual tokens.

One earlier match is enough to remove a line. Each line is therefore checked against its best candidate
first, and only unmatched lines are compared with all their candidates. This avoids enumerating all pairs
in a large cluster of similar lines. The joins also salt hot tokens and frequently matched lines, so no
single task processes a whole cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.errors import InputError
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.llm.fitting import distributed_bincount
from bidsift.llm.rows import DOCUMENT_ORDER, join_on_row_key, with_row_key, unpack_rows
from bidsift.llm.text import (
    chunks,
    positions_within_groups,
    find_words,
    hash_words,
    pack_texts,
    iter_row_chunks,
    to_struct_array,
    to_packed_sets,
)
from bidsift.operators.lookup import SALT, Lookup, SaltingPlan, broadcast_if_small
from bidsift.operators.ranking import with_row_number
from bidsift.sources.storage import checkpoint

RARITY_COUNTERS = 2**21
BUCKET_POSTINGS = 250_000

_POSTING = np.dtype(
    [
        ("token", "u4"),
        ("size", "i4"),
        ("position", "i4"),
        ("line_id", "i8"),
        ("bitmap", "i8"),
    ]
)
_POSTINGS = "token long, size int, position int, line_id long, bitmap long"
_LINES = "doc_id long, row_key binary, line_no int, line_id long, line_check long, line string"
_FINGERPRINT = ("line_id", "line_check")

# A token is hot if its posting count exceeds these limits, per batch or overall. Its postings skip
# pre-filtering and are handled by the salted join.
_HOT_IN_BATCH = 128
_HOT_IN_ALL = 8192
# A bucket that exceeds its planned size by this factor also skips pre-filtering.
_BUCKET_SLACK = 4


@dataclass(frozen=True)
class LineIndex:
    """An index of corpus lines for the similarity self-join.

    A `place` is a struct with a line's `doc_id` and `line_no` that sorts in corpus order. Identical
    lines form an equivalence class, represented by its first occurrence. `lines` holds the fingerprint
    of every non-blank line, and `classes` holds the classes with duplicates or candidates. `ranked`
    assigns a rank to the classes with candidates, and `postings` holds their postings. `salts` is the
    salting plan for hot tokens.
    """

    min_percent: int
    lines: DataFrame
    classes: DataFrame
    ranked: DataFrame
    postings: DataFrame
    salts: SaltingPlan

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_percent: int = 80,
        rarity_counters: int = RARITY_COUNTERS,
        bucket_postings: int = BUCKET_POSTINGS,
    ) -> LineIndex:
        """Build the index for a Jaccard similarity threshold of `min_percent`.

        Tokens are hashed into `rarity_counters` frequency counters. The join is exact for any number of
        counters, but more counters improve the token ordering and produce fewer candidates. Each task
        filters about `bucket_postings` postings at a time.
        """
        if not 0 < min_percent <= 100:
            raise InputError("min_percent must be from 1 to 100")
        postings = checkpoint(
            _build_candidate_postings(
                documents, min_percent, rarity_counters, bucket_postings
            )
        )
        lines = checkpoint(
            _explode_lines(with_row_key(documents, "doc_id", "text"), postings)
        )

        class_aggs = aliased_columns(
            first="min(place)", n_copies="count(*)", line="min(line)"
        )
        classes = checkpoint(
            lines.groupBy(*_FINGERPRINT)
            .agg(*class_aggs)
            .filter("n_copies > 1 OR line IS NOT NULL")
        )
        ranked = with_row_number(classes.filter("line IS NOT NULL"), ["first"], "rank")
        ranked_postings = checkpoint(
            postings.join(ranked.select("line_id", "rank"), "line_id").drop("line_id")
        )
        return cls(
            min_percent,
            lines,
            classes,
            ranked,
            ranked_postings,
            SaltingPlan.of(ranked_postings, "token"),
        )

    def copies(self) -> DataFrame:
        """Return the `place` of each exact duplicate, with its first occurrence as `match` and `similarity` 1."""
        first_lines = Lookup.measure(
            self.classes.filter("n_copies > 1").select(*_FINGERPRINT, "first"),
            *_FINGERPRINT,
        )
        duplicates = join_on_row_key(self.lines.drop("line"), first_lines).filter(
            "place > first"
        )
        return duplicates.selectExpr("place", "first AS match", "1D AS similarity")

    def links(self) -> DataFrame:
        """Return every pair of similar classes as the later `place`, the earlier `match` and their `similarity`."""
        return self._links_of(self.postings)

    def earlier_matches(self) -> DataFrame:
        """Return one earlier match for each class that has any, without enumerating all `links`."""
        earliest_aggs = aliased_columns(bitmap="min_by(bitmap, rank)", rank="min(rank)")
        earliest = self.postings.groupBy("token", "size", "position").agg(
            *earliest_aggs
        )
        best_candidate = aliased_columns(
            earlier="min_by(earlier, shiftleft(least(unshared, 32767L), 48) + earlier)"
        )
        pairs = _find_candidate_pairs(
            self.salts.deal(self.postings, "rank"),
            self.salts.repeat(earliest),
            self.min_percent,
            SALT,
        )
        matched = checkpoint(
            _verify_pairs(
                pairs.groupBy("later").agg(*best_candidate),
                self.ranked,
                self.min_percent,
            )
        )

        links = self._links_of(
            checkpoint(
                self.postings.join(matched.selectExpr("later AS rank"), "rank", "anti")
            )
        )
        fallback = links.groupBy("place").agg(
            *aliased_columns(match="min(match)", similarity="min_by(similarity, match)")
        )
        return matched.drop("later").unionByName(fallback)

    def _links_of(self, probes: DataFrame) -> DataFrame:
        """Match materialized probes against all postings, using 2D salting for tokens that are hot on both sides."""
        row_salts = SaltingPlan.of(probes, "token")
        column_salts = self.salts
        probes = column_salts.repeat(
            row_salts.deal(probes, "rank", "tile_row"), "tile_column"
        )
        index = row_salts.repeat(
            column_salts.deal(self.postings, "rank", "tile_column"), "tile_row"
        )
        pairs = _find_candidate_pairs(
            probes, index, self.min_percent, "tile_row", "tile_column"
        )
        return _verify_pairs(
            pairs.select("later", "earlier").distinct(), self.ranked, self.min_percent
        ).drop("later")


def drop_similar_lines(
    documents: DataFrame, min_percent: int = 80, **sizes: int
) -> DataFrame:
    """Remove lines from `text` that are at least `min_percent` similar to an earlier line.

    Lines are split on line feeds and ordered by document id, then by zero-based `line_no`. A removed
    line can still match later lines. Adds a `removed` column with one earlier match and its similarity
    for each removed line. Blank lines and null texts are preserved. Duplicate rows are treated as one
    document and get the same result. `sizes` is forwarded to `LineIndex.build`.
    """
    index = LineIndex.build(documents, min_percent, **sizes)
    removals = index.earlier_matches().unionByName(index.copies())
    removal = "struct(place.line_no, match.doc_id AS match_doc_id, match.line_no AS match_line_no, similarity)"
    removals_by_row = removals.groupBy("place.row_key").agg(
        *aliased_columns(removed=f"sort_array(collect_set({removal}))")
    )
    rows = join_on_row_key(
        with_row_key(documents), Lookup.stage(removals_by_row, "row_key")
    )

    has_removals = F.col("removed").isNotNull()
    text = F.col("row.text")
    cleaned = F.arrow_udf(_remove_lines, "string")(
        F.when(has_removals, text), "removed.line_no"
    )
    return unpack_rows(
        rows,
        text=F.when(has_removals, cleaned).otherwise(text),
        removed=F.expr("coalesce(removed, array())"),
    )


def _remove_lines(texts: pa.Array, line_nos: pa.Array) -> pa.Array:
    cleaned = []
    for text, removed in zip(texts.cast(pa.binary()), line_nos.to_pylist()):
        to_remove = set(removed or ())
        lines = text.as_py().split(b"\n") if to_remove else []
        cleaned.append(
            b"\n".join(
                line for line_no, line in enumerate(lines) if line_no not in to_remove
            )
        )
    return pa.array(cleaned, pa.binary()).view(pa.string())


def _hash_line_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array of all token hashes and each line's offset into it."""
    data = pack_texts(pc.ascii_lower(texts)).data
    starts, lengths = find_words(data)
    line_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    return hash_words(data, starts, lengths), np.searchsorted(starts, line_starts)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [(text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist()]


def _compute_fingerprints(lines: Iterable[bytes]) -> np.ndarray:
    """Return the two halves of each line's 128-bit hash. Postings store only the first, as `line_id`."""
    digests = b"".join(
        [hashlib.blake2b(line, digest_size=16).digest() for line in lines]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()


def _hash_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes to `[0, size)` using their upper 32 bits, preserving order."""
    return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(np.int64)


def _build_candidate_postings(
    documents: DataFrame, min_percent: int, n_counters: int, bucket_postings: int
) -> DataFrame:
    """Return the distinct postings that could produce a match."""

    def iter_counter_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _hash_to_range(_hash_line_tokens(texts)[0], n_counters)
            for texts in chunks(batch["text"])
        )

    def filter_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, salt = (part.as_py() for part in key)
        return _filter_bucket_postings(
            batches, bucket, 0 if salt else _BUCKET_SLACK * bucket_postings, min_percent
        )

    texts = documents.select(F.col("text").cast("string"))
    counts = distributed_bincount(texts, iter_counter_indices, n_counters)
    n_buckets = 1 + math.floor(
        counts.sum() * (101 - min_percent) / 100 / bucket_postings
    )
    # Quantize each count to one byte: log2 in steps of 0.25 is precise enough for ordering tokens.
    rarity = documents.sparkSession.sparkContext.broadcast(
        (4 * np.log2(1 + counts)).astype(np.uint8)
    )

    partition_postings = partial(
        _partition_postings, rarity=rarity, min_percent=min_percent, n_buckets=n_buckets
    )
    packed_postings = texts.mapInArrow(
        partition_postings, "bucket long, salt long, postings binary"
    )
    return (
        packed_postings.groupBy("bucket", "salt")
        .applyInArrow(filter_bucket, _POSTINGS)
        .distinct()
    )


def _build_prefix_postings(
    texts: pa.Array, rarity: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix tokens of all lines and a posting for each token."""
    tokens, line_offsets = _hash_line_tokens(texts)
    sort_keys = rarity[_hash_to_range(tokens, len(rarity))].astype(
        np.uint64
    ) << np.uint64(56) | tokens >> np.uint64(8)
    sorted_tokens, offsets = to_packed_sets(sort_keys, line_offsets)
    parities = np.bitwise_xor.accumulate(
        np.uint64(1) << (sorted_tokens & np.uint64(63))
    )

    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes, sizes * (100 - min_percent) // 100 + 1)
    line_idx = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = positions_within_groups(prefix_lengths)
    token_idx = offsets[line_idx] + positions

    postings = np.empty(len(token_idx), _POSTING)
    postings["token"], postings["size"], postings["position"] = (
        sorted_tokens[token_idx],
        sizes[line_idx],
        positions,
    )
    postings["line_id"] = _compute_fingerprints(
        chain.from_iterable(_split_lines(texts))
    )[0][line_idx]
    postings["bitmap"] = (
        parities[offsets[line_idx + 1] - 1] ^ parities[token_idx]
    ).view(np.int64)
    return sorted_tokens[token_idx] << np.uint64(8), postings


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    rarity: Broadcast,
    min_percent: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch's postings into one binary payload per token bucket.

    Postings of hot tokens are salted. A marker posting of size 0 flags the token as hot in its unsalted bucket.
    """
    for batch in batches:
        parts = [
            _build_prefix_postings(texts, rarity.value, min_percent)
            for texts in chunks(batch["text"])
        ]
        tokens, postings = (np.concatenate(arrays) for arrays in zip(*parts))
        if not len(postings):
            continue
        is_line_start = postings["position"] == 0
        is_first_copy = np.zeros(np.count_nonzero(is_line_start), bool)
        is_first_copy[
            np.unique(postings["line_id"][is_line_start], return_index=True)[1]
        ] = True
        keep_idx = np.flatnonzero(is_first_copy[np.cumsum(is_line_start) - 1])
        keep_idx = keep_idx[np.argsort(tokens[keep_idx])]
        tokens = tokens[keep_idx]
        postings = postings.take(keep_idx)

        starts, lengths = _find_runs(tokens)
        buckets = _hash_to_range(tokens, n_buckets)
        is_hot = np.repeat(lengths > _HOT_IN_BATCH, lengths)
        yield _pack_postings(
            buckets[is_hot],
            postings.compress(is_hot),
            salt=int(postings["line_id"].sum()) | 1,
        )
        marker_idx = starts[lengths > _HOT_IN_BATCH]
        postings["size"][marker_idx], is_hot[marker_idx] = 0, False
        yield _pack_postings(buckets[~is_hot], postings.compress(~is_hot), salt=0)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def _pack_postings(
    buckets: np.ndarray, postings: np.ndarray, salt: int
) -> pa.RecordBatch:
    starts, lengths = _find_runs(buckets)
    packed = pa.array(
        [postings[start : start + n].tobytes() for start, n in zip(starts, lengths)],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "salt": np.full(len(starts), salt),
            "postings": packed,
        }
    )


def _filter_bucket_postings(
    batches: Iterator[pa.RecordBatch], bucket: int, capacity: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's postings that have a candidate, or all postings if the bucket exceeds `capacity`."""

    def to_record_batch(postings: np.ndarray) -> pa.RecordBatch:
        columns = {
            name: np.ascontiguousarray(postings[name]) for name in _POSTING.names
        }
        return pa.record_batch(
            columns | {"token": bucket << 32 | columns["token"].astype(np.int64)}
        )

    buffered, n_postings = [], 0
    for batch in batches:
        buffered.append(
            np.frombuffer(b"".join(batch["postings"].to_pylist()), _POSTING)
        )
        n_postings += len(buffered[-1])
        while n_postings > capacity and buffered:
            yield to_record_batch(_drop_hot_token_markers(buffered.pop()))
    if buffered:
        yield to_record_batch(
            _drop_hot_token_markers(
                _keep_candidate_postings(np.concatenate(buffered), min_percent)
            )
        )


def _drop_hot_token_markers(postings: np.ndarray) -> np.ndarray:
    return postings.compress(postings["size"] > 0)


def _keep_candidate_postings(postings: np.ndarray, min_percent: int) -> np.ndarray:
    """Keep postings that belong to a hot token or pass all filters against a posting from another line."""
    keys = postings["token"].astype(np.uint64) << np.uint64(32) | postings[
        "size"
    ].astype(np.uint64)
    order = np.argsort(keys)
    postings, keys = postings.take(order), keys[order]
    sizes, positions, line_ids = (
        postings[name].astype(np.int64) for name in ("size", "position", "line_id")
    )
    bitmaps = postings["bitmap"].astype(np.uint64)
    starts, lengths = _find_runs(postings["token"])
    keep_mask = np.repeat((lengths > _HOT_IN_ALL) | (sizes[starts] == 0), lengths)

    # Posting lists are sorted by size, so the length filter bounds the scan from each posting. The shorter
    # line of a pair must contain the shared token within an even shorter prefix.
    stops = np.searchsorted(
        keys, keys + (sizes * 100 // min_percent - sizes).astype(np.uint64), "right"
    )
    slack = (100 - min_percent) * sizes - (100 + min_percent) * positions
    active = np.flatnonzero(~keep_mask & (slack >= 0))
    step = 1
    suffix_sizes = sizes - positions
    while len(active := active[active + step < stops[active]]):
        max_diff = (slack[active] + slack[step:][active]) // (100 + min_percent)
        hits = np.flatnonzero(
            np.bitwise_count(bitmaps[active] ^ bitmaps[step:][active]) <= max_diff
        )
        left = active[hits]
        right = active[hits] + step
        step = step + 1
        passes = (
            np.abs(suffix_sizes[left] - suffix_sizes[right]) <= max_diff[hits]
        ) & (line_ids[left] != line_ids[right])
        keep_mask[left[passes]] = keep_mask[right[passes]] = True
    return postings.compress(keep_mask)


def _fingerprint_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of non-blank lines with their fingerprints."""
    for rows in iter_row_chunks(batches, "text"):
        lines_by_text = _split_lines(rows["text"])
        lines, n_lines = list(chain.from_iterable(lines_by_text)), list(
            map(len, lines_by_text)
        )
        row_idx = np.repeat(np.arange(len(rows)), n_lines)
        columns = {
            "doc_id": rows["doc_id"].take(row_idx),
            "row_key": rows["row_key"].take(row_idx),
            "line_no": positions_within_groups(n_lines).astype(np.int32),
            **dict(zip(_FINGERPRINT, _compute_fingerprints(lines))),
            "line": pa.array(lines, pa.binary()).view(pa.string()),
        }
        yield pa.record_batch(columns).filter([bool(line.strip()) for line in lines])


def _explode_lines(rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each non-blank line's `place` and fingerprint, plus its text if it still has postings."""
    typed = rows.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "row_key", "CAST(text AS STRING) AS text"
    )
    place_expr = f"struct({DOCUMENT_ORDER}, line_no) AS place"
    lines = typed.mapInArrow(_fingerprint_lines, _LINES).selectExpr(
        place_expr, "line_id", "line_check", "line"
    )
    indexed_ids = Lookup.stage(
        postings.select("line_id").distinct().withColumn("is_posted", F.lit(True)),
        "line_id",
    )
    return with_columns(
        join_on_row_key(lines, indexed_ids), line="if(is_posted, line, NULL)"
    ).drop("is_posted")


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, min_percent: int, *salt_cols: str
) -> DataFrame:
    """Join probes to the postings of earlier lines, applying the length, positional and bitmap filters.

    At the first token two lines share, `unshared` is a lower bound on the size of their symmetric
    difference: all preceding tokens, plus the larger of the difference in suffix length and the Hamming
    distance between the parity bitmaps.
    """
    suffix_diff = "greatest(abs(l.size - l.position - e.size + e.position), bit_count(l.bitmap ^ e.bitmap))"
    unshared = f"CAST(l.position + e.position + {suffix_diff} AS LONG)"
    conditions = (
        *(f"l.{key} = e.{key}" for key in ("token", *salt_cols)),
        "l.rank > e.rank",
        f"100L * least(l.size, e.size) >= {min_percent}L * greatest(l.size, e.size)",
        f"{100 + min_percent}L * {unshared} <= {100 - min_percent}L * (l.size + e.size)",
    )
    pairs = probes.alias("l").join(
        index.alias("e").hint("merge"), F.expr(" AND ".join(conditions))
    )
    return pairs.selectExpr(
        "l.rank AS later", "e.rank AS earlier", f"{unshared} AS unshared"
    )


def _compute_overlaps(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
    counts = []
    for pair in zip(
        *(
            pc.ascii_lower(side).cast(pa.binary()).to_pylist()
            for side in (lines, other_lines)
        )
    ):
        left, right = (set(line.split()) for line in pair)
        counts.append((len(left & right), len(left) + len(right)))
    shared, total = np.array(counts, np.int64).reshape(-1, 2).T
    return to_struct_array(shared=shared.copy(), union=total - shared)


def _verify_pairs(pairs: DataFrame, ranked: DataFrame, min_percent: int) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold.

    Only lines referenced by a pair are fetched. The joins are salted because one line may appear in most pairs.
    """
    later = ranked.selectExpr("rank AS later", "first AS place", "line")
    earlier = ranked.selectExpr(
        "rank AS earlier", "first AS match", "line AS earlier_line"
    )
    enriched = pairs = checkpoint(pairs)
    for key, lines in (("earlier", earlier), ("later", later)):
        counts = Lookup.stage(
            pairs.groupBy(key).agg(*aliased_columns(n_rows="count(*)")), key
        )
        referenced = lines.join(broadcast_if_small(counts), key, "semi")
        salts = SaltingPlan.of(pairs, key, key_counts=counts.table)
        enriched = (
            salts.deal(enriched, "later, earlier")
            .join(salts.repeat(referenced), [key, SALT])
            .drop(SALT)
        )

    overlap = F.arrow_udf(
        _compute_overlaps, "shared long, union long"
    ).asNondeterministic()("line", "earlier_line")
    similar = enriched.withColumn("overlap", overlap).filter(
        f"100 * overlap.shared >= {min_percent} * overlap.union"
    )
    return similar.selectExpr(
        "later", "place", "match", "overlap.shared / overlap.union AS similarity"
    )
