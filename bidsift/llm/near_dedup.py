"""Near-duplicate document detection using MinHash LSH (Broder, 1997) and connected components.

1. Compute a MinHash signature over each document's word shingles. Documents with identical shingle
   sets are collapsed into one node.
2. Bucket the nodes that match in a band, using the smallest node as the bucket's hub. Buckets with the
   same hub are merged into a neighbourhood, so a cluster of near duplicates is processed only a few
   times instead of once per band.
3. Partition neighbourhoods into tiles of bounded size. Within a tile, prune most pairs by signature,
   verify the rest on the full shingle sets, and emit only the links that merge two components.
4. For neighbourhoods that span several tiles, run a second pass that compares the nodes outside the
   largest component with all other nodes. This covers every candidate pair without materializing the
   pairs as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.llm.components import connected_components
from bidsift.llm.rows import (
    DOCUMENT_ORDER,
    join_on_row_key,
    deduplicate_by_row_key,
    with_row_key,
)
from bidsift.llm.text import (
    GOLDEN_RATIO,
    PackedSets,
    chunks,
    positions_within_groups,
    find_words,
    hash_words,
    map_texts,
    matrix_to_list_array,
    sizes_to_offsets,
    pack_texts,
    splitmix64,
    hash_sets,
    to_struct_array,
    to_packed_sets,
)
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import checkpoint

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, buckets array<long>"
)
_TILE_KEYS = ("hub", "tile_row", "tile_column")

# Prune pairs whose signature agreement is over this many standard deviations below that expected at the threshold.
_SIGNATURE_SLACK = 5
# Fixed overhead added to each node's shingle count, which limits the number of nodes per tile.
_NODE_WEIGHT = 500


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for shingling, MinHash banding and similarity verification.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented by
    its set of shingles of `shingle_words` words; shorter documents produce a single shingle. Two sets are
    linked if their Jaccard similarity is at least `min_percent`. The default banding has a false negative
    rate of 3 per million at 80% similarity, and lower above that. Each task compares about twice
    `tile_shingles` shingles at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_hashes: int = 5
    tile_shingles: int = 500_000
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> PackedSets:
        """Return the 64-bit hashes of each text's distinct shingles."""
        data, offsets = pack_texts(pc.ascii_lower(texts))
        starts, lengths = find_words(data)
        # The trailing zero is used as padding for texts shorter than one shingle.
        words = np.append(hash_words(data, starts, lengths), np.uint64(0))
        word_offsets = np.searchsorted(starts, offsets)

        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(
            n_words - self.shingle_words + 1, np.minimum(n_words, 1)
        )
        shingle_starts = np.repeat(
            word_offsets[:-1], n_shingles
        ) + positions_within_groups(n_shingles)
        stops = np.repeat(word_offsets[1:], n_shingles)
        shingles = words[shingle_starts]
        for step in range(1, self.shingle_words):
            shingles = (
                shingles * GOLDEN_RATIO
                + words[
                    np.where(shingle_starts + step < stops, shingle_starts + step, -1)
                ]
            )
        return to_packed_sets(splitmix64(shingles), sizes_to_offsets(n_shingles))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, set fingerprint, signature (one byte per hash) and bucket per band."""
        sets = self.shingle_sets(texts)
        minhashes = self._minima(sets)
        positions = np.arange(minhashes.shape[1], dtype=np.uint64) << np.uint64(32)
        hashed = splitmix64(minhashes | positions)
        buckets = hashed.reshape(len(texts), self.bands, self.band_hashes).sum(axis=2)
        return to_struct_array(
            n_shingles=np.diff(sets.offsets),
            fingerprint=_to_binary_array(
                np.column_stack([hash_sets(sets, 0), hash_sets(sets, 1)])
            ),
            signature=_to_binary_array(hashed.astype(np.uint8)),
            buckets=matrix_to_list_array(buckets.view(np.int64)),
        )

    def _minima(self, sets: PackedSets) -> np.ndarray:
        """Compute each set's MinHash values using multiply-add-shift hashing (Dietzfelbinger, 1996)."""
        n_hashes = self.bands * self.band_hashes
        coefficients = splitmix64(
            np.arange(2 * n_hashes, dtype=np.uint64)
            + splitmix64(np.array([self.seed], np.uint64))
        )
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        keys = sets.values >> np.uint64(32)
        starts = sets.offsets[non_empty]
        minhashes = np.zeros((len(sets.offsets) - 1, n_hashes), np.uint64)
        hashes = np.empty_like(keys)
        for index, (multiplier, increment) in enumerate(
            coefficients.reshape(n_hashes, 2)
        ):
            np.multiply(keys, multiplier, out=hashes)
            hashes += increment
            minhashes[non_empty, index] = np.minimum.reduceat(hashes, starts)
        return minhashes >> np.uint64(32)

    def plausible(
        self, signatures: np.ndarray, node: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose signatures are similar enough to the node's to be a possible match."""
        n_hashes = signatures.shape[1]
        threshold = self.min_percent / 100
        min_matches = n_hashes * threshold - _SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        return candidates[
            np.count_nonzero(signatures[candidates] == signatures[node], axis=1)
            >= min_matches
        ]


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `row_key` for every row.

    The document with the lowest id in each component is kept, and its id becomes the `component_id`.
    Texts without words never match. Duplicate rows get the same result, while rows that share only an
    id are treated as separate documents.
    """
    rows = with_row_key(documents, "doc_id", "text").drop("row")
    sketched = rows.select(
        "doc_id", "row_key", map_texts(settings.sketch, _SKETCH_SCHEMA).alias("sketch")
    )
    sketches = checkpoint(sketched.select("doc_id", "row_key", "sketch.*"))

    sketch_aggs = {
        name: f"any_value({name})" for name in ("n_shingles", "signature", "buckets")
    }
    sets = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    sets = sets.agg(
        *aliased_columns(
            first=f"min(struct({DOCUMENT_ORDER}))", n_rows="count(*)", **sketch_aggs
        )
    )
    nodes = checkpoint(sets.withColumn("node", F.monotonically_increasing_id()))

    labelled = _with_component(
        nodes.select("node", "fingerprint", "first", "n_rows"),
        _find_components(nodes, rows, settings),
    )
    clusters = (
        labelled.groupBy("component")
        .agg(*aliased_columns(leader="min(first)", size="sum(n_rows)"))
        .filter("size > 1")
    )
    clustered = attach(
        labelled, Lookup.stage(clusters, "component"), spread_by="node"
    ).filter("size IS NOT NULL")
    representatives = Lookup.stage(
        clustered.select("fingerprint", "leader", "size"), "fingerprint"
    )
    return join_on_row_key(
        sketches.drop("signature", "buckets"), representatives
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(size IS NULL, doc_id, leader.doc_id) AS component_id",
        "coalesce(size, 1L) AS component_size",
        "coalesce(row_key = leader.row_key, true) AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per component with all input columns. Identical rows are also deduplicated."""
    return deduplicate_by_row_key(
        with_row_key(documents), find_near_duplicates(documents, settings)
    ).select("row.*")


def _find_components(
    nodes: DataFrame, rows: DataFrame, settings: MinHashSettings
) -> Lookup:
    """Return the component of every node connected to a node with a smaller id."""
    members = checkpoint(_build_neighbourhoods(nodes))
    candidates = checkpoint(_with_text(nodes.join(members, "node", "semi"), rows))

    tile_counts = members.groupBy("hub").agg(
        *aliased_columns(n_columns=f"ceil(sum(weight) / {settings.tile_shingles})")
    )
    multi_tile_hubs = Lookup.stage(tile_counts.filter("n_columns > 1"), "hub")
    members = attach(members, multi_tile_hubs, spread_by="node").fillna(
        {"n_columns": 1}
    )
    components = connected_components(
        _find_verified_links(_build_initial_tiles(members), candidates, settings)
    )
    first_pass = Lookup.measure(components, "node")
    if multi_tile_hubs.size_bytes == 0:
        return first_pass

    tiles = _build_cross_component_tiles(
        checkpoint(_with_component(members.filter("n_columns > 1"), first_pass)),
        settings,
    )
    new_links = checkpoint(_find_verified_links(tiles, candidates, settings))
    return (
        Lookup.measure(connected_components(components.union(new_links)), "node")
        if new_links.count()
        else first_pass
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Map each node to the hub of every bucket it shares with other nodes."""
    entries = nodes.selectExpr(
        "node", f"n_shingles + {_NODE_WEIGHT} AS weight", "explode(buckets) AS bucket"
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(*aliased_columns(hub="min(node)", n_rows="count(*)"))
        .filter("n_rows > 1")
    )
    buckets = checkpoint(buckets)
    hubs = Lookup.measure(buckets.drop("n_rows"), "bucket", key_counts=buckets)
    return (
        attach(entries, hubs, spread_by="node")
        .filter("hub IS NOT NULL")
        .select("hub", "node", "weight")
        .distinct()
    )


def _with_text(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    node_lookup = Lookup.stage(
        nodes.select("first.row_key", "node", "signature"), "row_key"
    )
    matched = join_on_row_key(rows, node_lookup).filter("node IS NOT NULL")
    return matched.select("node", "signature", "text").dropDuplicates(["node"])


def _with_component(nodes: DataFrame, components: Lookup) -> DataFrame:
    return with_columns(
        attach(nodes, components, spread_by="node"),
        component="coalesce(component, node)",
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles, replicating the hub to every tile to connect them."""
    columns = "if(node = hub, sequence(0L, n_columns - 1), array(pmod(xxhash64(node), n_columns)))"
    return members.selectExpr(
        "hub",
        "0L AS tile_row",
        f"explode({columns}) AS tile_column",
        "node",
        "node AS component",
        "true AS probes",
    )


def _build_cross_component_tiles(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build tiles that pair nodes outside a neighbourhood's largest component with all nodes in the neighbourhood."""
    weights = members.groupBy("hub", "component").agg(
        *aliased_columns(weight="sum(weight)")
    )
    n_rows = f"ceil((sum(weight) - max(weight)) / {settings.tile_shingles})"
    grids = weights.groupBy("hub").agg(
        *aliased_columns(
            largest="max(struct(weight, component)).component", n_tile_rows=n_rows
        )
    )
    grid_members = attach(
        members, Lookup.stage(grids.filter("n_tile_rows > 0"), "hub"), spread_by="node"
    )
    grid_members = grid_members.filter("n_tile_rows IS NOT NULL")

    probes = with_columns(
        grid_members.filter("component <> largest"),
        tile_row="pmod(xxhash64(node, hub), n_tile_rows)",
        tile_column="explode(sequence(0L, n_columns - 1))",
        probes="true",
    )
    targets = with_columns(
        grid_members,
        tile_row="explode(sequence(0L, n_tile_rows - 1))",
        tile_column="pmod(xxhash64(node), n_columns)",
        probes="false",
    )
    return probes.unionByName(targets).select(
        *_TILE_KEYS, "node", "component", "probes"
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified links between components, fetching text only for nodes that pass the signature filter."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.filter(_mark_candidate_nodes(tile, settings))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, settings)

    with_signatures = tiles.join(candidates.select("node", "signature"), "node")
    filtered = with_signatures.groupBy(*_TILE_KEYS).applyInArrow(
        filter_tile, with_signatures.schema
    )
    with_texts = filtered.join(candidates.select("node", "text"), "node")
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "one long, other long"
    )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_signatures(tile: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )


def _mark_candidate_nodes(tile: pa.Table, settings: MinHashSettings) -> np.ndarray:
    """Return a mask of the nodes in any cross-component (probe, node) pair that passes the signature filter."""
    signatures = _unpack_signatures(tile)
    components = tile["component"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    unvisited = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        unvisited[probe] = False
        to_compare = (
            unvisited
            & (components != components[probe])
            & ~(is_candidate & is_candidate[probe])
        )
        matches = settings.plausible(signatures, probe, np.flatnonzero(to_compare))
        is_candidate[matches] = True
        is_candidate[probe] |= len(matches) > 0
    return is_candidate


def _find_spanning_links(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Merge components by exact Jaccard similarity, skipping pairs that are already connected.

    Returns links from each merged component to the smallest component id in its group.
    """
    parts = [
        settings.shingle_sets(texts)
        for batch in tile["text"].chunks
        for texts in chunks(batch)
    ]
    vocabulary, codes = np.unique(
        np.concatenate([part.values for part in parts]), return_inverse=True
    )
    sets = np.split(
        codes, np.cumsum(np.concatenate([np.diff(part.offsets) for part in parts]))[:-1]
    )

    signatures = _unpack_signatures(tile)
    components = tile["component"].to_numpy()
    labels = components.copy()
    unvisited = np.ones(len(tile), bool)
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        unvisited[probe] = False
        in_probe[sets[probe]] = True
        for candidate in settings.plausible(
            signatures, probe, np.flatnonzero(unvisited & (labels != labels[probe]))
        ):
            if labels[candidate] == labels[probe]:
                continue
            overlap = np.count_nonzero(in_probe[sets[candidate]])
            if 100 * overlap >= settings.min_percent * (
                len(sets[probe]) + len(sets[candidate]) - overlap
            ):
                low, high = sorted((labels[probe], labels[candidate]))
                labels[labels == high] = low
        in_probe[sets[probe]] = False
    return pa.table({"one": components, "other": labels}).filter(components != labels)
