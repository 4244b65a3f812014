"""Mix sources to target weights using a multivariate hypergeometric splitting tree, in pure Spark SQL.

1. Allocate each source a target word count by weight, capped at a maximum number of epochs, and
   redistribute the excess.
2. Concatenate each source's documents in seeded random order, once per epoch. Truncate the sequence at
   the target and split it into equal-length blocks, which gives the source an exact block quota.
3. Split the quotas with a binary tree over the output shards. At each node, the left child's blocks
   are a multivariate hypergeometric sample of the parent's, which is equivalent to shuffling all
   blocks (Sanders et al., 2018). Shards differ in size by at most one block.
4. Assign each shard a disjoint range of each source's permuted blocks, then shuffle the documents
   within each shard.

All randomness comes from seeded hashes, so runs are reproducible. No step requires a whole source to
fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.errors import InputError
from bidsift.functions.sql import (
    json_literal,
    create_literal_df,
    aliased_columns,
    with_columns,
)
from bidsift.llm.rows import deduplicate_by_row_key, with_row_key, unpack_rows
from bidsift.llm.spans import let
from bidsift.operators.lookup import SALT, SaltingPlan
from bidsift.operators.ranking import with_running_sums
from bidsift.sources.storage import checkpoint

MAX_SOURCES = 100_000

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2**61 - 1
# Sampling considers counts within this many standard deviations; the rest have total probability below 1e-20.
_MAX_DRAW_STDDEVS = 10
_LEVELS_PER_SHUFFLE = 6
_MAX_PARTITIONS = 2**17

Source = str | None


@dataclass(frozen=True)
class MixSettings:
    """Settings for the mix size (as a multiple of the total word count), per-source epoch cap and output layout."""

    size_factor: float = 1.5
    max_epochs: float = 2
    block_words: int = 2**14
    shard_blocks: int = 2**7
    seed: int = 0


def allocate_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    size_factor: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate `size_factor` times the total size by weight, capping each source at `max_epochs` times its size."""
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(size_factor) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    sources = [
        (Fraction(size), Fraction(weight), index)
        for index, (size, weight) in enumerate(zip(sizes, weights))
    ]
    for size, weight, index in sorted(
        (entry for entry in sources if entry[1]), key=lambda entry: entry[0] / entry[1]
    ):
        targets[index] = min(
            Fraction(max_epochs) * size, remaining_words * weight / remaining_weight
        )
        remaining_words = remaining_words - targets[index]
        remaining_weight = remaining_weight - weight
    return targets


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing documents by `source`.

    `rows` has one row per document: `doc_id`, `source`, the word count `size`, `source_size`, the source's
    `target` and the number of sampled `copies`. A source's sampled word count is within half a document
    of its target. Null is treated as a regular source, texts without words are never sampled, and
    duplicate rows count as separate documents.
    """

    documents: DataFrame
    rows: DataFrame
    quotas: Sequence[int]
    settings: MixSettings

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: (
            Mapping[Source, float]
            | Callable[[Sequence[Source]], Mapping[Source, float]]
        ),
        settings: MixSettings = MixSettings(),
    ) -> MixPlan:
        """Build a mix plan. Sources without a weight are not sampled.

        `weights` may be a callable that receives the list of sources, sorted by code point with null last.
        """
        word_count = (
            r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS LONG)"
        )
        columns = aliased_columns(
            source="CAST(source AS STRING)",
            size=word_count,
            serial="monotonically_increasing_id()",
        )
        doc_sizes = checkpoint(
            with_row_key(documents, "doc_id", "source", "text").select(
                "doc_id", "row_key", *columns
            )
        )

        source_sizes = (
            doc_sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
        )
        totals = source_sizes.limit(MAX_SOURCES + 1).collect()
        if len(totals) > MAX_SOURCES:
            raise InputError(f"Expected at most {MAX_SOURCES:,} sources")
        names = [row[0] for row in totals]
        sizes = [row[1] for row in totals]
        weight_map = weights(names) if callable(weights) else weights
        if any(weight < 0 for weight in weight_map.values()):
            raise InputError("A source's weight must not be negative")
        targets = allocate_targets(
            sizes,
            [weight_map.get(name, 0) for name in names],
            settings.size_factor,
            settings.max_epochs,
        )

        records = [
            {
                "name": name,
                "source_no": source_no,
                "source_size": size,
                "target": float(target),
            }
            for source_no, (name, size, target) in enumerate(zip(names, sizes, targets))
        ]
        fields = "name: string, source_no: int, source_size: long, target: double"
        sources = F.broadcast(
            create_literal_df(documents.sparkSession, records, fields)
        )
        with_targets = doc_sizes.join(sources, F.expr("source <=> name")).drop("name")
        quotas = [math.ceil(target / settings.block_words) for target in targets]
        return cls(
            documents,
            _with_sampling_positions(with_targets, settings.seed),
            quotas,
            settings,
        )

    @property
    def n_shards(self) -> int:
        """The number of output shards."""
        return max(1, math.ceil(sum(self.quotas) / self.settings.shard_blocks))

    def placements(self) -> DataFrame:
        """Return one row per sampled document copy, with `serial`, `row_key`, `epoch` and `shard`."""
        copies = with_columns(
            self.rows.filter("copies > 0"), epoch="explode(sequence(0L, copies - 1))"
        )
        with_blocks = with_columns(
            copies,
            block=f"(epoch * source_size + middle) div {self.settings.block_words}",
        )
        shard_map = assign_blocks_to_shards(
            self.documents.sparkSession, self.quotas, self.n_shards, self.settings.seed
        )
        return with_blocks.join(shard_map.hint("merge"), ["source_no", "block"]).select(
            "serial", "row_key", "epoch", "shard"
        )

    def shuffled(self) -> DataFrame:
        """Return every sampled copy with its document columns, `epoch` and `shard`.

        Each shard is randomly ordered within a single partition, so the written files are ready for training.
        """
        distinct = deduplicate_by_row_key(
            with_row_key(self.documents),
            self.rows.selectExpr("row_key", "true AS kept"),
        )
        placements = checkpoint(self.placements().drop("serial"))
        # Salt the join to avoid skew: duplicate rows share a key and may make up much of the mix.
        salts = SaltingPlan.of(placements, "row_key")
        copies = salts.repeat(distinct).join(
            salts.deal(placements, "shard").hint("shuffle_hash"), ["row_key", SALT]
        )
        sort_key = F.xxhash64(F.lit(self.settings.seed), "row_key", "epoch")
        partitioned = copies.repartitionById(
            min(self.n_shards, _MAX_PARTITIONS), F.col("shard").cast("int")
        )
        return unpack_rows(
            partitioned.sortWithinPartitions("shard", sort_key),
            epoch=F.col("epoch"),
            shard=F.col("shard"),
        )


def _with_sampling_positions(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's `middle` word offset in its shuffled source and the number of `copies` within the target."""
    with_sort_key = with_columns(rows, lot=f"xxhash64({seed}L, row_key)")
    with_offsets = with_running_sums(
        with_sort_key, ["source_no"], ["lot", "serial"], stop="size"
    )
    with_midpoints = with_columns(with_offsets, middle="stop - (size + 1) div 2")
    copies = (
        "if(size > 0 AND target > middle, ceil((target - middle) / source_size), 0L)"
    )
    return with_midpoints.select(
        *rows.columns, "middle", *aliased_columns(copies=copies)
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Return the `shard` for each (`source_no`, `block`) pair, given the block count of each source."""
    all_quotas = json_literal(list(quotas), "array<long>")
    nodes = spark.range(1, numPartitions=1).select(
        *aliased_columns(low="0L", high=f"{n_shards}L"), all_quotas.alias("counts")
    )
    nodes = with_columns(nodes, firsts="array_repeat(0L, size(counts))")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split(nodes, sum(quotas), n_shards, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(2**level, spark.sparkContext.defaultParallelism), "low"
            )

    leaves = nodes.selectExpr(
        "low AS shard", "posexplode(arrays_zip(firsts, counts)) AS (source_no, part)"
    )
    draws = leaves.filter("part.counts > 0").withColumn(
        "quota", F.get(all_quotas, "source_no")
    )
    draws = with_columns(
        draws, draw="explode(sequence(part.firsts, part.firsts + part.counts - 1))"
    )
    permuted = f"CAST(draw AS DECIMAL(19)) * ({_STRIDE} % quota) + xxhash64({seed}L, source_no)"
    return draws.selectExpr(
        "source_no", f"CAST(pmod({permuted}, quota) AS LONG) AS block", "shard"
    )


def _split(nodes: DataFrame, n_blocks: int, n_shards: int, seed: int) -> DataFrame:
    """Split each tree node into its left and right children.

    A node covers the shards in `[low, high)` and, for each source, `counts` draws starting at offset `firsts`.
    Sources are sampled sequentially, each conditioned on the counts drawn for the previous sources.
    """

    def count_blocks(low: str, high: str) -> str:
        return f"({high} * {n_blocks}L div {n_shards} - {low} * {n_blocks}L div {n_shards})"

    drawn = _sample_hypergeometric(
        "urn.total", "own", "urn.wanted", f"{seed}L, low, high, size(urn.taken)"
    )
    update = "struct(urn.total - own AS total, urn.wanted - drawn AS wanted, array_append(urn.taken, drawn) AS taken)"
    total = count_blocks("low", "high")
    n_draws = count_blocks("low", "half")
    initial = f"struct({total} AS total, {n_draws} AS wanted, CAST(array() AS array<long>) AS taken)"
    splits = with_columns(nodes, half="(low + high + 1) div 2")
    splits = with_columns(
        splits,
        taken=f"aggregate(counts, {initial}, (urn, own) -> {let('drawn', drawn, update)}).taken",
    )

    right_counts = "zip_with(counts, taken, (a, b) -> a - b)"
    right_offsets = "zip_with(firsts, taken, (a, b) -> a + b)"
    left = "struct(low, half AS high, taken AS counts, firsts)"
    right = f"struct(half AS low, high, {right_counts} AS counts, {right_offsets} AS firsts)"
    return splits.selectExpr(f"inline(array({left}, {right}))").filter("low < high")


def _sample_hypergeometric(total: str, n_successes: str, n_draws: str, key: str) -> str:
    """Build a SQL expression that samples from a hypergeometric distribution, seeded by `key`.

    The result is how many of `n_successes` blocks appear among `n_draws` blocks drawn from `total`.
    Uses the Gumbel-max trick: iterate over the possible counts, update the log-probability by the ratio
    of consecutive probabilities, add Gumbel noise, and take the argmax.
    """
    mean = f"CAST({n_successes} AS DOUBLE) * {n_draws} / greatest({total}, 1)"
    max_deviation = f"{_MAX_DRAW_STDDEVS} * (sqrt({n_successes}) / 2 + 1)"
    lower_bound = f"greatest(0L, {n_draws} + {n_successes} - {total}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({n_successes}, {n_draws}, ceil({mean} + {max_deviation}))"

    gumbel_score = (
        f"walk.log_p - ln(-ln((pmod(xxhash64({key}, n), {2**52}) + 0.5D) / {2**52}))"
    )
    ratio = f"({n_successes} - n) / (n + 1) * ({n_draws} - n) / ({total} - {n_successes} - {n_draws} + n + 1)"
    update = f"struct(walk.log_p + ln({ratio}) AS log_p, greatest(walk.best, struct({gumbel_score} AS key, n AS n)) AS best)"
    initial = "struct(0D AS log_p, struct(double('-inf') AS key, 0L AS n) AS best)"
    return f"aggregate(sequence({lower_bound}, {upper_bound}), {initial}, (walk, n) -> {update}).best.n"
