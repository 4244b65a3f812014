"""Vocabulary, term counts and TF-IDF weights of the request keywords.

Keywords describe a page, so many requests share one text. TF-IDF is computed once per distinct text
and joined back to the requests. If the texts exceed the broadcast limit but the vocabulary does not,
that join would shuffle every request, so a UDF computes the weights per request instead. The
vocabulary has no size limit and stays a distributed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.fields import keyword_terms
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators.lookup import (
    Lookup,
    attach,
    get_broadcast_limit,
    total_bytes_expr,
)
from bidsift.operators.ranking import with_row_number
from bidsift.sources.storage import checkpoint, read_json, write_json
from bidsift.sources.tables import write_table

# Key each text by its hash so that a long text is not repeated for every exploded term.
TEXT_KEY = "unhex(sha2(coalesce(keywords, ''), 256))"

TERM_ORDERINGS = {"term_index": ["term"], "term_rank": ["-df", "term"]}

# Upper bound on the size of a text's TF-IDF entries relative to the size of its tokens.
_TFIDF_SIZE_FACTOR = 3.4


def aggregate_by_text(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return each distinct `keywords` text as `text_key` and `tokens`, with `n_rows` and any extra aggregates."""
    texts = (
        rows.fillna({"keywords": ""})
        .groupBy("keywords")
        .agg(*aliased_columns(n_rows="count(*)", **aggregates))
    )
    return with_columns(
        texts, text_key=TEXT_KEY, tokens=keyword_terms("keywords")
    ).drop("keywords")


def count_terms_per_text(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct `term`, with its `n_occurrences` in that text."""
    passthrough_columns = [column for column in texts.columns if column != "tokens"]
    tokens = texts.repartition("text_key").selectExpr(
        *passthrough_columns, "explode(tokens) AS term"
    )
    return tokens.groupBy(*passthrough_columns, "term").agg(
        *aliased_columns(n_occurrences="count(*)")
    )


def join_by_text_key(rows: DataFrame, text_lookup: Lookup) -> DataFrame:
    """Left join a per-text lookup to the requests on `text_key`."""
    return attach(with_columns(rows, text_key=TEXT_KEY), text_lookup).drop("text_key")


def add_terms(rows: DataFrame, terms: Lookup | Column) -> DataFrame:
    """Add `terms` from `Vocabulary.weigh` to every request, using an empty array if no term is in the vocabulary."""
    if isinstance(terms, Column):
        return rows.withColumn("terms", terms)
    return with_columns(join_by_text_key(rows, terms), terms="coalesce(terms, array())")


@dataclass(frozen=True)
class Vocabulary:
    """The fitted terms with their document frequency `df`, `n_occurrences` and smoothed `idf`.

    Fitting can add a zero-based index: `term_index` in code point order, or `term_rank` by
    descending `df`, which is the order that models use.
    """

    table: DataFrame
    n_terms: int
    size_bytes: int

    @classmethod
    def fit(cls, rows: DataFrame, numbered: str | None = None) -> Vocabulary:
        """Fit the vocabulary on the requests' keywords."""
        return cls.fit_texts(
            checkpoint(aggregate_by_text(rows, n_requests="count(*)")), numbered
        )

    @classmethod
    def fit_and_weigh(
        cls, rows: DataFrame, fitted_on: str, numbered: str | None = None
    ) -> tuple[Vocabulary, Lookup | Column]:
        """Fit on the rows matching `fitted_on` and compute TF-IDF for all rows, deduplicating texts only once."""
        texts = checkpoint(aggregate_by_text(rows, n_requests=f"count_if({fitted_on})"))
        vocabulary = cls.fit_texts(texts.filter("n_requests > 0"), numbered)
        return vocabulary, vocabulary._terms_by_text(texts)

    @classmethod
    def fit_texts(cls, texts: DataFrame, numbered: str | None = None) -> Vocabulary:
        """Fit the vocabulary on checkpointed `aggregate_by_text` output that includes `n_requests`."""
        n_requests = texts.selectExpr("coalesce(sum(n_requests), 0)").first()[0]
        counts = (
            count_terms_per_text(texts)
            .groupBy("term")
            .agg(
                *aliased_columns(
                    df="sum(n_requests)",
                    n_occurrences="sum(n_requests * n_occurrences)",
                )
            )
        )
        table = with_columns(counts, idf=f"ln({1 + n_requests}D / (1 + df)) + 1")
        table = (
            with_row_number(table, TERM_ORDERINGS[numbered], numbered)
            if numbered
            else checkpoint(table)
        )
        return cls(
            table, *table.selectExpr("count(*)", total_bytes_expr(table)).first()
        )

    def save(self, path: str) -> Vocabulary:
        """Write the vocabulary to `path` and return the stored copy."""
        stored = write_table(self.table, f"{path}/terms")
        summary = {"n_terms": self.n_terms, "size_bytes": self.size_bytes}
        write_json(stored.sparkSession, f"{path}/summary.json", summary)
        return Vocabulary(stored, **summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/terms"),
            **read_json(spark, f"{path}/summary.json"),
        )

    def weigh_texts(
        self, texts: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Replace each text's `tokens` with TF-IDF weighted `terms`, dropping texts with no vocabulary terms.

        `terms` lists the text's distinct vocabulary terms in code point order, each with its
        `n_occurrences` and its `weight`: count times IDF, L2-normalised per text.
        `extra_columns` are additional vocabulary columns to include with each term.
        """
        idf_lookup = Lookup(
            self.table.select("term", "idf", *extra_columns), ("term",), self.size_bytes
        )
        term_counts = attach(
            count_terms_per_text(texts), idf_lookup, spread_by="text_key"
        ).filter("idf IS NOT NULL")

        fields = ["term", *extra_columns, "n_occurrences"]
        entry = f"struct({', '.join(fields)}, n_occurrences * idf AS raw)"
        passthrough_columns = [column for column in texts.columns if column != "tokens"]
        text_terms = term_counts.groupBy(*passthrough_columns).agg(
            *aliased_columns(terms=f"sort_array(collect_list({entry}))")
        )

        # Sum in term order so that identical texts get exactly the same weights under any partitioning.
        fields_expr = ", ".join(f"t.{field} AS {field}" for field in fields)
        normalised_expr = f"""aggregate(
            terms, 0D, (squares, t) -> squares + t.raw * t.raw,
            squares -> transform(terms, t -> struct({fields_expr}, t.raw / sqrt(squares) AS weight)))"""
        return with_columns(text_terms, terms=normalised_expr)

    def weigh(self, rows: DataFrame) -> Lookup | Column:
        """Return the requests' TF-IDF `terms` for `add_terms`, as a per-text lookup or a column expression."""
        return self._terms_by_text(checkpoint(aggregate_by_text(rows)))

    def _terms_by_text(self, texts: DataFrame) -> Lookup | Column:
        index_columns = [name for name in TERM_ORDERINGS if name in self.table.columns]
        tokens = texts.select("text_key", "tokens")
        broadcast_limit = get_broadcast_limit(texts.sparkSession)
        if (
            self.size_bytes
            <= broadcast_limit
            < _TFIDF_SIZE_FACTOR * Lookup.measure(tokens).size_bytes
        ):
            return self._terms_in_place(index_columns)
        return Lookup.stage(
            self.weigh_texts(tokens, index_columns), "text_key", key_counts=texts
        )

    def _terms_in_place(self, extra_columns: Sequence[str]) -> Column:
        """Compute the same `terms` as `weigh_texts` from `keywords`, using a UDF and a broadcast vocabulary."""
        vocab_array = (
            self.table.select("term", *extra_columns, "idf")
            .toArrow()
            .sort_by("term")
            .to_struct_array()
            .combine_chunks()
        )
        vocab_broadcast = self.table.sparkSession.sparkContext.broadcast(vocab_array)
        long_fields_ddl = ", ".join(
            f"{name}: long" for name in (*extra_columns, "n_occurrences")
        )

        @F.arrow_udf(f"array<struct<term: string, {long_fields_ddl}, weight: double>>")
        def compute_tfidf(token_lists: pa.Array) -> pa.Array:
            vocabulary = vocab_broadcast.value
            n_terms = max(len(vocab_broadcast.value), 1)
            term_ids = (
                pc.index_in(token_lists.flatten(), vocabulary.field("term"))
                .fill_null(-1)
                .to_numpy()
            )
            flat_indices = (
                pc.list_parent_indices(token_lists).to_numpy() * n_terms + term_ids
            )[term_ids >= 0]
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            row_ids = flat_indices // n_terms
            entries = vocabulary.take(flat_indices % n_terms)
            tfidf = counts * entries.field("idf").to_numpy()
            columns = {name: entries.field(name) for name in ("term", *extra_columns)}
            columns |= {
                "n_occurrences": counts,
                "weight": tfidf / np.sqrt(np.bincount(row_ids, tfidf * tfidf))[row_ids],
            }
            offsets = np.searchsorted(row_ids, np.arange(len(token_lists) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(list(columns.values()), list(columns)),
            )

        return compute_tfidf(F.expr(keyword_terms("coalesce(keywords, '')")))


def get_top_terms(rows: DataFrame, group: str, n: int = 10) -> DataFrame:
    """Rank the n terms with the highest mean TF-IDF weight within each non-null class in `group`."""
    counts = checkpoint(
        rows.groupBy(group, "keywords").agg(*aliased_columns(n_requests="count(*)"))
    )
    texts = checkpoint(aggregate_by_text(counts, n_requests="sum(n_requests)"))
    tfidf = Vocabulary.fit_texts(texts).weigh_texts(texts.select("text_key", "tokens"))

    group_counts = counts.filter(f"{group} IS NOT NULL")
    term_totals = (
        with_columns(group_counts, text_key=TEXT_KEY)
        .join(tfidf, "text_key")
        .selectExpr(group, "n_requests", "inline(terms)")
        .groupBy(group, "term")
        .agg(
            *aliased_columns(
                n_requests="sum(n_requests)", total_weight="sum(n_requests * weight)"
            )
        )
    )
    group_sizes = Lookup.stage(
        group_counts.groupBy(group).agg(*aliased_columns(group_size="sum(n_requests)")),
        group,
    )
    means = with_columns(
        attach(term_totals, group_sizes, spread_by="term"),
        mean_weight="total_weight / group_size",
    )
    # Spark limits each partition to its top n rows per group before shuffling for this window.
    rank_expr = f"row_number() OVER (PARTITION BY {group} ORDER BY round(mean_weight, 9) DESC, term)"
    top_terms = with_columns(means, position=rank_expr).filter(f"position <= {n}")
    return top_terms.select(group, "position", "term", "n_requests", "mean_weight")
