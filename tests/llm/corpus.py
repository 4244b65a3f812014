"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = "row row_key kept _stays _salt size score spans features found serial node lines text.x".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, "a text without an id"),
    (None, None),
    (903, "one id on two texts"),
    (903, "and this is the other"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (-5, "Ünïcode stays İ 𝒳 😀 whole\x00 too"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the DDL string `extra_schema`."""
    return create_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMN_NAMES`, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def preserves_colliding_columns(rows: Iterable, but: Iterable[str] = ()) -> bool:
    """Return whether the colliding columns are unchanged, ignoring those in `but`, which the operator overwrites."""
    return all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMN_NAMES
        if name not in but
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu ra se ti vo ze bu"
) -> str:
    """Generate `n_words` random, space-separated words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def tokens(text: str | None) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
