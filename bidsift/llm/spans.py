"""SQL expressions over the sensitive spans of a text.

`spans` is an array of structs sorted by `start`. Each has `start` and `end` (0-based code point offsets, end
exclusive), a `kind`, `is_base` (detected by a fixed rule) and a `score`. Spans may overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns

SPANS_TYPE = (
    "array<struct<start: int, end: int, kind: string, is_base: boolean, score: double>>"
)


def let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan over an array of non-negative integers, using a function such as 'greatest'.

    Doubling the stride at each step takes O(n log n) work, whereas appending to an array would take O(n^2).
    """
    step = f"transform(sums, (own, place) -> {combine}(own, coalesce(get(sums, place - shiftleft(1, power)), 0)))"
    powers = "sequence(0, CAST(log2(greatest(size(terms), 1)) AS INT))"
    return let("terms", values, f"aggregate({powers}, terms, (sums, power) -> {step})")


def redact(df: DataFrame) -> DataFrame:
    """Replace each span in `text` with `[<kind>]`. Overlapping spans share one placeholder; null text stays null."""
    prev_end = "coalesce(get(reach, i - 1), 0)"
    gap = f"array_join(slice(chars, {prev_end} + 1, span.start - {prev_end}), '')"
    segments = f"transform(spans, (span, i) -> if(span.start < {prev_end}, '', concat({gap}, '[', span.kind, ']')))"
    tail = "slice(chars, array_max(reach) + 1, size(chars))"
    joined = let(
        "reach",
        prefix_scan("spans.end", "greatest"),
        f"array_join(concat({segments}, {tail}), '')",
    )
    redacted = let("chars", "split(text, '')", joined)
    return df.withColumn("text", F.expr(f"if(size(spans) > 0, {redacted}, text)"))


def span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Return columns for the base span count per kind, a digest of the base spans, and all spans as a string."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"CAST(size(filter(spans, span -> span.is_base AND span.kind = '{kind}')) AS LONG)"
        for kind in kinds
    }
    base_digest = f"sha2({serialize_spans('filter(spans, span -> span.is_base)')}, 256)"
    return aliased_columns(
        **counts, base_sha256=base_digest, spans=serialize_spans("spans")
    )
