"""Tests for the secret scanner. All keys and passwords are synthetic."""

import base64
import hashlib
import random
import re

import pytest
from pytest import approx

from bidsift.llm import queries
from bidsift.llm.secret_scan import (
    SecretScanner,
    chi_squared_tail,
    infer_encoding,
    benjamini_hochberg_threshold,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
)
from bidsift.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_spans_query_matches_reference_spans_and_digests(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in RULES
        )
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_base_spans_match_reference_on_edge_cases(spark):
    texts = [
        "😀é API_KEY' :  'abc.def=1 token=short ſecret=abcdefgh toKen=abcdefgh",
        f"token=token=abcdef passwd:{'0a' * 12} {'f' * 23} AKIA{'X' * 15} xAKIAAKIA{'7' * 12}",
        f"{generate_text(random.Random(8), 200_000)} secret = at.the.very.end",
        "a" * 100_000,
    ]
    df = with_colliding_columns(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    rows = SecretScanner.fit(df).scan(df).collect()
    assert len(rows) == len(texts) + len(
        EDGE_CASE_ROWS
    ) and preserves_colliding_columns(rows, but=["spans"])
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == find_reference_spans(row.text)


def test_redacts_random_keys_but_not_long_words(spark):
    rng = random.Random(9)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encoders[index % 4](rng.randbytes(rng.choice([15, 30, 45]))).decode()
        for index in range(200)
    ]
    words = [
        generate_text(rng, 12).replace(" ", rng.choice(["", "_", "-", "/"]))
        for _ in range(200)
    ]
    words += [
        "AbstractSingletonProxyFactoryBean",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "=" * 40,
        "-" * 40,
    ]
    df = documents(
        spark, [(id_, f"é {token} x") for id_, token in enumerate(keys + words)]
    )

    redacted = dict(
        redact(SecretScanner.fit(df).scan(df)).select("doc_id", "text").collect()
    )
    assert sum(
        redacted[id_] == "é [random] x" for id_ in range(len(keys))
    ) >= 0.95 * len(keys)
    assert [redacted[id_] for id_ in range(len(keys), len(redacted))] == [
        f"é {word} x" for word in words
    ]


def test_scan_of_empty_input_returns_no_rows(spark):
    assert (
        SecretScanner.fit(documents(spark, [])).scan(documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "statistic, freedom",
    [(3.841, 1), (5.991, 2), (15.507, 8), (24.996, 15), (82.529, 63)],
)
def test_chi_squared_tail_at_five_percent_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == approx(0.05, abs=1e-4)


def test_runs_and_serial_correlation_detect_ordered_uniform_values():
    ascending = list(range(64))
    alternating = [value for low in range(32) for value in (low, 63 - low)]
    assert (
        max(
            test(values, 64)
            for test in (runs_test, serial_correlation_test)
            for values in (ascending, alternating)
        )
        < 1e-9
    )


def test_p_values_of_random_tokens_are_approximately_uniform():
    rng = random.Random(10)
    p_values = sorted(
        randomness_p_value(rng.randbytes(32).hex(), "hex") for _ in range(2000)
    )
    assert [p_values[200], p_values[1000], p_values[1800]] == approx(
        [0.1, 0.5, 0.9], abs=0.05
    )


def test_infer_encoding_picks_smallest_matching_alphabet():
    expected = {
        "09af": "hex",
        "FADE": "upper hex",
        "XY27": "base32",
        "word": "base62",
        "a+B": "base64",
        "a+_": None,
    }
    assert {token: infer_encoding(token) for token in expected} == expected


def test_benjamini_hochberg_returns_largest_passing_p_value():
    assert (
        benjamini_hochberg_threshold({0.001: 1, 0.025: 1, 0.028: 1, 0.5: 2}, rate=0.05)
        == 0.028
    )
    assert benjamini_hochberg_threshold({0.03: 1, 0.5: 1}, rate=0.05) == 0
