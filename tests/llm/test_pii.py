"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from bidsift.llm import queries
from bidsift.llm.pii import LabelModel, PiiClassifier
from bidsift.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import get_physical_plan

EXTRA_REDACTION_CASES = {
    "Dear Maria Quenneville, welcome": "Dear [name], welcome",
    "ask Mr. John Q. Sample today": "ask Mr. [name] today",
    "please call (212) 555-0187 now": "please call [phone] now",
    "write to jo.doe [at] example [dot] org.": "write to [email].",
    "SSN: 536-90-4399": "SSN: [ssn]",
    "IBAN DE89 3704 0044 0532 0130 00 thanks": "IBAN [iban] thanks",
    "lives at 12 Quince Street now": "lives at [address] now",
    "client 2001:db8::8a2e:370:7334 left": "client [ip] left",
    "😀 a@b.org+1 (212) 555-0100 é": "😀 [email][phone] é",
}
NON_PII_TEXTS = [
    "The Grand Canyon is deep",
    "Boom Boom Boom",
    "order 000-12-3456",
    "version 1.2.3.400",
    "at 12:30:45",
]


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return (
        14 <= len(digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untrained(spark):
    return PiiClassifier.fit(documents(spark, []))


def test_query_hashes_base_spans_and_does_not_flag_plain_prose(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = queries.personal_data_spans(spark, sample_dir)
    rows = result_df.collect()
    assert len(rows) == len(texts) and not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result_df)
    )
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or row.spans == ""


def test_base_spans_match_reference_on_fuzzed_and_edge_case_texts(spark, untrained):
    rng = random.Random(11)
    fragments = [
        *"ab@@..-+ ()é😀\n",
        "0",
        "25",
        "256",
        "007",
        "1.2.",
        "4111",
        "4242 ",
        "+1 ",
        "555-0100",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.0.00.255",
        "4242 4242 4242 4242 1",
    ]
    rows = untrained.scan(
        with_colliding_columns(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    ).collect()

    assert len(rows) == len(texts) + len(
        EDGE_CASE_ROWS
    ) and preserves_colliding_columns(rows, but=["spans"])
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.is_base
        ] == find_reference_spans(row.text)
    assert {span.kind for row in rows for span in row.spans if span.is_base} == {
        rule[0] for rule in RULES
    }


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark, untrained):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 10_000,
    ]
    result_df = untrained.scan(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert result_df.selectExpr("size(spans)", "array_max(spans.end)").collect() == [
        *[(0, None)] * 3,
        (1, 200_003),
        (10_000, 99_999),
    ]


def test_classifier_detects_pii_missed_by_base_patterns(spark):
    docs_df = documents(spark, enumerate([*EXTRA_REDACTION_CASES, *NON_PII_TEXTS] * 3))
    redacted_rows = (
        redact(PiiClassifier.fit(docs_df).scan(docs_df)).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == [
        *EXTRA_REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ] * 3


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6])
    labels = np.where(rng.random((60_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((60_000, 3)) < accuracies, labels, -labels) * (
        rng.random((60_000, 3)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.real_share == pytest.approx(0.3, abs=0.02)
    assert model.reliabilities[:, 1, 2] == pytest.approx(0.8 * accuracies, abs=0.03)
