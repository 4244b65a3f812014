"""Tests for language identification on held-out documents and synthetic languages."""

import random

import numpy as np
import pytest

from bidsift.llm import queries
from bidsift.llm.language import LanguageModel, build_codewords, decode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)

LANGUAGES = {
    f"l{index}": " ".join(
        consonant + vowel for consonant in consonants for vowel in "aeo"
    )
    for index, consonants in enumerate(
        ["bcd", "cdf", "fgh", "hkl", "lmn", "npr", "rst", "жшщ"]
    )
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (None, generate_text(rng, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(25)
    ]
    rows += [(1, None, "l0"), (2, "", "never seen"), (3, "unlabelled", None)]
    return LanguageModel.fit(documents(spark, rows, "lang string"), sample_rows=150)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rng = random.Random(13)
    rows = [
        (id_, generate_text(rng, 9, LANGUAGES[f"l{id_ % 2}"]), f"l{id_ % 2}")
        for id_ in range(40)
    ]
    docs_df = documents(spark, rows, "lang string")
    mislabeled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    for name, df in {"plain": docs_df, "spoilt": mislabeled_df}.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    expected, actual = (
        queries.languages(spark, f"{tmp_path}/{name}").collect()
        for name in ("plain", "spoilt")
    )
    assert expected == actual


def test_distinguishes_languages_and_flags_ambiguous_text(spark, model):
    rng = random.Random(14)
    texts = [
        generate_text(rng, 40, syllables).upper() for syllables in LANGUAGES.values()
    ]
    texts.append(
        f"{generate_text(rng, 5_000, LANGUAGES['l0'])} {generate_text(rng, 100_000, LANGUAGES['l6'])}"
    )
    *confident_rows, ambiguous_row = (
        model.predict(documents(spark, enumerate([*texts, "q"])))
        .orderBy("doc_id")
        .collect()
    )
    assert list(model.languages) == list(LANGUAGES)
    assert [(row.lang_pred, row.ambiguous) for row in confident_rows] == [
        (lang, False) for lang in [*LANGUAGES, "l6"]
    ]
    assert ambiguous_row.ambiguous and ambiguous_row.lang_pred in LANGUAGES


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.predict(
        with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")]))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_colliding_columns(
        rows, but=["score"]
    )
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )


@pytest.mark.parametrize(
    "training, expected", [([], "und"), ([(1, "kalo mi", "only")], "only")]
)
def test_handles_fewer_than_two_languages(spark, training, expected):
    model = LanguageModel.fit(documents(spark, training, "lang string"))
    assert model.predict(documents(spark, [(1, "text")])).first().lang_pred == expected
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_languages", [4, 6, 30])
def test_decode_corrects_single_bit_error(n_languages):
    codewords = build_codewords(n_languages)
    margins = 3.0 * codewords
    margins[:, 0] *= -1
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -1.5, -1.5]])
    assert decode(margins, codewords, np.ones((2, 3))).argmax() == 1
    assert decode(margins, codewords, np.array([[1, 0.5, 0.5]] * 2)).argmax() == 0
