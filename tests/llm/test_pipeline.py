"""Tests for the corpus pipeline on injected bad records, edge cases and empty input. All text is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df

JUNK = range(100, 130)
COPY = 200
NEAR_COPY = 201
LEAK = 202


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(19)
    path = tmp_path_factory.mktemp("corpus")
    texts = {id_: generate_text(rng, rng.randint(100, 200)) for id_ in range(60)}
    benchmark_text = generate_text(rng, 25)
    texts |= {
        id_: generate_text(rng, rng.randint(100, 200)).upper().replace(" ", "!! ")
        for id_ in JUNK
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: replace_random_words(rng, texts[2], 1),
        LEAK: f"{generate_text(rng, 120)} {benchmark_text}",
    }
    rows = [(id_, text, [None, "a", "b"][id_ % 3]) for id_, text in texts.items()] + [
        (*row, None) for row in EDGE_CASE_ROWS
    ]

    labels = (
        [(id_, 1) for id_ in range(40)]
        + [(id_, 0) for id_ in JUNK[:20]]
        + [(id_, 1) for id_, _ in EDGE_CASE_ROWS]
    )
    with_colliding_columns(documents(spark, rows, "source string")).write.parquet(
        f"{path}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_its_injected_bad_records(spark, folder, tmp_path):
    mixed_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()

    paths = [
        f"{folder}/documents.parquet",
        *(f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    stage_dfs = [spark.read.parquet(path) for path in paths]
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs)
    ids = [
        {row.doc_id for row in df.filter("doc_id BETWEEN 0 AND 899").collect()}
        for df in stage_dfs
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(JUNK),
        {COPY},
        {NEAR_COPY},
        {LEAK},
    ]

    clean_texts = {row.text for row in stage_dfs[-1].collect()}
    text_counts = Counter(row.text for row in mixed_rows)
    assert (
        text_counts.keys() <= clean_texts
        and max(text_counts.values()) == 2
        and preserves_colliding_columns(mixed_rows)
    )
    n_words = sum(len((text or "").split()) for text in clean_texts)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=300
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    result_df = stage(spark, documents(spark, [], "source string"), folder)
    assert (
        result_df.columns[:3] == ["doc_id", "text", "source"]
        and result_df.collect() == []
    )
