"""End-to-end pipeline tests. The corpus, including its toxic words and credential, is synthetic."""

import random

import pytest

import corpus_pipeline
from bellwright.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    table,
    words,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
TOXIC_DOC_IDS = {*range(0, 300, 5), 300}
COPIES = {302, 303}
CONTAMINATED = {304}
WITH_SECRET = 306


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = words(rng, 20)
    texts = [words(rng, 100) for _ in range(301)]
    # The toxic document's near-duplicate is kept: the original is dropped before deduplication.
    texts += [texts[300], texts[1], apply_random_edits(rng, texts[2], 1)]
    texts += [words(rng, 50) + benchmark_item, words(rng, 2000) + benchmark_item]
    texts += [["password=hunter2hunter2", *words(rng, 30)]]
    texts = [
        " ".join(text + ["grub", "smite"] * 2 * (n in TOXIC_DOC_IDS))
        for n, text in enumerate(texts)
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": table(
            spark, rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
        ),
        "labels": table(
            spark,
            [(n, n % 2, int(n in TOXIC_DOC_IDS)) for n in range(200)],
            "doc_id BIGINT, quality INT, toxic INT",
        ),
        "benchmark": table(
            spark, [(1, " ".join(benchmark_item))], "item_id BIGINT, text STRING"
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    expected, expected_dtypes = {row.doc_id: row for row in docs.collect()}, docs.dtypes
    for (name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, {*COPIES, None}, CONTAMINATED, ()]
    ):
        docs = stage(transform(spark, docs, corpus))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "secrets":
            row = expected[WITH_SECRET]
            text = row.text.replace("hunter2hunter2", "<SECRET>")
            expected[WITH_SECRET] = (
                WITH_SECRET,
                text,
                "en",
                "web",
                len(text),
                *row[5:],
            )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id: row for row in docs.collect()} == expected


def test_run_packs_remaining_documents(spark, corpus):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()}
    assert (
        packed_ids
        == {*range(307), *EDGE_CASE_TEXTS} - TOXIC_DOC_IDS - COPIES - CONTAMINATED
    )


def test_every_stage_handles_empty_input(spark, corpus):
    for _, transform in corpus_pipeline.STAGES:
        assert transform(spark, table(spark, [], SCHEMA), corpus).count() == 0
