"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re
import string

import pytest

from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.secret_scan import (
    SecretModel,
    find_secrets,
    build_training_samples,
    redact_secrets,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def model(spark, sample_site):
    return SecretModel.train(
        build_training_samples(read_corpus_table(spark, sample_site, "documents"), 200)
    )


def reference_secret_scan(text: str, assigned_group: int = 0) -> list[tuple]:
    matches = [
        *(
            (m.start(assigned_group), 0, m.end())
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if m[2][7:]
        ),
        *(
            (m.start(), 1, m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if m[0][15:]
        ),
        *((m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m[0][31:]),
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(matches)
    ]


def test_rules_match_reference_regexes(spark, model):
    parts = [
        "Token",
        "API_key",
        "secret",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀é",
        "short",
    ]
    parts += ["AKIA", "ABCDEFGH1234", "0123456789abcdef", "hunter2.hunter2"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=size)) for size in [60] * 200 + [40_000]]
    secrets = dict(
        find_secrets(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert len(reference_secret_scan(texts[-1])) > 512
    for doc_id, text in enumerate(texts):
        rule_spans = [span for span in secrets[doc_id] if span.kind != "random"]
        assert [
            (span.kind, span.start, span.end) for span in rule_spans
        ] == reference_secret_scan(text)
        assert sorted(
            (span.kind, span.value_start, span.end) for span in rule_spans
        ) == sorted(reference_secret_scan(text, assigned_group=2))
        assert [span.start for span in secrets[doc_id]] == sorted(
            span.start for span in secrets[doc_id]
        )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model, data_dir):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in [*alphabets, "0123456789abcdef"] * 100
    ]
    prose_df = read_corpus_table(spark, str(data_dir / "sf0.1"), "documents").where(
        "doc_id > 9950"
    )
    prose_words = [
        word
        for (text,) in prose_df.select("text").collect()
        for word in re.findall(" ([a-z]+) ", text)
    ]
    identifiers = [
        sep.join(rng.choices(prose_words, k=5)) for sep in ["_", "-", "/", ""] * 100
    ]
    rows = list(enumerate(f"é {token}." for token in keys + identifiers))
    flagged_ids = {
        row.doc_id
        for row in find_secrets(documents(spark, rows), model).collect()
        if row.secrets
    }
    assert len(flagged_ids & set(range(len(keys)))) >= 0.97 * len(keys)
    assert len(flagged_ids - set(range(len(keys)))) <= 0.01 * len(identifiers)


def test_model_learns_randomness_from_labels(spark):
    rows = [("ab" * 10, True), ("xy" * 10, False)] * 50 + [
        (None, True),
        ("", False),
        ("é", None),
    ]
    model = SecretModel.train(
        spark.createDataFrame(rows, "sample STRING, is_random BOOLEAN")
    )
    (row,) = find_secrets(
        documents(spark, [(1, "xy" * 9 + " " + "ab" * 9)]), model
    ).collect()
    assert row.secrets == [("random", 19, 37, 19)]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, model):
    digest = "9f86d081884c7d659a2feaa0c55ad015"
    docs = documents(
        spark, [(1, f"😀 token='x.{digest}.y' and {digest}"), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    first_row, *other_rows = redacted_df.collect()
    assert first_row.text == "😀 token='<SECRET>' and <SECRET>"
    assert other_rows == docs.collect()[1:]


def test_handles_edge_case_rows_and_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_model = SecretModel.train(build_training_samples(empty_df))
    assert find_secrets(empty_df, untrained_model).count() == 0
    actual = find_secrets(documents(spark, EDGE_CASE_ROWS), untrained_model).collect()
    assert actual == [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
