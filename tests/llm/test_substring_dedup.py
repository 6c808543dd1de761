import random

import numpy as np
import pytest

from bellwright.llm.arrays import winnow
from bellwright.llm.count_min import CountMin
from bellwright.llm.staging import Scratch
from bellwright.llm.substring_dedup import remove_seen_passages
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_corpus_with_edge_cases,
    words,
)


def brute_force_substring_dedup(
    texts: dict[int, str], width: int
) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = tuple(text.encode().split())
        windows = [
            tokens[start : start + width] for start in range(len(tokens) - width + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated[doc_id] = [
            token for index, token in enumerate(tokens) if index not in removed
        ]
        seen.update(windows)
    return deduplicated


def test_removal_matches_brute_force(spark, either_plan):
    rng = random.Random(1)
    original = words(rng, 300)
    passage = words(rng, 70)
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(30)]
    for length in [49, 50, 51, 70] * 15:
        texts.append(words(rng, rng.randrange(40)) + passage[:length] + words(rng, 3))
    texts += [
        words(rng, 60) * 3,
        ["la"] * 200,
        ["la"] * 50,
        ["la"] * 49,
        ["La la"] * 60,
    ]
    texts += [words(rng, 70_000) + original, original + words(rng, 70_000)]
    rng.shuffle(texts)
    joined_texts = [rng.choice([" ", "\n", " \x0b\t"]).join(text) for text in texts]
    docs, texts = build_corpus_with_edge_cases(spark, joined_texts)
    rows = remove_seen_passages(docs).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: row.text.encode().split() for row in rows
    } == brute_force_substring_dedup(texts, 50)
    for row in rows:
        removed_count = sum(end - start for start, end in row.spans)
        assert row.n_words == len(texts[row.doc_id].encode().split())
        assert row.n_words - removed_count == len(row.text.encode().split())
        assert removed_count or row.text == texts[row.doc_id]


@pytest.mark.parametrize(("counters_per_key", "most_passing"), [(32, 0.02), (0.1, 1)])
def test_count_min_has_no_false_negatives_at_any_size(
    spark, counters_per_key, most_passing
):
    df = spark.range(301_000, numPartitions=5).selectExpr("id", "id % 300000 AS word")
    with Scratch() as scratch:
        sketch = CountMin.of(scratch.stage(df), "word", counters_per_key)
        candidates_df = sketch.repeated(df, spread_by="id")
        repeat_count, total = candidates_df.selectExpr(
            "count_if(word < 1000)", "count(*)"
        ).first()
    assert repeat_count == 2000 and total <= most_passing * 301_000


def test_window_anchors_are_shift_invariant():
    values = np.random.default_rng(1).integers(0, 3, 150_000)
    anchors = winnow(values, 50, 16)
    shifted_anchors = winnow(values[12_345:], 50, 16)
    keys = np.repeat(anchors.key, anchors.windows)
    assert len(keys) == 150_000 - 49 and len(anchors.key) < len(keys) / 15
    assert (
        keys[12_345:] == np.repeat(shifted_anchors.key, shifted_anchors.windows)
    ).all()


def test_empty_input_returns_no_rows(spark):
    assert remove_seen_passages(documents(spark, [])).count() == 0
