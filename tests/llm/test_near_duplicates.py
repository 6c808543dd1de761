import random
from itertools import combinations

import numpy as np
import pytest

from bellwright.llm.minhash import CirculantMinHash, Similarity
from bellwright.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_corpus_with_edge_cases,
    words,
)


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else []
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(filter(shingles.get, texts), 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    }


def test_groups_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    base_text, passage, chained_text, long_text = (
        words(rng, n) for n in (200, 120, 100, 30_000)
    )
    # Variants of one text that span many blocks, with similarities above and below the threshold.
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(80)]
    texts += [passage + words(rng, rng.randint(5, 30)) for _ in range(40)]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(25)
    ]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [passage] * 30 + [long_text, apply_random_edits(rng, long_text, 100)]
    # This pair shares 17 of 20 shingles, exactly at the 0.85 threshold.
    texts += [[f"w{n}" for n in range(22)], [f"w{n}" for n in range(19)]]
    texts += [["Hi", "YOU"], ["hi\tyou\n"], ["É"], ["é"]]
    rng.shuffle(texts)
    docs, expected_texts = build_corpus_with_edge_cases(
        spark, [" ".join(text) for text in texts]
    )
    groups = near_duplicate_groups(docs, Similarity(3, 0.85), block_documents=12)
    assert sorted(groups.collect()) == sorted(
        brute_force_near_duplicates(expected_texts, 3, 85)
    )


def test_minhash_estimates_jaccard_similarity():
    rng = np.random.default_rng(1)
    minhash = CirculantMinHash(256, seed=0)
    for size in (10, 1000, 300_000):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(shingles[: size * 8 // 10])
        right = np.sort(shingles[size * 2 // 10 :])
        assert np.isin(minhash.signature(left), left).all()
        estimated_jaccard = (minhash.signature(left) == minhash.signature(right)).mean()
        assert estimated_jaccard == pytest.approx(0.6, abs=0.1)


def test_rejects_too_few_lsh_bands_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        Similarity(threshold=0.5)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
