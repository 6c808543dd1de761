import random
import re

from bellwright.llm.decontamination import find_contamination
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    table,
    build_corpus_with_edge_cases,
    words,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(texts: dict[int, str], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(tokens) - 12) if tokens else 0):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    rows = []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        matched_positions, matched_ids = set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(tokens) - ngram_size + 1):
                if item_ids := ngram_index.get(tokens[start : start + ngram_size]):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_ids),
                0 < len(tokens) <= 20 * len(matched_positions),
            )
        )
    return sorted(rows)


def test_contamination_matches_brute_force(spark, either_plan):
    rng = random.Random(1)
    sources = [words(rng, size) for size in (2, 4, 5, 6, 12, 13, 14, 30, 60)]
    items = [(item_id, " ".join(source)) for item_id, source in enumerate(sources)]
    items += [
        (20, "Solitary"),
        (21, "no " * 20),
        (22, None),
        (23, "?!"),
        items[7],
        (24, items[8][1]),
    ]
    items += [(None, "an item without an id"), (20, "a second text")]
    texts = [
        "no " * 12,
        "No, " * 14,
        "É an item without an id; a second text",
        "ÉSOLITARY",
    ]
    texts += ["solitary" + " x" * 19, "solitary" + " x" * 20]
    for _ in range(200):
        source = rng.choice([*sources, sources[-1], sources[-1]])
        excerpt = apply_random_edits(rng, source, rng.randint(0, 1))[
            rng.choice([0, 0, 1, 9]) :
        ]
        padding = [words(rng, rng.choice([0, 3, 200])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(padding[0] + excerpt + padding[1])
        )
    texts.append(" ".join(words(rng, 100_000) + sources[5]))
    docs, expected_texts = build_corpus_with_edge_cases(spark, texts)
    result = find_contamination(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert sorted(result.collect()) == brute_force_contamination(expected_texts, items)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert result.collect() == [(1, 2, 0, [], False)]
