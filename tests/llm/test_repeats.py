import random
import re
from collections import Counter, defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from bellwright.llm.repeats import remove_repeats, repeat_groups
from bellwright.llm.suffix_array import maximal_repeats
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_corpus_with_edge_cases,
    words,
)


def generate_repetitive_texts() -> list[str]:
    rng = random.Random(1)
    original, passage, line = (words(rng, size) for size in (60, 12, 3))
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(25)]
    for shared in [passage, line] * 25:
        texts.append(words(rng, rng.randrange(9)) + shared + words(rng, 6))
    texts += [words(rng, 9) * 3, words(rng, 12_000) + original[:20]]
    letters = "".join(rng.choices("abcdefgh", k=200))
    edge_cases = [
        letters[:40],
        letters[:40],
        letters[50:89],
        letters[50:89],
        "z" * 41,
        "éa" * 500,
    ]
    boundary_cases = [letters[100:130], letters[130:160], letters[100:160]]
    return [" ".join(text) for text in texts] + edge_cases + boundary_cases


def brute_force_masks(texts: dict[int, bytes], width: int) -> dict[int, bytearray]:
    window_counts = Counter(
        data[n : n + width]
        for data in texts.values()
        for n in range(len(data) - width + 1)
    )
    masks = {doc_id: bytearray(len(data)) for doc_id, data in texts.items()}
    for doc_id, data in texts.items():
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                masks[doc_id][start : start + width] = b"x" * width
    return masks


def test_removal_matches_brute_force(spark, either_plan):
    docs, texts = build_corpus_with_edge_cases(spark, generate_repetitive_texts())
    texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(mask),
            [run.span() for run in re.finditer(b"x+", mask)],
            bytes(byte for byte, removed in zip(texts[doc_id], mask) if not removed),
        )
        for doc_id, mask in brute_force_masks(texts, 40).items()
    ]
    assert sorted(
        remove_repeats(docs, min_bytes=40, bucket_pieces=6).collect()
    ) == sorted(expected)


def test_groups_list_all_occurrences_and_cover_all_repeats(spark):
    texts = dict(enumerate(text.encode() for text in generate_repetitive_texts()))
    groups = defaultdict(list)
    masks = {doc_id: bytearray(len(data)) for doc_id, data in texts.items()}
    docs = documents(spark, list(enumerate(generate_repetitive_texts())))
    for repeat_id, length, doc_id, start in repeat_groups(docs, min_bytes=40).collect():
        groups[repeat_id, texts[doc_id][start : start + length]].append((doc_id, start))
        masks[doc_id][start : start + length] = b"x" * length
    assert masks == brute_force_masks(texts, 40)
    assert len(groups) == len({repeat_id for repeat_id, _ in groups})
    for (_, substring), occurrences in groups.items():
        lookahead = re.compile(b"(?=%s)" % re.escape(substring))
        matching_docs = [
            (doc_id, data) for doc_id, data in texts.items() if substring in data
        ]
        assert sorted(occurrences) == [
            (n, m.start())
            for n, data in matching_docs
            for m in lookahead.finditer(data)
        ]


def test_long_passage_forms_one_group_with_all_occurrences(spark, either_plan):
    rng = random.Random(2)
    passage, duplicate = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (3000, 900)
    )
    texts = [
        f"1{passage}2",
        f"333{passage}4{passage}",
        passage,
        duplicate,
        duplicate,
        "no repeat",
    ]
    docs, _ = build_corpus_with_edge_cases(spark, texts)
    groups = defaultdict(list)
    for repeat_id, length, doc_id, start in repeat_groups(docs, min_bytes=40).collect():
        groups[repeat_id, length].append((doc_id, start))
    assert sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    ) == [
        (900, [(3, 0), (4, 0)]),
        (3000, [(0, 1), (1, 3), (1, 3004), (2, 0)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text("ab", max_size=4)] * 2), min_size=1, max_size=7))
def test_maximal_repeats_match_brute_force(contexts):
    def find_groups(left: int, right: int) -> set[frozenset[int]]:
        members_by_context = defaultdict(set)
        for member, (before, after) in enumerate(contexts):
            if len(before) >= left and len(after) >= right:
                members_by_context[before[len(before) - left :], after[:right]].add(
                    member
                )
        return {
            frozenset(members)
            for members in members_by_context.values()
            if len(members) > 1
        }

    expected = [
        (left, right, members)
        for left, right in product(range(5), repeat=2)
        for members in find_groups(left, right)
        - find_groups(left + 1, right)
        - find_groups(left, right + 1)
        if left + right >= 3
    ]
    actual = maximal_repeats(
        [((before + after).encode(), len(before)) for before, after in contexts], 3
    )
    assert Counter(
        (left, right, frozenset(members)) for left, right, members in actual
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert repeat_groups(documents(spark, [])).count() == 0
