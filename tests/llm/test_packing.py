import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bellwright.llm.bm25 import TERMS, ShardIndex, Weighting, term_counts
from bellwright.llm.packing import pack_documents
from bellwright.llm.tokens import Tokenization
from tests.llm.corpora import documents, build_corpus_with_edge_cases, words


def load_tokenization(name: str = "word_bpe_49k.json") -> Tokenization:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenization.from_file(path, end_id=2, word_by_word=name.startswith("word"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_reconstruct_documents_and_fill_sequences(spark, name):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.randint(1, 90))) for _ in range(150)]
    texts += [texts[0]] * 20 + [" ".join(words(rng, 20_000))]
    texts += ["It 's ΟΔΟΣ. \u0301e\u0301 x\xa0\x0b\x1c 12,5 <|endoftext|> İ\x00 \u2003"]
    texts += ["Ends. ends, ENDS.. ends!. . , J\u030c. É, it's. 3. <|ENDOFTEXT|>"]
    docs, expected = build_corpus_with_edge_cases(spark, texts)
    tokenization = load_tokenization(name)
    topic = F.when(F.col("doc_id") % 3 > 0, "hot")
    chunks = pack_documents(
        docs, tokenization, window=128, topic=topic, shard_bytes=80_000
    ).collect()

    token_ids = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(token_ids[chunk.doc_id])
            and 4 * chunk.length == len(chunk.ids) > 0
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    reference_tokenizer = Tokenizer.from_str(tokenization.definition)
    assert token_ids == {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected.items()
    }
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 128 and len(shards) > 2
    assert sum(length < 128 for length in sequence_lengths.values()) <= len(shards)


def test_word_by_word_encoding_matches_reference_tokenizer():
    rng = random.Random(4)
    tokenization = load_tokenization()
    symbols = [
        *"aAsStTjJ''..,!<|> \t\n1ΣİéÉǅ\u0301\u030c\xa0\x85語😀",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        "".join(rng.choices([*symbols, chr(rng.randrange(0xD800))], k=30))
        for _ in range(5000)
    ]
    texts += [" ".join(words(rng, 3000)).title()]
    texts += [
        " ".join(f"A{chr(code)}!" for code in [*range(0x3000), *range(0xF900, 0x20000)])
    ]
    encode = tokenization.encoder(pa.chunked_array([texts[:9], texts[9:]]))
    expected = Tokenizer.from_str(tokenization.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [encode(row).tolist() for row in range(len(texts))] == [
        [*encoding.ids, 2] for encoding in expected
    ]


def test_sequences_group_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(2)
    topic_words = [words(rng, 40) for _ in range(8)]
    texts = [
        " ".join(rng.choices(topic_words[n % 8], k=12) + ["the"] * 5)
        for n in range(400)
    ]
    docs = documents(spark, list(enumerate(texts)))
    chunks, repartitioned_chunks = (
        sorted(pack_documents(df, load_tokenization(), window=256).collect())
        for df in (docs, docs.repartition(7))
    )
    assert chunks == repartitioned_chunks
    topics_by_sequence = defaultdict(set)
    for chunk in chunks:
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 8)
    assert np.mean([len(topics) for topics in topics_by_sequence.values()]) < 1.4


def test_related_documents_are_colocated_with_many_shards(spark):
    rng = random.Random(5)
    texts = [
        " ".join([f"subject{n % 100}"] * 3 + rng.choices(["the", "of", "and"], k=10))
        for n in range(400)
    ]
    docs = documents(spark, list(enumerate(texts)))
    chunks, repartitioned_chunks = (
        sorted(
            pack_documents(
                df, load_tokenization(), window=256, shard_bytes=8000
            ).collect()
        )
        for df in (docs, docs.repartition(7))
    )
    topic_shard_pairs = {
        (chunk.doc_id % 100, chunk.sequence_id >> 32) for chunk in chunks
    }
    shards = {shard for _, shard in topic_shard_pairs}
    assert chunks == repartitioned_chunks and len(shards) > 10
    # A topic may be split only at the boundary between two shards.
    assert len(topic_shard_pairs) < 100 + len(shards)


def test_hot_key_term_is_split_into_balanced_shards(spark, either_plan):
    docs = documents(spark, [(n, "the same few words") for n in range(300)])
    chunks = pack_documents(docs, load_tokenization(), shard_bytes=8000).collect()
    sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks).values()
    assert sum(sizes) == 300 and len(sizes) > 10 and max(sizes) - min(sizes) <= 1


def test_scores_match_bm25_formula():
    rng = random.Random(3)
    texts = [words(rng, rng.randint(0, 50)) for _ in range(60)]
    column = pa.array([", ".join(text).upper() for text in texts])
    ((_, terms, counts),) = term_counts(column)
    weighting = Weighting.of(
        np.bincount(terms, minlength=TERMS), len(texts), counts.sum()
    )
    mean_length = np.mean(list(map(len, texts)))

    def score_term(term: str, text: list[str]) -> float:
        doc_freq = sum(term in other for other in texts)
        term_freq = text.count(term)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / mean_length))
        )

    expected = [sum(score_term(term, text) for term in set(texts[0])) for text in texts]
    assert ShardIndex(column, weighting).scores(0, 100) == pytest.approx(
        expected, rel=1e-5
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), load_tokenization()).count() == 0
