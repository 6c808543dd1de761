"""Tests for toxicity classification. The toxic words and their labels are synthetic."""

import random

import numpy as np
import pytest

from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.toxicity import ClassifierChain, drop_toxic, score_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, documents, table, words

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id BIGINT, insult INT, threat INT, toxic INT"


def made_up(num_docs: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(num_docs):
        is_insult, is_threat = rng.random() < 0.2, rng.random() < 0.2
        text = words(rng, rng.randint(10, 60))
        text += [f"{rng.randrange(30)}grub!" for _ in range(2 * is_insult)]
        text += [f"“{rng.randrange(30)}SMITE”" for _ in range(2 * is_threat)]
        texts.append((doc_id, " ".join(text)))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    """Train a chain whose last category has so few labels it must rely on earlier classifiers."""
    texts, labels = made_up(1500, seed=1)
    labels = [(*row[:3], row[3] if row[0] < 60 else None) for row in labels]
    labels += [labels[0], (None, 1, 1, 1), (10**6, 1, 1, 1), (-1, 0, 0, 0)]
    docs = documents(spark, texts + EDGE_CASE_ROWS)
    return ClassifierChain.train(docs, table(spark, labels, LABELS_SCHEMA), CATEGORIES)


def test_later_classifier_uses_earlier_predictions(spark, chain):
    texts, labels = made_up(400, seed=2)
    scored_rows = score_toxicity(documents(spark, texts), chain, ["toxic"]).collect()
    assert (
        np.mean([row.rejected == labels[row.doc_id][3] for row in scored_rows]) > 0.97
    )
    assert (chain.links[2].chain_weights[1:] > 2).all()


def test_overfitted_classifier_gets_low_chain_weight(spark):
    rng = random.Random(3)
    texts = [(doc_id, " ".join(words(rng, 400))) for doc_id in range(500)]
    labels = [(doc_id, *[int(rng.random() < 0.1)] * 3) for doc_id in range(500)]
    chain = ClassifierChain.train(
        documents(spark, texts), table(spark, labels, LABELS_SCHEMA), CATEGORIES[:2]
    )
    assert len(chain.links[0].features) > 50
    assert chain.links[1].chain_weights[1] < 1


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, str(data_dir / "sf0.1"), t)
        for t in ("documents", "labels")
    )
    chain = ClassifierChain.train(
        docs, labels.where("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    scored_df = score_toxicity(docs, chain, ["toxic"]).join(
        labels.where("doc_id % 4 = 0"), "doc_id"
    )
    rejected, toxic = np.array(scored_df.select("rejected", "toxic").collect(), bool).T
    assert rejected[toxic].mean() > 0.8
    assert rejected[~toxic].mean() < 0.01


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, chain):
    toxic_text = " ".join(
        words(random.Random(4), 100_000) + [f"{n % 30}grub" for n in range(3000)]
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, toxic_text)])
    assert drop_toxic(docs, chain, ["toxic"]).collect() == docs.collect()[:-1]
    assert drop_toxic(docs, chain, []).count() == docs.count()


def test_rejects_nothing_without_training_labels(spark):
    chain = ClassifierChain.train(
        documents(spark, []), table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert score_toxicity(documents(spark, []), chain, CATEGORIES).count() == 0
    assert drop_toxic(
        documents(spark, EDGE_CASE_ROWS), chain, CATEGORIES
    ).count() == len(EDGE_CASE_ROWS)
