"""Jobs that transform corpus tables into an output table of texts, token ids or neighbours.

Jobs that return ``doc_id`` and ``text`` can be chained by passing one's output as the next one's
``documents``. Invalid rows and edge cases are handled as documented by the underlying operator.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bellwright.llm import (
    chat,
    decontamination,
    near_duplicates,
    packing,
    repeats,
    secret_scan,
    style_tree,
    substring_dedup,
    toxicity,
)
from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.minhash import Similarity
from bellwright.llm.neighbours import BitIndex
from bellwright.llm.queries import LABELLED_CATEGORIES, REJECTED_CATEGORIES
from bellwright.llm.tokens import Tokenization
from bellwright.sources.inputs import Inputs


def extract_text(
    spark: SparkSession, inputs: Inputs, min_importance: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Extract the main text from ``pages``, using each page id as the ``doc_id``."""
    pages = read_corpus_table(spark, inputs, "pages")
    texts = style_tree.extract_main_text(pages, min_importance, min_pages)
    return texts.withColumnRenamed("page_id", "doc_id")


def drop_toxic(
    spark: SparkSession,
    inputs: Inputs,
    categories: Sequence[str] = LABELLED_CATEGORIES,
    reject: Sequence[str] = REJECTED_CATEGORIES,
) -> DataFrame:
    """Train a classifier on ``labels`` and drop ``documents`` in the ``reject`` categories."""
    docs, labels = (
        read_corpus_table(spark, inputs, name) for name in ("documents", "labels")
    )
    classifier = toxicity.ClassifierChain.train(docs, labels, categories)
    return toxicity.drop_toxic(docs, classifier, reject)


def drop_near_duplicates(
    spark: SparkSession, inputs: Inputs, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest id in each near-duplicate group."""
    docs = read_corpus_table(spark, inputs, "documents")
    return near_duplicates.drop_near_duplicates(
        docs, Similarity(shingle_words, threshold)
    )


def drop_contaminated(
    spark: SparkSession,
    inputs: Inputs,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop ``documents`` whose overlap with ``benchmark`` is at least ``min_hit_percent``."""
    docs, benchmark = (
        read_corpus_table(spark, inputs, name) for name in ("documents", "benchmark")
    )
    return decontamination.drop_contaminated(
        docs, benchmark, window_words=window_words, min_hit_percent=min_hit_percent
    )


def redact_secrets(
    spark: SparkSession, inputs: Inputs, sample_documents: int = 1000
) -> DataFrame:
    """Redact secrets in ``documents`` and update the ``n_chars`` column if present."""
    docs = read_corpus_table(spark, inputs, "documents")
    model = secret_scan.SecretModel.train(
        secret_scan.build_training_samples(docs, sample_documents)
    )
    return secret_scan.redact_secrets(
        docs, model, "n_chars" if "n_chars" in docs.columns else None
    )


def remove_seen_passages(
    spark: SparkSession, inputs: Inputs, window_words: int = 50
) -> DataFrame:
    """Remove passages from ``documents`` that also occur in a document with a smaller id."""
    docs = read_corpus_table(spark, inputs, "documents")
    return substring_dedup.remove_seen_passages(docs, window_words)


def remove_repeats(
    spark: SparkSession, inputs: Inputs, min_bytes: int = 400
) -> DataFrame:
    """Remove all occurrences of long repeated substrings from ``documents``.

    Partially removed UTF-8 characters become the Unicode replacement character.
    """
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, inputs, "documents"), min_bytes
    )
    return deduplicated.selectExpr(
        "* EXCEPT (kept)", "make_valid_utf8(string(kept)) AS text"
    )


def list_repeats(
    spark: SparkSession, inputs: Inputs, min_bytes: int = 400
) -> DataFrame:
    """List the long repeated substrings in ``documents``, each with all its occurrences."""
    return repeats.repeat_groups(
        read_corpus_table(spark, inputs, "documents"), min_bytes
    )


def pack(
    spark: SparkSession, inputs: Inputs, tokenizer: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Pack ``documents`` into token id sequences using the ``tokenizer`` vocabulary file."""
    docs = read_corpus_table(spark, inputs, "documents")
    return packing.pack_documents(
        docs, Tokenization.from_file(tokenizer, end_id), window
    )


def format_chats(
    spark: SparkSession, inputs: Inputs, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format ``conversations`` as training texts with a loss mask."""
    turns = read_corpus_table(spark, inputs, "conversations")
    return chat.format_conversations(turns, loss_roles=loss_roles)


def search(spark: SparkSession, inputs: Inputs, neighbours: int = 20) -> DataFrame:
    """Find the nearest ``embeddings`` for each row of ``queries``. Both tables share a schema."""
    index = BitIndex.build(read_corpus_table(spark, inputs, "embeddings"))
    return index.search(read_corpus_table(spark, inputs, "queries"), neighbours)
