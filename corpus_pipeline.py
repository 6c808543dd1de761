"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus folder, from which it reads
labels or the benchmark. Every stage except the last preserves all input columns, including extra
columns with arbitrary names. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.decontamination import drop_contaminated
from bellwright.llm.near_duplicates import drop_near_duplicates
from bellwright.llm.queries import (
    REJECTED_CATEGORIES,
    train_classifier_chain,
    pack_with_checksums,
)
from bellwright.llm.secret_scan import (
    SecretModel,
    build_training_samples,
    redact_secrets,
)
from bellwright.llm.staging import Staged
from bellwright.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``.

    Rows are classified by text only, regardless of id. Null text is treated as empty.
    """
    return drop_toxic(docs, train_classifier_chain(spark, sf_dir), REJECTED_CATEGORIES)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Null and blank texts are kept. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% covered by n-grams from the benchmark in ``sf_dir``.

    Null and blank texts are kept. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted texts.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    model = SecretModel.train(build_training_samples(docs))
    return redact_secrets(docs, model, "n_chars" if "n_chars" in docs.columns else None)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per document chunk.

    Null text yields only the end token. Null ids are dropped, and duplicate ids are packed once.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staged = None
    for _, stage in STAGES:
        previous = staged
        staged = Staged.of(stage(spark, docs, sf_dir))
        if previous:
            previous.folder.remove()
        docs = staged.rows
    return docs
