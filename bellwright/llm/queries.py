"""Queries that run each operator on a full corpus table and return compact, comparable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.llm.chat import ChatTemplate, format_conversations
from bellwright.llm.corpus import read_corpus_table
from bellwright.llm.decontamination import find_contamination
from bellwright.llm.expressions import total_span_length
from bellwright.llm.minhash import Similarity
from bellwright.llm.near_duplicates import near_duplicate_groups
from bellwright.llm.neighbours import BitIndex
from bellwright.llm.packing import pack_documents
from bellwright.llm.repeats import remove_repeats
from bellwright.llm.secret_scan import (
    MODEL_KIND,
    RULES,
    SecretModel,
    find_secrets,
    build_training_samples,
)
from bellwright.llm.style_tree import extract_main_text
from bellwright.llm.substring_dedup import remove_seen_passages
from bellwright.llm.tokens import Tokenization
from bellwright.llm.toxicity import ClassifierChain, score_toxicity
from bellwright.sources.inputs import Inputs

# Columns of the `labels` table in classifier chain order, and the subset used to reject documents.
LABELLED_CATEGORIES = ("quality", "toxic")
REJECTED_CATEGORIES = ("toxic",)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def secret_spans(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's match counts by rule, a hash of those spans, and all spans as text.

    ``value_spans`` lists the same spans without their labels, i.e. the ranges to redact.
    """
    docs = read_corpus_table(spark, inputs, "documents")
    secrets_df = find_secrets(docs, SecretModel.train(build_training_samples(docs)))

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def format_spans(secrets: Column, start_key: str = "start") -> Column:
        items = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s[start_key], s["end"])
        )
        return F.array_join(items, ",")

    rule_matches = F.filter("secrets", lambda s: s["kind"] != MODEL_KIND)
    return secrets_df.select(
        "doc_id",
        *(count_matches(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(secrets_df.secrets).alias("spans"),
        format_spans(secrets_df.secrets, "value_start").alias("value_spans"),
    )


def extract_page_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, inputs, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, inputs, "documents")
    return near_duplicate_groups(docs, Similarity(shingle_words=3, threshold=0.85))


def train_classifier_chain(spark: SparkSession, inputs: Inputs) -> ClassifierChain:
    """Train a classifier chain on the corpus's documents and labels."""
    docs, labels = (
        read_corpus_table(spark, inputs, name) for name in ("documents", "labels")
    )
    return ClassifierChain.train(docs, labels, LABELLED_CATEGORIES)


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's probability per labelled category and whether it is rejected."""
    docs = read_corpus_table(spark, inputs, "documents")
    return score_toxicity(
        docs, train_classifier_chain(spark, inputs), REJECTED_CATEGORIES
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 4096 tokens and add a checksum to each piece.

    Documents are sharded by language if they have a ``lang`` column. The vocabulary file is loaded
    from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenization = Tokenization.from_file(path, END_OF_DOCUMENT, word_by_word=True)
    language = F.col("lang") if "lang" in docs.columns else None
    pieces = pack_documents(docs, tokenization, topic=language)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack_with_checksums` on all documents and drop the token ids."""
    return pack_with_checksums(
        read_corpus_table(spark, inputs, "documents"), tokenizer_dir
    ).drop("ids")


def conversation_digests(turns: DataFrame, **options: int) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the output.

    Each hash covers a whole conversation, so unlike formatting, this collects all parts of a
    conversation into a single row.
    """
    template = ChatTemplate()
    parts = format_conversations(turns, template, self_contained=False, **options)
    part_struct = F.struct(
        "part",
        "text",
        F.array_join(template.texts_under(parts.text, parts.loss_spans), "").alias(
            "loss"
        ),
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part_struct)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumn("turns", template.turns_of(F.array_join("parts.text", "")))
        .withColumn("loss", F.array_join("parts.loss", ""))
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256)"
            " AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def benchmark_overlaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, inputs, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_corpus_table(spark, inputs, "embeddings")
    return BitIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


def repeated_bytes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a hash of what remains."""
    return remove_repeats(read_corpus_table(spark, inputs, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def seen_passages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return counts and a hash of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_seen_passages(read_corpus_table(spark, inputs, "documents")).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
