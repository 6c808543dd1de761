"""Toxicity scoring with a chain of linear classifiers (Read et al., "Classifier Chains", 2011).

Categories are predicted sequentially. Each classifier is a logistic regression over a text's
hashed words and stems, plus the probabilities of all preceding categories. Training uses
out-of-fold predictions for those probabilities, so that each classifier learns how reliable
they are on unseen texts. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.llm.arrays import lengths_to_offsets, chunks, unique_counts, run_offsets
from bellwright.llm.corpus import prepare_documents
from bellwright.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from bellwright.llm.staging import Scratch
from bellwright.llm.words import hash_terms, replace_unicode_punctuation

_FEATURE_BITS = 21
_STEM_BYTES = 5
_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])

# Each classifier selects at most this many features with a significant chi-squared statistic.
_FEATURES_PER_CLASSIFIER = 4096
_MIN_CHI_SQUARED = 10.8


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category.

    ``chain_weights`` holds the bias followed by one weight per preceding category.
    """

    category: str
    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    threshold: float = 0.5

    def probabilities(
        self, text_features: SparseMatrix, chain_features: np.ndarray
    ) -> np.ndarray:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        selected = text_features.in_columns(weights != 0)
        return sigmoid(selected.times(weights) + chain_features @ self.chain_weights)


@dataclass(frozen=True)
class ClassifierChain:
    links: tuple[CategoryClassifier, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 4,
        max_examples: int = 20_000,
        max_entries: int = 8_000_000,
        penalty: float = 0.02,
    ) -> "ClassifierChain":
        """Fit one classifier for each of ``categories``, which are 0/1 columns of ``labels``.

        Training samples the labelled documents by a hash of the id, up to ``max_examples``
        documents and ``max_entries`` non-zero feature values in total. Each classifier's threshold
        maximizes its out-of-fold F1 score.

        Documents are deduplicated as in `deduplicate_by_id`. Null labels are treated as unknown,
        multiple labels for a document resolve to the maximum, and labels without a matching
        document are ignored. A category with no positive labels flags nothing.
        """
        matrix, targets = _collect_training_sample(
            docs, labels, categories, max_examples, max_entries
        )
        fold_ids = np.arange(matrix.height) % folds
        chain_features = np.ones((matrix.height, 1))
        models = []
        for category, values in zip(categories, targets):
            positive, labelled = values > 0, ~np.isnan(values)
            oof_probs = np.zeros(matrix.height)
            for fold in range(folds):
                held_out = fold_ids == fold
                model = _fit_classifier(
                    category,
                    matrix,
                    chain_features,
                    positive,
                    labelled & ~held_out,
                    penalty,
                )
                oof_probs[held_out] = model.probabilities(matrix, chain_features)[
                    held_out
                ]
            model = _fit_classifier(
                category, matrix, chain_features, positive, labelled, penalty
            )
            models.append(
                replace(
                    model,
                    threshold=_best_threshold(oof_probs[labelled], positive[labelled]),
                )
            )
            chain_features = np.column_stack([chain_features, oof_probs])
        return cls(tuple(models))

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""
        models = self.links
        categories = [model.category for model in self.links]

        def score(texts: pa.Array) -> pa.Array:
            chunk_scores = [np.empty((0, len(categories)))]
            for chunk in chunks([pa.record_batch({"text": texts})]):
                matrix = _features(chunk["text"])
                chain_features = np.ones((len(chunk), 1))
                for model in models:
                    chain_features = np.column_stack(
                        [chain_features, model.probabilities(matrix, chain_features)]
                    )
                chunk_scores.append(chain_features[:, 1:])
            return pa.StructArray.from_arrays(
                list(np.concatenate(chunk_scores).T), categories
            )

        schema = ", ".join(f"`{name}` DOUBLE" for name in categories)
        # Mark the UDF as nondeterministic so that the optimizer does not duplicate it in filters.
        return F.arrow_udf(score, schema).asNondeterministic()(
            F.coalesce(text, F.lit(""))
        )

    def flags(self, probabilities: Column, categories: Sequence[str]) -> Column:
        """Return whether any of ``categories`` exceeds its threshold."""
        thresholds = {model.category: model.threshold for model in self.links}
        above_threshold = [
            probabilities[name] > thresholds[name] for name in categories
        ]
        return F.array_contains(F.array(F.lit(False), *above_threshold), True)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, reject_categories: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, a ``<category>_probability`` column per category, and ``rejected``.

    A row is rejected if any of ``reject_categories`` is flagged. Every row is scored on its full
    text, even if its id is null or duplicated. Null text is treated as empty and scores the same
    as a text with no predictive words. Other columns are ignored.
    """
    scored = docs.select("doc_id", chain.probabilities(F.col("text")).alias("scores"))
    return scored.select(
        "doc_id",
        *(
            scored.scores[model.category].alias(f"{model.category}_probability")
            for model in chain.links
        ),
        chain.flags(scored.scores, reject_categories).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, reject_categories: Sequence[str]
) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, preserving all input columns."""
    scores = chain.probabilities(F.col("text")).alias("scores")
    scored = docs.select(F.struct("*").alias("row"), scores)
    return scored.where(~chain.flags(scored.scores, reject_categories)).select("row.*")


def _features(texts: pa.Array) -> SparseMatrix:
    """Compute length-normalized features: the square root of each word and stem frequency."""
    terms = hash_terms(replace_unicode_punctuation(texts))
    hashes = np.stack([terms.hashes, terms.stems(_STEM_BYTES)]) >> (64 - _FEATURE_BITS)
    entries, counts = unique_counts(
        (terms.owners() << _FEATURE_BITS | hashes.view(np.int64)).ravel()
    )
    rows = entries >> _FEATURE_BITS
    columns = entries & ((1 << _FEATURE_BITS) - 1)
    return SparseMatrix(
        rows, columns, np.sqrt(counts / np.diff(terms.bounds)[rows]), len(texts)
    )


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        matrix = _features(chunk["text"])
        offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
        entries = np.empty(len(matrix.rows), _ENTRY_DTYPE)
        entries["column"], entries["value"] = matrix.columns, matrix.values
        packed = [
            row_entries.tobytes() for row_entries in np.split(entries, offsets[1:-1])
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "entries": np.diff(offsets), "packed": packed}
        )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_entries: int,
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sample's feature matrix and one row of labels per category (NaN if unknown)."""
    texts = prepare_documents(docs)
    max_labels = F.array(*(F.max(F.col(name).cast("double")) for name in categories))
    with Scratch() as scratch:
        sample = scratch.stage(
            labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(max_labels.alias("labels"))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .withColumn("turn", F.xxhash64("doc_id"))
            .orderBy("turn")
            .limit(max_examples)
        )
        features = scratch.stage(
            sample.joined_to(texts, "doc_id", "left_semi").mapInArrow(
                _feature_rows, "doc_id BIGINT, entries BIGINT, packed BINARY"
            )
        )
        examples = sample.joined_to(features.rows, "doc_id")
        metadata = sorted(examples.select("turn", "entries", "labels").collect())
        metadata = metadata[
            : np.searchsorted(np.cumsum([row.entries for row in metadata]), max_entries)
        ]
        sizes = [row.entries for row in metadata]
        offset_by_hash = dict(
            zip((row.turn for row in metadata), lengths_to_offsets(sizes))
        )
        entries = np.empty(sum(sizes), _ENTRY_DTYPE)
        if metadata:
            selected = examples.where(F.col("turn") <= metadata[-1].turn).select(
                "turn", "packed"
            )
            for id_hash, packed in selected.toLocalIterator():
                row_entries = np.frombuffer(packed, _ENTRY_DTYPE)
                entries[offset_by_hash[id_hash] :][: len(row_entries)] = row_entries
    rows = np.repeat(np.arange(len(metadata), dtype=np.int32), sizes)
    targets = np.array([row.labels for row in metadata], float).reshape(
        -1, len(categories)
    )
    return (
        SparseMatrix(rows, entries["column"], entries["value"], len(metadata)),
        targets.T,
    )


def _fit_classifier(
    category: str,
    text_features: SparseMatrix,
    chain_features: np.ndarray,
    positive: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> CategoryClassifier:
    """Fit on the rows in ``train_mask``. More discriminative features are regularized less."""
    features, scales = _select_features(
        text_features, train_mask & positive, train_mask & ~positive
    )
    is_selected = np.zeros(1 << _FEATURE_BITS, bool)
    is_selected[features] = True
    selected = text_features.in_columns(is_selected)
    columns = np.searchsorted(features, selected.columns)
    scaled = selected._replace(
        columns=columns, values=selected.values * scales[columns]
    )
    penalties = np.full(len(features) + chain_features.shape[1], penalty)
    weights, chain_weights = np.split(
        fit_logistic(scaled, chain_features, positive, train_mask, penalties),
        [len(features)],
    )
    return CategoryClassifier(category, features, weights * scales, chain_weights)


def _select_features(
    text_features: SparseMatrix, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared statistic and their absolute log odds ratios."""
    n_pos, n_neg = (
        np.bincount(
            text_features.columns[mask[text_features.rows]],
            minlength=1 << _FEATURE_BITS,
        )
        for mask in (positive, negative)
    )
    prior = (n_pos.sum() + 1) / (n_pos.sum() + n_neg.sum() + 2)
    features = np.flatnonzero(n_pos + n_neg > 1)
    n_pos, n_neg = n_pos[features], n_neg[features]
    chi_squared = (n_pos - prior * (n_pos + n_neg)) ** 2 / (
        (n_pos + n_neg) * prior * (1 - prior)
    )
    best = np.argsort(-chi_squared, kind="stable")[:_FEATURES_PER_CLASSIFIER]
    best = np.sort(best[chi_squared[best] >= _MIN_CHI_SQUARED])
    odds_ratio = (n_pos[best] / prior + 8) / (n_neg[best] / (1 - prior) + 8)
    return features[best], np.abs(np.log(odds_ratio))


def _best_threshold(probabilities: np.ndarray, positive: np.ndarray) -> float:
    """Return the threshold that maximizes F1 with precision above 50%, falling back to 0.5."""
    if positive.all() or not positive.any():
        return 0.5
    order = np.argsort(-probabilities, kind="stable")
    sorted_probs = np.append(probabilities[order], 0.0)
    predicted_pos = run_offsets(sorted_probs[:-1])[1:]
    true_pos = np.cumsum(positive[order])[predicted_pos - 1]
    f1_scores = np.where(
        2 * true_pos > predicted_pos, true_pos / (predicted_pos + positive.sum()), 0
    )
    cutoff = predicted_pos[np.argmax(f1_scores)]
    return (
        float(sorted_probs[cutoff - 1] + sorted_probs[cutoff]) / 2
        if f1_scores.any()
        else 0.5
    )
