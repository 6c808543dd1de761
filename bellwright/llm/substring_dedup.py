"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

The first pass counts windows in the sketch. Consecutive windows with the same anchor (`winnow`)
form an *anchor run* and are counted together under that anchor. Identical windows share an anchor,
so counts are never underestimated, and the sketch needs far fewer updates than there are words.

The second pass groups only the candidate duplicates, exactly, by 128-bit digest: first whole runs,
which resolves exact copies immediately, then the individual windows of the remaining runs. Each
group needs only its first document id, so skewed groups for common passages are split across tasks.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.llm.arrays import chunks, winnow
from bellwright.llm.corpus import prepare_documents
from bellwright.llm.count_min import CountMin
from bellwright.llm.grouping import skew_join
from bellwright.llm.spans import merge_spans, with_spans
from bellwright.llm.staging import Scratch, Staged
from bellwright.llm.words import split_words

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
_LEADING_SPACE = re.compile(r"\s*", re.ASCII)


def remove_seen_passages(
    docs: DataFrame, window_words: int = 50, counters_per_key: float = 16
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, the removed word ``spans`` and the remaining ``text``.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it falls
    in a window of ``window_words`` words that an earlier document also contains. Windows are
    compared on the original input. ``counters_per_key`` sizes the sketch and affects only cost.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are not
    truncated. Passages repeated only within one document are kept. Documents are deduplicated as in
    `deduplicate_by_id`, other columns are ignored, and empty input produces an empty result.
    """
    texts = prepare_documents(docs)
    with Scratch() as scratch:
        with Scratch() as first_pass:
            anchor_runs = first_pass.stage(_anchor_run_digests(texts, window_words))
            sketch = CountMin.of(anchor_runs, "anchor", counters_per_key)
            candidates = scratch.stage(
                sketch.repeated(anchor_runs.rows, spread_by="doc_id")
            ).rows
        candidates = scratch.stage(
            _with_first_doc_id(candidates, "digest", "left")
        ).rows
        duplicate_runs = candidates.where("doc_id > first").selectExpr(
            "doc_id", "start", f"end + {window_words - 1} AS end"
        )
        original_runs = candidates.where("first IS NULL OR doc_id = first").drop(
            "first"
        )
        unresolved = _with_first_doc_id(original_runs, "anchor")
        unresolved = scratch.stage(merge_spans(unresolved)).joined_to(texts, "doc_id")
        windows = scratch.stage(_window_digests(unresolved, window_words)).rows
        duplicate_windows = (
            _with_first_doc_id(windows, "digest")
            .where("doc_id > first")
            .selectExpr("doc_id", "start", f"start + {window_words} AS end")
        )
        spans = Staged.of(merge_spans(duplicate_runs.unionByName(duplicate_windows)))
    joined = with_spans(texts, spans)
    return joined.mapInArrow(
        _remove_spans, f"{joined.schema.toDDL()}, n_words BIGINT"
    ).select("doc_id", "n_words", "spans", "text")


def _with_first_doc_id(df: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Replace ``key`` with ``first``, its lowest ``doc_id``, for keys shared across documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = id_ranges.where("first < last").drop("last")
    return skew_join(df, shared_keys, key, "doc_id", how).drop(key)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds.tolist())]


def _span_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    data = hashes.tobytes()
    byte_ranges = zip((8 * starts).tolist(), (8 * ends).tolist())
    return [xxhash.xxh3_128_digest(data[start:end]) for start, end in byte_ranges]


def _anchor_run_digests(texts: DataFrame, window_words: int) -> DataFrame:
    """Return each anchor run's range of window starts, ``[start, end)``, and its words' digest."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            int_columns, digests = [], []
            for doc_id, hashes in zip(
                chunk["doc_id"].to_numpy(), _word_hashes(chunk["text"])
            ):
                if len(hashes) >= window_words:
                    runs = winnow(hashes, window_words, max(1, window_words // 3))
                    ends = runs.start + runs.windows
                    int_columns.append(
                        (np.full(len(ends), doc_id), runs.start, ends, runs.key)
                    )
                    digests += _span_digests(
                        hashes, runs.start, ends + window_words - 1
                    )
            if digests:
                names = ["doc_id", "start", "end", "anchor", "digest"]
                yield pa.record_batch(
                    [*np.concatenate(int_columns, axis=1), digests], names=names
                )

    schema = "doc_id BIGINT, start BIGINT, end BIGINT, anchor BIGINT, digest BINARY"
    return texts.mapInArrow(hash_runs, schema)


def _window_digests(texts: DataFrame, window_words: int) -> DataFrame:
    """Compute the digest of each window that starts within a text's ``spans``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            int_columns, digests = [], []
            for doc_id, hashes, spans in zip(
                chunk["doc_id"].to_numpy(),
                _word_hashes(chunk["text"]),
                chunk["spans"].to_pylist(),
            ):
                starts = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                int_columns.append((np.full(len(starts), doc_id), starts))
                digests += _span_digests(hashes, starts, starts + window_words)
            names = ["doc_id", "start", "digest"]
            yield pa.record_batch(
                [*np.concatenate(int_columns, axis=1), digests], names=names
            )

    return texts.mapInArrow(hash_windows, "doc_id BIGINT, start BIGINT, digest BINARY")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = chunk["text"].to_pylist()
        word_counts = [len(text.encode().split()) for text in texts]
        for row in np.flatnonzero(chunk["spans"].value_lengths()):
            words = _WORD_AND_SPACE.findall(texts[row])
            for span in reversed(chunk["spans"][row].as_py()):
                del words[span["start"] : span["end"]]
            texts[row] = _LEADING_SPACE.match(texts[row]).group() + "".join(words)
        columns = dict(zip(chunk.column_names, chunk.columns))
        yield pa.record_batch(
            {
                **columns,
                "text": pa.array(texts, chunk["text"].type),
                "n_words": word_counts,
            }
        )
