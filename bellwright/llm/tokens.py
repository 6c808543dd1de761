"""Encode batches of text as token ids, using a ``tokenizers`` vocabulary file."""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bellwright.llm.arrays import lengths_to_offsets, concat_ranges
from bellwright.llm.words import split_words, merge_tokenized_texts

_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class Tokenization:
    """A serialized tokenizer and its end-of-document token id.

    Set ``word_by_word`` if the tokenizer drops whitespace and never merges across it, is
    case-insensitive, and splits ASCII punctuation from preceding letters. Each distinct word is
    then encoded only once, which produces the same ids many times faster.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_by_word: bool = False
    ) -> "Tokenization":
        """Load the definition on the driver, so executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, word_by_word)

    def encoder(self, texts: pa.ChunkedArray) -> Callable[[int], np.ndarray]:
        """Return a function that maps a row index to its token ids, followed by ``end_id``."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (_make_word_encoder if self.word_by_word else _make_text_encoder)(
            tokenizer, texts
        )
        return lambda row: np.append(encode(row), np.uint32(self.end_id))


def _make_text_encoder(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Callable[[int], np.ndarray]:
    return lambda row: _encode_text(tokenizer, texts[row].as_py())


def _make_word_encoder(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Callable[[int], np.ndarray]:
    vocabulary, codes, text_offsets = merge_tokenized_texts(
        map(split_words, texts.chunks)
    )
    parts = _split_trailing_punctuation(tokenizer, vocabulary).dictionary_encode()
    order, ids, counts = map(
        np.concatenate, zip(*_encode_vocabulary(tokenizer, parts.dictionary))
    )
    part_indexes = np.argsort(order, kind="stable")[parts.indices.to_numpy()]
    ids = ids[
        concat_ranges(lengths_to_offsets(counts)[part_indexes], counts[part_indexes])
    ]
    ids = ids.astype(np.min_scalar_type(tokenizer.get_vocab_size()))
    token_offsets = lengths_to_offsets(counts[part_indexes])[::2].astype(np.int32)

    def encode(row: int) -> np.ndarray:
        word_codes = codes[text_offsets[row] : text_offsets[row + 1]]
        starts = token_offsets.take(word_codes)
        return ids.take(
            concat_ranges(starts, token_offsets[1:].take(word_codes) - starts)
        )

    return encode


def _split_trailing_punctuation(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lowercased letters and its trailing punctuation.

    Words that do not fit this pattern are returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    last_chars = pc.utf8_slice_codeunits(stems, -1)
    # Normalizing a letter such as U+0130 leaves a combining mark that is tokenized together with
    # the punctuation after it.
    safe_last_chars = [
        char
        for char in last_chars.unique().to_pylist()
        if [*_encode_text(tokenizer, f"{char}.")]
        == [*_encode_text(tokenizer, f"{char} .")]
    ]
    has_safe_ending = pc.is_in(last_chars, pa.array(safe_last_chars, last_chars.type))
    is_splittable = pc.and_(pc.utf8_is_alpha(stems), has_safe_ending)
    words = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    lengths = pc.binary_length(words).to_numpy()
    split_points = np.where(is_splittable, pc.binary_length(stems), lengths)
    offsets = lengths_to_offsets(
        np.column_stack([split_points, lengths - split_points]).ravel()
    )
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )


def _encode_vocabulary(
    tokenizer: Tokenizer, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Encode words in batches, yielding word indexes, flattened token ids and tokens per word.

    Tracking word alignment in the tokenizer is slow. If it has an end-of-word suffix, alphabetic
    words produce exactly one end-of-word token each, so they are encoded as one string instead.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_word_end = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        tokens = tokenizer.get_vocab().items()
        is_word_end[
            [token_id for token, token_id in tokens if token.endswith(suffix)]
        ] = True
    use_fast_path = np.asarray(pc.utf8_is_alpha(vocabulary)) & bool(suffix)
    order = np.argsort(~use_fast_path, kind="stable")
    for start in range(0, len(order), _WORDS_PER_CALL):
        batch_indexes = order[start : start + _WORDS_PER_CALL]
        words = vocabulary.take(batch_indexes).to_numpy(zero_copy_only=False).tolist()
        if use_fast_path[batch_indexes].all():
            ids = _encode_text(tokenizer, " ".join(words))
            if len(ends := np.flatnonzero(is_word_end[ids])) == len(words):
                yield batch_indexes, ids, np.diff(ends, prepend=-1)
                continue
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        yield batch_indexes, np.array(encoded.ids, np.uint32), counts


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )
