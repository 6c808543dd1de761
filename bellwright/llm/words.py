"""Tokenize Arrow string arrays into words or hashed terms. Inputs must not contain nulls."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bellwright.llm.arrays import lengths_to_offsets, mix64

# Translation table that maps non-alphanumeric ASCII bytes to zero and leaves the rest unchanged.
_TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    if (empty_code := pc.index(encoded.dictionary, "").as_py()) >= 0:
        empty_indices = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_indices)
        offsets = offsets - np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(encoded.dictionary, codes, offsets)


def merge_tokenized_texts(batches: Iterable[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate tokenized batches, re-encoding them with a shared vocabulary."""
    vocabularies, codes, offsets = zip(*batches)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
    )
    return TokenizedTexts(
        merged.dictionary,
        np.concatenate(
            [code_map[batch_codes] for code_map, batch_codes in zip(code_maps, codes)]
        ),
        lengths_to_offsets(np.concatenate(list(map(np.diff, offsets)))),
    )


class HashedTerms(NamedTuple):
    """Term hashes and prefixes. Text ``i`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each term. ``length`` must be at most eight."""
        return mix64(self.heads & _LOW_BYTES[length])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_terms(texts: pa.Array) -> HashedTerms:
    """Lowercase texts, split on ASCII punctuation and whitespace, and hash the terms as features.

    The hash covers only a term's length and its first and last eight bytes.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *lowercased, bytes(8)]).translate(_TERM_BYTES)
    is_term_byte = np.frombuffer(buffer, np.uint8) != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    byte_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    capped_lengths = np.minimum(lengths, 8)
    mask = _LOW_BYTES[capped_lengths]
    prefixes = byte_windows[starts] & mask
    suffixes = byte_windows[ends - capped_lengths] & mask
    hashes = mix64(mix64(prefixes) + suffixes + lengths.view(np.uint64))
    text_offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return HashedTerms(hashes, prefixes, np.searchsorted(starts, text_offsets))


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation, symbols and whitespace with spaces so they delimit terms."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
