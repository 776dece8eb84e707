"""Tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from farehouse.llm.arrays import (
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64,
    sliding_hashes,
    unpack_binary,
)

SHINGLE_WORDS = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_CACHE_SIZE = 200_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded UTF-8 words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = counts_to_offsets(list_lengths(tokens))
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        vocab,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def shingle_sequences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles in text order, with per-text offsets.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single
    shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64)
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        words.codes
    ]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_hashes = sliding_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    return splitmix64(shingle_hashes), counts_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
    hashes, offsets = shingle_sequences(texts, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    duplicate_indices = np.flatnonzero(
        ~mark_run_starts(hashes, counts_to_parent_indices(np.diff(offsets)))
    )
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def find_lowercase_matches(
    pattern: str, words: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` in the lowercased words, with per-word offsets.

    ``pattern`` must match any purely alphabetic word in full. Such words are the common case and
    skip the regex search.
    """
    joined_text = b"\n".join([*words, b""]).decode(errors="replace").lower()
    lowercased = pc.split_pattern(pa.array([joined_text]), "\n").flatten()[:-1]
    is_alpha = np.asarray(pc.utf8_is_alpha(lowercased))
    non_alpha_words = pc.binary_join_element_wise(
        lowercased.filter(~is_alpha), "\n", ""
    )
    joined_text = unpack_binary(non_alpha_words, np.uint8)[0].tobytes().decode()
    matches = pa.array(regex.findall(f"\n|{pattern}", joined_text), pa.string())
    newline_indices = np.flatnonzero(pc.equal(matches, "\n"))

    starts = np.arange(len(lowercased))
    counts = np.ones(len(lowercased), np.int64)
    counts[~is_alpha] = np.diff(newline_indices, prepend=-1) - 1
    starts[~is_alpha] = len(lowercased) + newline_indices - counts[~is_alpha]
    return pa.concat_arrays([lowercased, matches]).take(
        concat_ranges(starts, counts)
    ), counts_to_offsets(counts)


class CachedWordEncoder:
    """Encodes texts as integer sequences, caching the encoding of each word.

    ``encode_words`` encodes a batch of words and returns values and offsets. The cache is cleared
    when full, so memory use stays bounded regardless of how many texts are processed.
    """

    def __init__(
        self, encode_words: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ):
        self._code_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return the flattened values with per-text offsets."""
        return self.of_words(split_words(texts))

    def of_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenized texts and return the flattened values with per-text offsets."""
        slots = self._slots_of(words.distinct)
        starts = self._offsets[slots]
        counts = (self._offsets[slots + 1] - starts)[words.codes]
        return (
            self._values[concat_ranges(starts[words.codes], counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _slots_of(self, words: np.ndarray) -> np.ndarray:
        if len(self._slots) > _WORD_CACHE_SIZE:
            self._forget()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(slots < 0)
        if len(cache_misses):
            values, offsets = self._code_words(words[cache_misses])
            slots[cache_misses] = len(self._slots) + np.arange(len(cache_misses))
            self._slots.update(zip(words[cache_misses], slots[cache_misses].tolist()))
            self._offsets = np.append(self._offsets, len(self._values) + offsets[1:])
            self._values = np.append(self._values, values.astype(np.int32))
        return slots

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._values, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
