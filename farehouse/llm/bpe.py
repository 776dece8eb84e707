"""Byte-pair encoding and decoding with a word-level vocabulary file from the tokenizers library.

Each word is stored as a contiguous array of tokens, along with the merge rank of each adjacent pair.
Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring ranks.
Words with the same token count form the columns of a matrix, so each step is vectorised.
No shuffle is needed, and only the vocabulary is broadcast.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, get, lit, transform
from tokenizers import Tokenizer

from farehouse.llm.arrays import (
    MAX_SLICE_BYTES,
    to_list_array,
    bounded_slices,
    byte_lengths,
    counts_to_offsets,
    concat_ranges,
    unpack_binary,
)
from farehouse.llm.corpus import limit_arrow_batch_size
from farehouse.llm.words import CachedWordEncoder, find_lowercase_matches

_SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The lowest UTF-8 lead byte for U+0300 and above. Earlier characters are Latin script without
# combining marks, which every Unicode version normalises, lower-cases and classifies identically.
_FIRST_NON_LATIN_BYTE = 0xCC
# The text normalisation and pre-tokenization that this encoder reproduces.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, vocabulary: "Vocabulary", text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full text.

    No special tokens are inserted, but any that appear in the text are mapped to their ids. Null,
    empty and blank texts produce no tokens. Rows are encoded independently, so duplicates are
    preserved and empty input produces empty output.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.coder()
        for texts in batches:
            for rows in bounded_slices(byte_lengths(texts), MAX_SLICE_BYTES):
                yield to_list_array(*encoder(texts[rows]))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("ids", encode_batches(col(text_col).cast("string")))


def decode(
    docs: DataFrame, vocabulary: "Vocabulary", ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the space-joined token strings, including special tokens.

    This matches the tokenizers library's output for a file without a decoder. Null and unknown ids
    are skipped, and a null or empty list decodes to an empty string.
    """
    # Tokens never contain a newline. Spark constant-folds this into a single array literal.
    token_strings = F.split(lit("\n".join(vocabulary.spellings)), "\n")
    tokens = transform(ids_col, lambda token_id: get(token_strings, token_id))
    return docs.withColumn("decoded", concat_ws(" ", tokens))


@dataclass(frozen=True)
class Vocabulary:
    """Token strings ordered by id, plus the encoder's broadcast lookup tables."""

    spellings: list[str]
    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a lower-casing byte-level BPE with an end-of-word suffix, or raise ``ValueError``."""
        with open(path, encoding="utf-8") as file:
            tables = _load_bpe_tables(json.load(file))
        return cls(tables.pop("spellings"), spark.sparkContext.broadcast(tables))

    @property
    def size(self) -> int:
        """The number of tokens."""
        return len(self.spellings)

    def coder(self) -> CachedWordEncoder:
        """Create an encoder, for use in a task, that maps Arrow texts to token ids and offsets."""
        return CachedWordEncoder(_WordEncoder(self.tables.value))


def _load_bpe_tables(config: dict) -> dict:
    model = config["model"]
    normalizers = (config["normalizer"] or {}).get("normalizers")
    if (
        normalizers != _NORMALIZERS
        or not model.get("end_of_word_suffix")
        or config["decoder"]
    ):
        raise ValueError(
            "expected a lower-casing BPE with word ends and without a decoder"
        )
    if config["pre_tokenizer"]["pretokenizers"][0].get("pattern") != {
        "Regex": _WORD_PATTERN
    }:
        raise ValueError(
            f"expected a BPE whose words are the matches of {_WORD_PATTERN}"
        )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = model["vocab"] | special_tokens
    extra_codepoints = iter(range(256, 512))
    byte_to_char = [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_codepoints))
        for byte in range(256)
    ]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return {
        "spellings": sorted(ids, key=ids.get),
        "size": len(ids),
        "specials": special_tokens,
        "letters": byte_to_char,
        "inner_ids": np.int32([ids[char] for char in byte_to_char]),
        "final_ids": np.int32(
            [ids[char + model["end_of_word_suffix"]] for char in byte_to_char]
        ),
        "pairs": np.array(
            [ids[left] * len(ids) + ids[right] for left, right in merges]
        ),
        "merged_ids": np.int32([ids[left + right] for left, right in merges]),
        "splitter": json.dumps(config | {"model": model | {"vocab": {}, "merges": []}}),
    }


class _WordEncoder:
    """Encodes whitespace-delimited chunks as token ids. A chunk may contain several words."""

    def __init__(self, tables: dict):
        self._tables = tables
        self._merger = _BpeMerger(tables["pairs"], tables["merged_ids"], tables["size"])
        self._splitter = Tokenizer.from_str(tables["splitter"])
        self._special = re.compile(
            f"({'|'.join(map(re.escape, tables['specials'])) or '(?!)'})"
        )
        self._byte_of = {char: byte for byte, char in enumerate(tables["letters"])}

    def __call__(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        needs_fallback = self._unusual(pa.array(chunks, pa.binary()))
        words, word_offsets = find_lowercase_matches(
            _WORD_PATTERN, chunks[~needs_fallback]
        )
        splits = [
            self._words_of(chunk.decode(errors="replace"))
            for chunk in chunks[needs_fallback]
        ]
        fallback_words = pa.array(
            [word for split in splits for word in split], pa.binary()
        )
        words = pa.concat_arrays(
            [words.cast(pa.binary()), fallback_words]
        ).dictionary_encode()
        word_offsets = counts_to_offsets(
            np.append(np.diff(word_offsets), [*map(len, splits)]).astype(int)
        )

        inverse_order = np.argsort(np.argsort(needs_fallback, kind="stable"))
        words_per_chunk = np.diff(word_offsets)[inverse_order]
        codes = words.indices.to_numpy()[
            concat_ranges(word_offsets[inverse_order], words_per_chunk)
        ]
        ids, starts, counts = self._encode_words(words.dictionary)
        offsets = counts_to_offsets(counts[codes])[counts_to_offsets(words_per_chunk)]
        return ids[concat_ranges(starts[codes], counts[codes])], offsets

    def _unusual(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = unpack_binary(chunks, np.uint8)
        needs_fallback = (
            np.diff(np.flatnonzero(data >= _FIRST_NON_LATIN_BYTE).searchsorted(offsets))
            > 0
        )
        for special_token in self._tables["specials"]:
            needs_fallback |= np.asarray(pc.match_substring(chunks, special_token))
        return needs_fallback

    def _words_of(self, chunk: str) -> list[bytes]:
        """Pre-tokenize with the tokenizers library, whose Unicode tables differ from Python's."""
        words = []
        for i, text in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(text.encode())
            else:
                normalized = self._splitter.normalizer.normalize_str(text)
                for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(
                    normalized
                ):
                    words.append(bytes(map(self._byte_of.get, word)))
        return words

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = unpack_binary(words, np.uint8)
        starts = offsets[:-1]
        last_positions = offsets[1:] - 1
        ids = self._tables["inner_ids"][data]
        ids[last_positions] = self._tables["final_ids"][data[last_positions]]
        counts = self._merger.merge_in_place(ids, starts, np.diff(offsets))
        for special_token, special_id in self._tables["specials"].items():
            if (word_idx := words.index(special_token.encode()).as_py()) >= 0:
                ids[starts[word_idx]], counts[word_idx] = special_id, 1
        return ids, starts, counts


class _BpeMerger:
    """Applies BPE merges to words, lowest rank first, breaking ties by leftmost position."""

    def __init__(self, pairs: np.ndarray, merged_ids: np.ndarray, size: int):
        self._pairs = pd.Index(pairs)
        self._merged_ids = merged_ids
        self._size = size

    def merge_in_place(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Write each word's merged tokens at its start offset in ``ids`` and return token counts."""
        counts = lengths.copy()
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged = self._merge_long(ids[starts[word_idx] :][: lengths[word_idx]])
            ids[starts[word_idx] :][: len(merged)], counts[word_idx] = merged, len(
                merged
            )

        max_length = lengths.max(where=lengths <= _SHORT_WORD_BYTES, initial=1)
        words = np.zeros(0, int)
        tokens = np.zeros((max_length, 0), np.int32)
        ranks = tokens[1:]
        for width in range(max_length, 1, -1):
            positions = np.arange(width)[:, None]
            if len(new_words := np.flatnonzero(lengths == width)):
                new_tokens = ids[starts[new_words] + positions]
                words = np.append(words, new_words)
                tokens = np.hstack([tokens, new_tokens])
                ranks = np.hstack([ranks, self._ranks(new_tokens[:-1], new_tokens[1:])])
            min_ranks = ranks.min(axis=0)
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            ids[starts[words[done]] + positions] = tokens.take(done, axis=1)
            counts[words[done]] = width
            words = words[active]
            tokens = tokens.take(active, axis=1)
            ranks = ranks.take(active, axis=1)
            tokens, ranks = self._delete_boundary(tokens, ranks, min_ranks[active])
        ids[starts[words]], counts[words] = tokens[0], 1
        return counts

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, least: np.ndarray
    ):
        """Merge each word's first pair with rank ``least`` and shift later tokens to fill the gap."""
        before_merge = ranks != least
        for previous, current in pairwise(before_merge):
            current &= previous
        n_words = len(least)
        merge_pos = before_merge.sum(axis=0) * n_words + np.arange(n_words)
        tokens = tokens[1:] + before_merge * (tokens[:-1] - tokens[1:])
        ranks = ranks[1:] + before_merge[:-1] * (ranks[:-1] - ranks[1:])
        tokens.put(merge_pos, self._merged_ids.take(least))
        pairs = np.concatenate(
            [
                merge_pos[merge_pos >= n_words] - n_words,
                merge_pos[merge_pos < ranks.size],
            ]
        )
        ranks.put(pairs, self._ranks(tokens.take(pairs), tokens.take(pairs + n_words)))
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left * np.int64(self._size) + right).ravel())
        # Missing pairs have index -1 (all bits set), so the mask turns them into _NO_MERGE.
        return (ranks.astype(np.int32) & _NO_MERGE).reshape(left.shape)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply merges using a heap, since rescanning a long word for every merge is quadratic."""
        tokens = word.tolist()
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), _NO_MERGE]
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                int(self._merged_ids[rank]),
                None,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                ranks[left] = _NO_MERGE
                pair = (
                    tokens[left] * self._size + tokens[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                if pair in self._pairs:
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
