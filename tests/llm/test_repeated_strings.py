"""Test suffix sorting and exact substring deduplication against brute-force references."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import induced_sort
from farehouse.llm.repeated_strings import remove_repeated_strings
from tests.llm.texts import (
    collect_by_id,
    edited,
    make_df,
    prose,
    with_duplicate_and_null_ids,
)


def build_sorted_suffixes(
    text: bytes, depth: int, block_size: int
) -> induced_sort.Suffixes:
    overrides = {"BLOCK": block_size, "_FEW": min(block_size // 8, 12)}
    with induced_sort.create_spill_file() as file, patch.multiple(
        induced_sort, **overrides
    ):
        file.write(text)
        return induced_sort.sort_suffixes(file, depth)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes),
    st.integers(1, 4),
    st.sampled_from([1, 5, 255, 300]),
    st.sampled_from([4, 16, 2**15]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, depth, block_size):
    text = pattern * repeats
    suffix_array, lcp = build_sorted_suffixes(text, depth, block_size)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    full_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(expected_order)
    ]
    assert suffix_array.tolist() == expected_order
    assert lcp.tolist()[1:] == [min(length, depth) for length in full_lcp]


def test_peak_memory_does_not_scale_with_shard_size():
    def measure_peak_memory(word_count: int) -> int:
        text = prose(word_count, word_count).encode()
        tracemalloc.start()
        build_sorted_suffixes(text, 200, 2**10)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(36_000) < 1.5 * measure_peak_memory(4500)


def brute_force_repeated_strings(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\x01" * length
        runs = [
            list(run)
            for masked, run in groupby(range(len(text)), mask.__getitem__)
            if masked
        ]
        kept_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def make_edge_case_texts() -> list[str | None]:
    letters = "".join(random.Random(1).choices("abcdefgh", k=400))
    phrase = prose("phrase", 28)
    base_text = prose("story", 300)
    return [
        *(prose(seed, 120) for seed in range(4)),
        base_text,
        base_text,
        edited(base_text, 1, 6),
        f"{prose('long', 20_000)} {base_text[500:900]}",
        f"1{letters[:200]}1 1{letters[200:399]}1",
        f"2{letters[:200]}2 2{letters[200:399]}2",
        f"{prose('twice', 60)} and again {prose('twice', 60)}",
        "x" * 200,
        "y" * 201,
        "ab" * 5000,
        letters[100:250],
        letters[250:],
        *(f"{prose((n, 1), 40)} {phrase} {prose((n, 2), 40)}" for n in range(40)),
        *(
            f"{prose((n, 3), 40)} {base_text[:230]} {prose((n, 4), 40)}"
            for n in range(40)
        ),
        "",
        None,
    ]


@pytest.mark.parametrize("length, shard_bytes", [(200, 2**22), (200, 3000), (7, 2**22)])
def test_removed_bytes_match_brute_force(spark, length, shard_bytes):
    texts = make_edge_case_texts()
    actual = collect_by_id(
        remove_repeated_strings(
            make_df(spark, with_duplicate_and_null_ids(texts)), length, shard_bytes
        )
    )
    assert sorted(actual) == list(range(len(texts)))
    for doc_id, (expected_spans, expected_bytes) in enumerate(
        brute_force_repeated_strings(texts, length)
    ):
        assert [
            tuple(span) for span in actual[doc_id].removed
        ] == expected_spans, doc_id
        assert actual[doc_id].kept_bytes == expected_bytes
        assert actual[doc_id].digest == "other"


def test_kept_text_drops_partial_utf8_characters(spark):
    shared_text = prose("shared", 60)
    rows = [(1, f"aé{shared_text}äz"), (2, f"bũ{shared_text}öy")]
    actual = collect_by_id(remove_repeated_strings(make_df(spark, rows)))
    assert actual[1].kept_bytes == b"a\xc3\xa4z"
    assert [actual[1].kept_text, actual[2].kept_text] == ["az", "by"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    actual = remove_repeated_strings(make_df(spark, rows)).collect()
    assert [(row.removed, row.kept_text) for row in actual] == [([], "")] * len(rows)
