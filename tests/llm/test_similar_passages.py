"""Test compact windows against per-passage MinHash, and passage removal on synthetic duplicates."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm import similar_passages
from farehouse.llm.arrays import counts_to_offsets, splitmix64
from farehouse.llm.compact_windows import (
    build_compact_windows,
    find_covered_intervals,
    sliding_jaccard,
)
from farehouse.llm.passage_search import find_sources
from farehouse.llm.similar_passages import remove_similar_passages
from farehouse.sources.inputs import read_input
from tests.llm.test_jaccard_join import shingles
from tests.llm.texts import collect_by_id, make_df, prose, with_duplicate_and_null_ids


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 8)
)
def test_each_passage_maps_to_one_window_with_its_minhash(texts, width):
    hashes = splitmix64(np.array(sum(texts, [])))
    offsets = counts_to_offsets([*map(len, texts)])
    windows = zip(*build_compact_windows(hashes, offsets, width))
    actual = [
        (i, hashes[min_pos])
        for low, high, min_pos in windows
        for i in range(low, high + 1)
    ]
    starts = [
        i
        for low, high in zip(offsets, offsets[1:])
        for i in range(low, high - width + 1)
    ]
    assert sorted(actual) == [(i, hashes[i : i + width].min()) for i in starts]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), min_size=1),
    st.integers(1, 4),
)
def test_covered_intervals_match_brute_force(intervals, min_coverage):
    starts, lengths = np.array(intervals).T
    actual = zip(*find_covered_intervals(starts, starts + lengths, min_coverage))
    expected = [
        i
        for i in range(40)
        if ((starts <= i) & (i < starts + lengths)).sum() >= min_coverage
    ]
    assert [i for start, end in actual for i in range(start, end)] == expected


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5),
    st.integers(1, 5),
)
def test_sliding_jaccard_is_exact(pairs, width):
    left, right = np.array(pairs, np.uint32).T
    sets = [(set(left[i:][:width]), set(right[i:][:width])) for i in range(len(left))]
    expected = [len(a & b) / len(a | b) for a, b in sets[: len(left) - width + 1]]
    assert sliding_jaccard(left, right, width).tolist() == expected


RUNS = st.tuples(
    st.integers(0, 1),
    st.integers(0, 4),
    st.booleans(),
    st.lists(st.integers(0, 9), min_size=8),
)


@given(
    st.lists(RUNS, min_size=1),
    st.integers(1, 8),
    st.sampled_from([0.3, 0.6, 0.75, 1.0]),
)
def test_find_sources_returns_one_source_per_matching_passage(runs, width, threshold):
    rows, token_sets = [], {True: {}, False: {}}
    for run_index, (tile, doc_id, is_query, tokens) in enumerate(sorted(runs)):
        start = 10_000 * run_index
        count = len(tokens) - width + 1
        row = {
            "tile": tile,
            "doc_id": doc_id,
            "start": start,
            "count": count,
            "asks": is_query,
        }
        rows.append(row | {"tokens": np.uint32(tokens).tobytes()})
        for i in range(count):
            token_sets[is_query][doc_id, start + i] = {
                (tile, token) for token in tokens[i:][:width]
            }
    valid_pairs = {
        (*query, *source)
        for query, a in token_sets[True].items()
        for source, b in token_sets[False].items()
        if source[0] < query[0] and len(a & b) / len(a | b) >= threshold
    }
    batches = find_sources(pa.Table.from_pylist(rows).to_batches(3), width, threshold)
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert set(actual) <= valid_pairs
    assert sorted(pair[:2] for pair in actual) == sorted(
        {pair[:2] for pair in valid_pairs}
    )


def around(seed: object, passage: str) -> str:
    return f"{prose((seed, 'before'), 70)} {passage} {prose((seed, 'after'), 70)}"


PASSAGE = prose("passage", 50)
LONG_PASSAGE = prose("long passage", 200).split()
PATCHWORK = prose("patchwork", 50).split()
TEXTS = {
    **{f"clean {seed}": prose(seed, 200) for seed in range(3)},
    "source": around(1, PASSAGE),
    "exact": around(2, PASSAGE),
    "nothing else": PASSAGE.replace("ba", "BA"),
    "too short": around(3, " ".join(PASSAGE.split()[:35])),
    "long source": f"{prose('long', 20_000)} {' '.join(LONG_PASSAGE)}",
    "long copy": f"{prose('long', 20_000)} {' '.join(LONG_PASSAGE)}",
    "edited": around(
        4, " ".join("new" if n % 60 == 30 else w for n, w in enumerate(LONG_PASSAGE))
    ),
    "own repeat": f"{prose('own', 80)} {prose('own', 80)}",
    **{
        f"patch {n}": around(("patch", n), " ".join(PATCHWORK[n // 3 :][:30]))
        for n in range(63)
    },
    "patchwork": " ".join(PATCHWORK),
    "patchwork again": " ".join(PATCHWORK),
    "one word": "la " * 3000,
    "one word again": "la " * 300,
    "empty": "",
    "null": None,
}
IDS = {name: doc_id for doc_id, name in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def found(spark) -> dict:
    rows = collect_by_id(
        remove_similar_passages(
            make_df(spark, with_duplicate_and_null_ids(list(TEXTS.values())))
        )
    )
    assert len(rows) == len(TEXTS)
    return {name: rows[doc_id] for name, doc_id in IDS.items()}


def test_removes_passages_only_from_later_documents(found):
    removed = {name: row.passages for name, row in found.items() if row.passages}
    sources = {
        name: {passage.source_id for passage in removed[name]} for name in removed
    }
    assert sources == {
        "exact": {IDS["source"]},
        "nothing else": {IDS["source"]},
        "long copy": {IDS["long source"]},
        "edited": {IDS["long source"]},
        "patchwork again": {IDS["patchwork"]},
        "one word again": {IDS["one word"]},
    }
    assert all(
        found[name].kept_text == (TEXTS[name] or "") for name in TEXTS.keys() - sources
    )


def test_removes_passage_and_preserves_surrounding_text(found):
    for name in ("nothing else", "long copy", "patchwork again"):
        assert found[name].kept_text == ""
    for name in ("exact", "edited"):
        words = TEXTS[name].split()
        kept_words = found[name].kept_text.split()
        assert 124 <= len(kept_words) <= 140
        assert kept_words[:62] == words[:62] and kept_words[-62:] == words[-62:]


def test_reported_passages_meet_similarity_threshold(found):
    texts = list(TEXTS.values())
    for row in found.values():
        for passage in row.passages:
            query_shingles = shingles(" ".join(row.text.split()[passage.start :][:50]))
            source_words = texts[passage.source_id].split()
            source_shingles = shingles(
                " ".join(source_words[passage.source_start :][:50])
            )
            assert len(query_shingles & source_shingles) >= 0.75 * len(
                query_shingles | source_shingles
            )


@pytest.mark.parametrize("small_tiles", [False, True])
def test_finds_near_duplicate_despite_earlier_partial_matches(
    spark, monkeypatch, small_tiles
):
    if small_tiles:
        monkeypatch.setattr(similar_passages, "_RUNS_PER_TILE_SIDE", 8)
    texts, sources = [], {}
    for edit_pos in (0, 12, 25, 49):
        words = prose(("patchwork", edit_pos), 50).split()
        texts += [around((edit_pos, n), " ".join(words[n:][:30])) for n in range(21)]
        texts += [
            " ".join(words),
            " ".join([*words[:edit_pos], "new", *words[edit_pos + 1 :]]),
        ]
        sources[len(texts) - 1] = len(texts) - 2
    rows = collect_by_id(remove_similar_passages(make_df(spark, enumerate(texts))))
    removed = {
        doc_id: [*map(tuple, row.passages)]
        for doc_id, row in rows.items()
        if row.passages
    }
    assert removed == {
        doc_id: [(0, 50, source_id, 0)] for doc_id, source_id in sources.items()
    }
    assert all(rows[doc_id].kept_text == "" for doc_id in sources)


def test_removes_periodic_passage_at_every_offset(spark):
    texts = []
    for offset in range(150):
        periodic_passage = " ".join((prose(("line", offset), 12).split() * 5)[:52])
        for copy_index, prefix_length in enumerate([7 * offset % 61, offset]):
            suffix = prose((offset, copy_index, "after"), 30)
            texts.append(
                f"{prose((offset, copy_index), prefix_length)} {periodic_passage} {suffix}"
            )
    rows = collect_by_id(remove_similar_passages(make_df(spark, enumerate(texts))))
    missed_offsets = []
    for offset in range(150):
        passages = [
            span
            for span in rows[2 * offset + 1].passages
            if span.source_id == 2 * offset
        ]
        removed = {i for span in passages for i in range(span.start, span.end)}
        if not removed >= set(range(offset, offset + 52)):
            missed_offsets.append(offset)
        assert rows[2 * offset].passages == []
    assert missed_offsets == []


def brute_force_repeated_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for words in near-duplicate passages, checking all earlier matches."""
    shingle_ids = {}
    postings = defaultdict(list)
    doc_tokens = {}
    repeated = set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        ngrams = zip(*(words[offset:] for offset in range(5)))
        tokens = doc_tokens[doc_id] = np.uint32(
            [shingle_ids.setdefault(ngram, len(shingle_ids)) for ngram in ngrams]
        )
        alignments = (
            (source_id, source_pos - i)
            for i, n in enumerate(tokens)
            for source_id, source_pos in postings[n]
        )
        is_start = np.zeros(len(tokens), bool)
        for (source_id, shift), match_count in Counter(alignments).items():
            low = max(0, -shift)
            high = min(len(tokens), len(doc_tokens[source_id]) - shift)
            if match_count >= 10 and high - low >= 46:
                source_tokens = doc_tokens[source_id][low + shift : high + shift]
                is_start[low : high - 45] |= (
                    sliding_jaccard(tokens[low:high], source_tokens, 46) >= 0.75
                )
        repeated |= {
            (doc_id, i + n)
            for i in np.flatnonzero(is_start).tolist()
            for n in range(50)
        }
        for i, shingle_id in enumerate(tokens):
            postings[shingle_id].append((doc_id, i))
    return repeated


def test_removal_has_high_precision_and_recall_on_real_corpus(spark, city_data):
    rows = collect_by_id(
        remove_similar_passages(read_input(spark, city_data, "documents"))
    )
    expected = brute_force_repeated_words(
        {doc_id: row.text or "" for doc_id, row in rows.items()}
    )
    passages = [
        (doc_id, passage) for doc_id, row in rows.items() for passage in row.passages
    ]
    removed = {
        (doc_id, i)
        for doc_id, passage in passages
        for i in range(passage.start, passage.end)
    }
    assert len(removed & expected) > 0.99 * max(len(expected), len(removed))


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_passages(make_df(spark, [])).collect() == []
