"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations

import pytest

from farehouse.llm.jaccard_join import deduplicate_by_component, link_similar
from tests.llm.texts import (
    collect_by_id,
    edited,
    make_df,
    prose,
    with_duplicate_and_null_ids,
)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_jaccard_join(
    texts: list[str | None], threshold: Fraction
) -> dict[int, tuple]:
    sets = [shingles(text) for text in texts]
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return {
        n: (n, len(sets[n]), component_ids[n], link_counts[n]) for n in range(len(sets))
    }


def make_edge_case_texts() -> list[str | None]:
    base_text = prose("story", 150)
    long_text = prose("long", 20_000)
    boilerplate = prose("legal", 80)
    edit_chain = [prose("chain", 120)]
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], ("chain", step), 2))
    return [
        *(prose(seed, 90) for seed in range(5)),
        *(edited(base_text, seed, seed % 6) for seed in range(70)),
        *reversed(edit_chain),
        *(f"{boilerplate} {prose((n, 'own'), 4 + n)}" for n in range(25)),
        long_text,
        edited(long_text, "long", 100),
        "a b c d e f g",
        "A b\tc\n\nd e\x0bf g h ",
        "É b",
        "é B",
        "é  b",
        "é\u00a0b",
        "la " * 50,
        "la " * 5,
        "la " * 4,
        *[" \n", "", None] * 2,
    ]


@pytest.mark.parametrize(
    "threshold, family_size", [("0.75", 256), ("0.75", 4), ("0.5", 1)]
)
def test_links_and_components_match_brute_force(spark, threshold, family_size):
    texts = make_edge_case_texts()
    docs = make_df(spark, with_duplicate_and_null_ids(texts))
    actual = collect_by_id(
        link_similar(docs, float(threshold), family_size=family_size)
    )
    assert {n: tuple(row) for n, row in actual.items()} == brute_force_jaccard_join(
        texts, Fraction(threshold)
    )


def test_deduplication_keeps_lowest_id_per_component_unchanged(spark):
    base_text = prose("story", 150)
    rows = [
        (7, base_text),
        (-3, edited(base_text, 1, 1)),
        (5, None),
        (6, None),
        (2**40, base_text),
    ]
    docs = make_df(spark, rows)
    deduplicated_df = deduplicate_by_component(docs)
    assert sorted(deduplicated_df.collect()) == sorted(
        docs.filter("doc_id IN (-3, 5, 6)").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar(make_df(spark, [])).collect() == []
