"""Test encoding and decoding against the tokenizers library, and verify that packing is lossless."""

import json
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm.bpe import Vocabulary, decode, encode, resolve_tokenizer_path
from farehouse.llm.packing import pack_sequences
from tests.llm.texts import make_df, prose, with_duplicate_and_null_ids

TEXTS = [
    prose(1, 300),
    "It's THEY'RE we'll 'tis ''s don't 12345 3.14 a_b-c!!!",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ e\u0301 ﬁ 한국어 \u1112\u1161\u11ab 日本語 👩‍👩‍👧 ²½ \x00\x1c\x85\u00a0\u2028x",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "a" * 5000 + " " + "the" * 700 + " " + "!?" * 300,
    prose(2, 20_000),
    " \t\n",
    "",
    None,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, resolve_tokenizer_path())


@pytest.fixture(scope="module")
def coder(vocabulary):
    return vocabulary.coder()


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary, library):
    rows = with_duplicate_and_null_ids(TEXTS)
    actual = decode(encode(make_df(spark, rows), vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == encode_token_ids(library, row.text)
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x310)) | st.text("ab' st1")
    )
)
def test_arbitrary_text_encoding_matches_reference_tokenizer(coder, library, texts):
    ids, offsets = coder(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(library, text) for text in texts]


def test_latin_character_encoding_matches_reference_tokenizer(coder, library):
    text = " ".join(
        f"a{chr(codepoint)}b{chr(codepoint)} .{chr(codepoint)}1"
        for codepoint in range(0x320)
    )
    assert coder(pa.array([text]))[0].tolist() == encode_token_ids(library, text)


def test_unknown_and_null_ids_are_skipped(spark, vocabulary):
    tokens_df = make_df(
        spark, [([0, None, -1, 10**6, 1],), (None,)], "tokens array<int>"
    )
    actual = decode(tokens_df, vocabulary, "tokens").collect()
    assert sorted(row.decoded for row in actual) == ["", '! "']


def test_rejects_unsupported_vocabulary(spark, tmp_path):
    (tmp_path / "plain.json").write_text(json.dumps({"model": {}, "normalizer": None}))
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(spark, resolve_tokenizer_path("plain.json", str(tmp_path)))


def test_packing_is_lossless_and_fills_sequences(spark, vocabulary, library):
    texts = [*TEXTS, *[prose("copy", 200)] * 60]
    docs = make_df(spark, with_duplicate_and_null_ids(texts))
    chunks = pack_sequences(
        docs, vocabulary, 2, window=256, shard_tokens=8000
    ).collect()
    tokens = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens[chunk.doc_id])
        tokens[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert tokens == {
        doc_id: [*encode_token_ids(library, text), 2]
        for doc_id, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(tokens[chunk.doc_id]) for chunk in chunks)
    for sequence_id, spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) == 256 or (
            sum(lengths) < 256 and sequence_id + 1 not in sequences
        )
    assert (
        len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id >= len(TEXTS)})
        > 2
    )


def test_packing_orders_documents_by_bm25_relevance_to_seed(spark, vocabulary, library):
    topics = [
        "ship sail harbour anchor",
        "bread flour oven yeast",
        "star orbit planet comet",
    ]
    texts = [f"the {topics[n % 3]} " * (1 + n % 4) + prose(n, 3) for n in range(18)]
    chunks = (
        pack_sequences(make_df(spark, enumerate(texts)), vocabulary, 2)
        .orderBy("offset")
        .collect()
    )
    docs = [[*encode_token_ids(library, text), 2] for text in texts]

    def bm25(doc: list[int], term: int) -> float:
        doc_freq = sum(term in other for other in docs)
        term_freq = doc.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / np.mean([*map(len, docs)]))
        return (
            np.log1p((18 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    scores = [sum(bm25(doc, term) for term in set(docs[0])) for doc in docs[1:]]
    expected = sorted(scores, reverse=True)
    assert [chunk.relevance for chunk in chunks[1:]] == pytest.approx(
        expected, rel=1e-4
    )
    assert {chunk.doc_id % 3 for chunk in chunks[:6]} == {0}


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = make_df(spark, [])
    assert decode(encode(empty_df, vocabulary), vocabulary).collect() == []
    assert pack_sequences(empty_df, vocabulary, 2).collect() == []
