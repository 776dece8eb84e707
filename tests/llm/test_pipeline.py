"""Test each stage on synthetic documents and the end-to-end pipeline on a data directory."""

import pytest

import corpus_pipeline
from farehouse.files.scratch import materialize
from farehouse.llm import queries
from farehouse.sources.inputs import read_input
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxic_text
from tests.llm.texts import collect_by_id, edited, make_df, prose


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    train_rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n, 150)) for n in range(200)
    ]
    make_df(spark, train_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = make_df(spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA)
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_applies_its_filters_and_edits(spark, labelled_folder):
    base_text = prose("story", 200)
    boilerplate = prose("notice", 60)
    texts = {
        1: make_toxic_text(1000),
        2: base_text,
        3: edited(base_text, 1, 2),
        4: f"{prose(4000, 100)}1{boilerplate}",
        5: boilerplate,
        # Synthetic email address.
        6: "write to jo@example.org",
        7: prose("long", 20_000),
        8: "",
        9: None,
    }
    rows = [
        (n, text, len(text or ""))
        for n, text in [*texts.items(), (2, base_text), (None, "no id")]
    ]
    docs = input_df = make_df(spark, rows, "doc_id long, text string, n_chars long")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, labelled_folder))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    final_ids = {2, 4, 6, 7, 8, 9}
    assert ids_by_stage == [
        final_ids | {3, 5, None},
        final_ids | {5},
        final_ids,
        final_ids,
    ]

    expected = {n: texts[n] for n in final_ids} | {
        4: f"{prose(4000, 100)}1",
        6: "write to <EMAIL>",
    }
    for doc_id, row in collect_by_id(docs).items():
        assert (row.text, row.row, row.spans) == (expected[doc_id], "other", "other")
        assert row.n_chars == (None if row.text is None else len(row.text))
    chunks = corpus_pipeline.pack_sequences(spark, docs, labelled_folder).collect()
    assert {chunk.doc_id for chunk in chunks} == final_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, labelled_folder, name, stage):
    assert stage(spark, make_df(spark, []), labelled_folder).collect() == []


def test_pipeline_packs_most_of_real_corpus_into_full_sequences(spark, city_data):
    packed_df = corpus_pipeline.run_pipeline(spark, city_data)
    doc_count, token_count, sequence_count = packed_df.selectExpr(
        "count(DISTINCT doc_id)", "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert 0.6 < doc_count / read_input(spark, city_data, "documents").count() < 0.9
    assert token_count > 0.99 * 4096 * sequence_count


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.repeated_passages,
        queries.jaccard_components,
        queries.repeated_bytes,
        queries.token_digests,
    ],
)
def test_query_returns_one_row_per_document(spark, city_data, query):
    assert (
        len(collect_by_id(query(spark, city_data)))
        == read_input(spark, city_data, "documents").count()
    )
