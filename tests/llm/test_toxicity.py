"""Test the block-max index against brute force, and toxicity scores against held-out labels."""

import random
from functools import partial

import numpy as np
import pytest

from farehouse.llm.arrays import counts_to_offsets
from farehouse.llm.block_max import BlockMaxIndex, SparseRows
from farehouse.llm.queries import toxicity_scores
from farehouse.llm.toxicity import ToxicityModel
from farehouse.sources.inputs import read_input
from tests.llm.texts import collect_by_id, make_df, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = matrix.nonzero()
    return SparseRows(
        terms, matrix[rows, terms], counts_to_offsets((matrix > 0).sum(axis=1))
    )


@pytest.mark.parametrize("levels", [3, 1000])
def test_index_top_k_matches_brute_force(levels):
    rng = np.random.default_rng(levels)
    matrix = rng.integers(1, levels, (1100, 60)) * (rng.random((1100, 60)) < 0.04) * 1.0
    indexed_vectors = matrix[:1000]
    query_vectors = matrix[1000:]
    rows, scores = BlockMaxIndex.of(to_sparse_rows(indexed_vectors), 60).nearest(
        to_sparse_rows(query_vectors), 50
    )
    dot_products = query_vectors @ indexed_vectors.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :50]
    assert (scores == np.take_along_axis(dot_products, top_k, axis=1)).all()
    assert (rows == np.where(scores > 0, top_k, -1)).all()


def make_toxic_text(seed: int) -> str:
    """Generate synthetic text ending in three made-up insults."""
    insults = random.Random(seed).choices(
        ["grumpkin", "snarfle", "Blorting!", "blorter"], k=3
    )
    return " ".join([prose(seed, 150), *insults])


def test_scores_unseen_texts_by_nearest_neighbours(spark):
    train_rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n, 150)) for n in range(200)
    ]
    labels = [*((n, int(n % 5 == 0)) for n in range(202)), (0, 0), (1, None), (None, 1)]
    docs = make_df(
        spark, [*train_rows, train_rows[0], (200, None), (201, ""), (None, "no id")]
    )
    model = ToxicityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA))

    unseen_texts = [
        make_toxic_text(1000),
        f"{prose(1, 20_000)} snarfles blorted",
        prose(1001, 150),
        "",
        None,
    ]
    scored = collect_by_id(model.score(make_df(spark, enumerate(unseen_texts))))
    assert [scored[n].score >= 0.7 for n in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert all(0 < row.score < 1 for row in scored.values())
    assert len(scored[0].evidence) == 15 and scored[4].evidence == []
    assert all(
        example.toxic and example.doc_id % 5 == 0 for example in scored[0].evidence
    )

    duplicated_df = make_df(spark, [*enumerate(unseen_texts)] * 2)
    assert sorted(model.keep_clean(duplicated_df).collect()) == sorted(
        duplicated_df.filter("doc_id > 1").collect()
    )


def test_distinguishes_single_mention_from_repeated_insult(spark):
    def make_repeated_insult(seed: int) -> str:
        return prose(seed, 40) + " grumpkin" * 4

    def make_single_mention(seed: int) -> str:
        return prose(seed, 1500) + " grumpkin"

    text_factories = [
        make_repeated_insult,
        make_single_mention,
        *[partial(prose, words=150)] * 4,
    ]
    docs = make_df(spark, [(n, text_factories[n % 6](n)) for n in range(180)])
    labels = make_df(spark, [(n, int(n % 6 == 0)) for n in range(180)], LABELS_SCHEMA)
    unseen_df = make_df(
        spark, enumerate([make_repeated_insult(1000), make_single_mention(1001)])
    )
    scored = collect_by_id(ToxicityModel.fit(docs, labels).score(unseen_df))
    assert scored[0].score > 0.9 and all(
        example.toxic for example in scored[0].evidence
    )
    assert scored[1].score < 0.1 and not any(
        example.toxic for example in scored[1].evidence
    )


def test_number_of_discriminative_terms_is_not_capped(spark):
    # Made-up three-character insults, too short to be stemmed.
    insults = [
        f"{letter}{n:02x}" for letter in "bcdfghjklmnpqrstvwxz" for n in range(256)
    ]
    toxic_texts = [
        " ".join(random.Random(n).sample(insults, len(insults))) for n in range(8)
    ]
    texts = [*toxic_texts, *(prose(n, 150) for n in range(40))]
    labels = make_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(make_df(spark, enumerate(texts)), labels)
    scored_df = model.score(make_df(spark, enumerate(insults)))
    assert scored_df.filter("size(evidence) > 0 AND evidence[0].toxic").count() == 5120


def test_predicts_held_out_labels(spark, city_data):
    labels = read_input(spark, city_data, "labels")
    labelled_df = toxicity_scores(spark, city_data).join(labels, "doc_id")
    toxic, predicted = np.array(
        labelled_df.filter("held_out").select("toxic", "predicted").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.75
    assert predicted[toxic == 0].mean() < 0.03


def test_score_defaults_to_one_half_without_training_data(spark):
    model = ToxicityModel.fit(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert model.score(make_df(spark, [])).collect() == []
    assert model.score(make_df(spark, [(1, "some text")])).first().score == 0.5
