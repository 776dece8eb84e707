"""Tests for saving, loading, promoting and rolling back models."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import posexplode

from farehouse.plans.silver import read_clean_trips
from farehouse.pricing import codes, queries, scoring, training
from farehouse.pricing.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticRegressionLearner,
)
from farehouse.pricing.model import CHALLENGER, PRODUCTION
from farehouse.pricing.promotion import promote_if_better
from farehouse.pricing.store import ModelStore
from farehouse.schemas import FEATURES
from farehouse.sources.inputs import read_input
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def silver(spark, awkward_data):
    return read_clean_trips(spark, awkward_data)


@pytest.fixture(scope="module")
def run(silver) -> training.TrainingRun:
    return training.train(silver, LogisticRegressionLearner())


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


def test_linear_model_round_trips_with_metadata(store, run):
    loaded = store.load_version(store.save(run.model))
    assert loaded == replace(run.model, version=1)
    expected_params = {"model": "LogisticRegression", "C": 5, "max_iter": 500}
    assert expected_params.items() <= loaded.parameters.items()
    assert set(loaded.metrics) == {"accuracy", "f1"}
    assert [tuple(example) for example in loaded.examples] == [FEATURES] * 5


def test_tree_model_with_lookup_table_encoding_scores_same_after_reload(
    store, silver, monkeypatch
):
    monkeypatch.setattr(codes, "MAX_LISTED_CATEGORIES", 5)
    trained = (
        training.train(silver, GradientBoostingLearner(max_trees=2))
        .saved_in(store, PRODUCTION)
        .model
    )
    before_df, after_df = (
        scoring.score_trips(silver, model, "trip_id")
        for model in (trained, store.load())
    )
    assert_same_rows(after_df, before_df)


def test_tree_model_responses_match_per_record_scoring(
    spark, awkward_data, silver, run
):
    forest = training.train(silver, RandomForestLearner(trees=3)).model
    requests_df = read_input(spark, awkward_data, "fare_requests")
    responses_df = scoring.answer_requests(requests_df, forest)
    statuses_df = scoring.answer_requests(requests_df, run.model).drop("predictions")
    assert_same_rows(responses_df.drop("predictions"), statuses_df)

    predictions_df = responses_df.select("request_id", posexplode("predictions"))
    scored_df = scoring.score_records(requests_df, forest).drop("prediction")
    assert_same_rows(
        predictions_df,
        scored_df.join(statuses_df.filter("status = 'ok'"), "request_id", "semi"),
    )


def test_alias_can_be_rolled_back_to_earlier_version(store, run):
    with pytest.raises(LookupError):
        store.load()
    assert [run.saved_in(store, PRODUCTION).model.version for _ in range(2)] == [1, 2]
    assert store.load().version == 2
    store.set_alias(1)
    assert [row[:2] for row in store.overview().collect()] == [(1, PRODUCTION), (2, "")]


def test_incomplete_version_is_neither_served_nor_overwritten(store, run, tmp_path):
    (tmp_path / "versions" / "1").mkdir(parents=True)
    with pytest.raises(LookupError):
        store.set_alias(1)
    assert store.save(run.model) == 2
    assert store.versions() == [2]


def test_promotes_first_model_but_not_tied_challenger(store, run):
    for _ in range(2):
        report_df = promote_if_better(store, run.saved_in(store))
    assert store.aliases() == {CHALLENGER: 2, PRODUCTION: 1}
    accuracy = run.model.metrics["accuracy"]
    expected = [(1, accuracy, True), (2, accuracy, False)]
    assert_same_rows(
        report_df.select("model_version", "hit_rate", "is_served"), expected
    )


def test_better_challenger_replaces_production_model(spark, awkward_data):
    champion, challenger = sorted(
        queries.challenge_production_model(spark, awkward_data).collect()
    )
    assert champion.scored_rows + champion.skipped_rows == challenger.scored_rows
    assert challenger.hit_rate > champion.hit_rate
    assert (champion.is_served, challenger.is_served) == (False, True)
