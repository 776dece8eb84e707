"""Test the classifiers against exact reference solutions and simple baselines."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from farehouse.operators.frames import create_local_dataframe
from farehouse.plans.bronze import write_bronze
from farehouse.plans.silver import SILVER, build_silver, clean_trips, read_clean_trips
from farehouse.pricing import codes, queries, training
from farehouse.pricing.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticRegressionLearner,
    MissingClassError,
)
from farehouse.schemas import FEATURES
from tests import softmax
from tests.compare import assert_same_rows, to_pandas, collect_rows
from tests.samples import make_df, trip


@pytest.fixture(scope="module", params=["city_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def table(spark, data) -> pd.DataFrame:
    return to_pandas(queries.training_features(spark, data))


def to_features_and_labels(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(pdf.features).astype(float), pdf.fare_label.to_numpy()


def labelled_rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(zip(pdf.trip_id, pdf.features.map(tuple), pdf.fare_label))


def weighted_f1(pdf: pd.DataFrame) -> float:
    total = 0.0
    for label, support in pdf.fare_label.value_counts().items():
        predicted = pdf[pdf.prediction == label]
        total += (
            support
            * 2
            * predicted.fare_label.eq(label).sum()
            / (support + len(predicted))
        )
    return total / len(pdf)


def test_coefficients_minimise_regularised_loss(spark, data, table):
    fitted = to_pandas(queries.train_classifier(spark, data))
    pivoted = fitted.pivot(index="fare_label", columns="term", values="coefficient")
    coefficients = pivoted[["intercept", *FEATURES]].to_numpy()
    fit_args = (*to_features_and_labels(table), 5.0)
    min_loss = softmax.objective(softmax.fit_coefficients(*fit_args), *fit_args)
    assert softmax.objective(coefficients, *fit_args) == pytest.approx(
        min_loss, rel=1e-5
    )
    assert pivoted.intercept.sum() == pytest.approx(0, abs=1e-12)


def test_training_job_matches_reference_model_fitted_on_train_split(spark, data, table):
    predictions = to_pandas(queries.fit_pricing_model(spark, data))
    assert labelled_rows(predictions) == labelled_rows(table)

    reference_coefs = softmax.fit_coefficients(
        *to_features_and_labels(predictions[predictions.split == "train"]), 5.0
    )
    expected = softmax.log_probabilities(
        reference_coefs, to_features_and_labels(predictions)[0]
    ).argmax(axis=1)
    assert predictions.prediction.eq(expected).mean() >= 0.99

    test_pdf = predictions[predictions.split == "test"]
    assert np.allclose(
        predictions.accuracy,
        test_pdf.prediction.eq(test_pdf.fare_label).mean(),
        rtol=1e-12,
    )
    assert np.allclose(predictions.f1, weighted_f1(test_pdf), rtol=1e-12)


def test_sampled_training_computes_label_thresholds_from_sample(spark, city_data):
    sample = to_pandas(queries.sample_rows(spark, city_data))
    labels = sum(
        sample.fare_per_mile > sample.fare_per_mile.quantile(p) for p in (0.33, 0.66)
    )
    predictions = to_pandas(queries.fit_sampled_pricing_model(spark, city_data))
    assert sorted(zip(predictions.trip_id, predictions.fare_label)) == sorted(
        zip(sample.trip_id, labels)
    )


@pytest.mark.parametrize("job", [queries.fit_forest_model, queries.fit_boosted_model])
def test_tree_models_meet_trip_type_majority_class_baseline(spark, data, table, job):
    predictions = to_pandas(job(spark, data))
    assert labelled_rows(predictions) == labelled_rows(table)
    assert (
        predictions.groupby(predictions.features.map(tuple))
        .prediction.nunique()
        .eq(1)
        .all()
    )

    predictions["trip_type"] = predictions.features.str[FEATURES.index("trip_type")]
    train_pdf = predictions[predictions.split == "train"]
    test_pdf = predictions[predictions.split == "test"]
    majority_class = train_pdf.groupby("trip_type").fare_label.agg(
        lambda labels: labels.mode().min()
    )
    baseline = test_pdf.trip_type.map(majority_class).eq(test_pdf.fare_label).mean()
    accuracy = test_pdf.prediction.eq(test_pdf.fare_label).mean()
    assert np.allclose(predictions.accuracy, accuracy, rtol=1e-12)
    assert accuracy >= baseline - 0.02 - len(test_pdf) ** -0.5


def test_cross_validation_loss_matches_reference_for_every_trial(spark, data, table):
    features, labels = to_features_and_labels(table)
    indicators = [pd.get_dummies(column).to_numpy() for column in features.T[:4]]
    encodings = {
        "codes": features,
        "one_hot": np.column_stack([*indicators, features[:, 4:]]),
    }

    trials = to_pandas(queries.cross_validate_classifier(spark, data))

    assert len(trials) == 12
    for trial in trials.itertuples():
        encoded = encodings[trial.encoding]
        held_out = table.trip_id.to_numpy() % 3 == trial.fold
        reference_coefs = softmax.fit_coefficients(
            encoded[~held_out], labels[~held_out], trial.c
        )
        loss = softmax.log_losses(
            reference_coefs, encoded[held_out], labels[held_out]
        ).mean()
        assert (trial.test_rows, trial.log_loss) == (
            held_out.sum(),
            pytest.approx(loss, rel=0.01),
        )
    trials_by_params = trials.groupby(["encoding", "c"])
    assert (
        trials_by_params.is_best.sum()[trials_by_params.log_loss.mean().idxmin()]
        == trials.is_best.sum()
        == 3
    )


def test_published_model_predictions_match_reference_model(spark, data, table):
    records = to_pandas(queries.read_requests(spark, data)).dropna()
    responses = to_pandas(queries.publish_and_serve_model(spark, data)).merge(
        records, how="outer"
    )
    assert len(responses) == len(records)

    reference_coefs = softmax.fit_coefficients(*to_features_and_labels(table), 5.0)
    expected = softmax.log_probabilities(
        reference_coefs, responses[list(FEATURES)].to_numpy()
    ).argmax(axis=1)
    assert responses.prediction.eq(expected).mean() >= 0.99
    band_texts = (
        to_pandas(queries.fare_bands(spark, data)).set_index("fare_label").band_text
    )
    assert responses.band_text.eq(responses.prediction.map(band_texts)).all()


def test_training_raises_on_missing_class(spark):
    same_fare_df = clean_trips(make_df(spark, [trip(trip_id) for trip_id in range(9)]))
    with pytest.raises(MissingClassError):
        training.train(same_fare_df, LogisticRegressionLearner())


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(min_leaf_weight=1), GradientBoostingLearner(max_trees=5)],
)
def test_tree_models_train_on_silver_with_one_trip_id_and_two_classes(
    spark, warehouse, learner
):
    short_trip = trip(trip_distance=0.5)
    long_trip = trip(trip_distance=10.0)
    trips = [
        row | {"passenger_count": passengers}
        for row in (short_trip, long_trip)
        for passengers in range(1, 9)
    ]
    write_bronze(warehouse, make_df(spark, trips))
    build_silver(warehouse)
    run = training.train(warehouse.read(SILVER), learner, test_share=0)
    assert run.predictions().where("prediction = fare_label").count() == len(trips)


def test_more_boosting_rounds_improve_accuracy(spark):
    # The label depends on the sum of seven binary features, but a depth-2 tree uses only two per path.
    bits = np.array(list(product((0, 1), repeat=7)))
    rows = [(*row, int(np.digitize(sum(row), [3, 5])), 50) for row in bits.tolist()]
    schema = ", ".join(f"{name} int" for name in (*FEATURES, "fare_label", "weight"))
    shard_expr = "explode(sequence(0, 4)) AS shard"
    train_df = (
        create_local_dataframe(spark, rows, schema)
        .coalesce(1)
        .selectExpr("*", shard_expr)
    )
    accuracy = {}
    for rounds in (4, 40):
        classifier = GradientBoostingLearner(
            max_trees=rounds, max_depth=2, learning_rate=0.3
        ).fit(train_df)
        assert classifier.outcome() == {"trees_built": [rounds] * 3}
        accuracy[rounds] = (
            classifier.transform(train_df).where("prediction = fare_label").count()
            / 640
        )
    assert accuracy[4] < 0.8 and accuracy[40] > 0.95


@pytest.mark.parametrize(
    ("patience", "pilot_trees"), [(2, [3] * 3), (3, [2] * 3), (5, [])]
)
def test_pilot_fit_ends_once_early_stopping_cannot_reduce_rounds(
    spark, monkeypatch, patience, pilot_trees
):
    # The first feature equals the label, so the validation loss decreases in every round.
    rows = [
        (label, *[0] * 6, label, shard, 50) for label in range(3) for shard in range(5)
    ]
    schema = ", ".join(
        f"{name} int" for name in (*FEATURES, "fare_label", "shard", "weight")
    )
    train_df = create_local_dataframe(spark, rows, schema).coalesce(1)
    original_fit = GBTClassifier.fit
    pilot_tree_counts = []

    def spy_fit(estimator, df):
        ensemble = original_fit(estimator, df)
        if estimator.isSet("validationIndicatorCol"):
            pilot_tree_counts.append(ensemble.getNumTrees)
        return ensemble

    def fit_and_dump_trees(**params) -> list[list[str]]:
        ensembles = (
            GradientBoostingLearner(max_trees=7, max_depth=2, **params)
            .fit(train_df)
            .ensembles
        )
        return [
            ensemble.toDebugString.splitlines()[1:] for ensemble in ensembles.stages
        ]

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    assert fit_and_dump_trees(patience=patience) == fit_and_dump_trees(pilot_shards=0)
    assert pilot_tree_counts == pilot_trees


def test_high_cardinality_falls_back_to_join_encoder_with_same_codes(
    spark, awkward_data, monkeypatch
):
    train_df = training.select_training_rows(read_clean_trips(spark, awkward_data))
    expected = collect_rows(codes.fit_category_encoder(train_df).encode(train_df))
    monkeypatch.setattr(codes, "MAX_LISTED_CATEGORIES", 5)
    join_encoder = codes.fit_category_encoder(train_df)
    assert isinstance(join_encoder, codes.JoinCategoryEncoder)
    assert_same_rows(join_encoder.encode(train_df), expected)
