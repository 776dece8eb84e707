"""Queries over a data directory for fare statistics, training, scoring and monitoring."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.files.scratch import create_scratch_dir
from farehouse.functions.bands import FARE_LABELS, class_name
from farehouse.operators import selection
from farehouse.operators.frames import create_local_dataframe, temporary_view
from farehouse.plans.silver import read_clean_trips
from farehouse.pricing import (
    fares,
    lookup,
    monitoring,
    promotion,
    scoring,
    training,
    tuning,
)
from farehouse.pricing.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
    Learner,
    LogisticRegressionLearner,
)
from farehouse.pricing.model import (
    PRODUCTION,
    PricingModel,
    load_model_by_alias,
    load_models_from_table,
)
from farehouse.pricing.store import ModelStore
from farehouse.schemas import FEATURES
from farehouse.sources.inputs import read_input
from farehouse.sources.requests import explode_request_records
from farehouse.sources.warehouse import Warehouse


def fare_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low, middle and high fare-per-mile bands with their display text."""
    return fares.compute_fare_bands(_read_model_rows(spark, data_dir))


def total_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low, middle and high total-amount bands with their display text."""
    return fares.compute_total_amount_bands(read_clean_trips(spark, data_dir))


def fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, quartiles, 99th percentile and maximum of the fare per mile."""
    return fares.compute_fare_profile(_read_model_rows(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two fare thresholds and the trip count for each of the three classes."""
    return fares.compute_label_distribution(_read_model_rows(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips above 20 and above 100 dollars per mile."""
    return fares.count_outliers(_read_model_rows(spark, data_dir))


def fare_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips above 20 dollars per mile, with their speed and straight-line distance."""
    return fares.get_outlier_trips(_read_model_rows(spark, data_dir))


def fare_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's fare-per-mile percentile rank, overall and within its trip type."""
    return fares.compute_percentile_ranks(_read_model_rows(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate band thresholds, overall and per trip type."""
    return fares.compute_approx_quantiles(_read_model_rows(spark, data_dir))


def band_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per fare band and the median fare per mile, by cell and time period."""
    return fares.compute_band_mix_by_zone(_read_model_rows(spark, data_dir))


def monthly_fare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's thresholds and its class shares under the Production model's bands."""
    production_bands = _load_production_model(spark, data_dir).bands
    return fares.compute_monthly_thresholds(
        _read_model_rows(spark, data_dir), production_bands
    )


def gold_pricing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended fares per mile by day of week, hour, trip type and vendor."""
    warehouse = Warehouse.scratch(spark)
    with temporary_view(read_clean_trips(spark, data_dir), "silver") as silver_table:
        lookup.publish_lookup(warehouse, silver_table)
    return warehouse.read(lookup.LOOKUP_TABLE)


def lookup_backtest(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Backtest a fare lookup built from trips before the cutoff against later actual fares."""
    return lookup.backtest(read_clean_trips(spark, data_dir), cutoff_date)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table: the label and seven numeric features of each complete trip."""
    return training.build_feature_table(_read_training_rows(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's training code and its documented request code."""
    codes = read_input(spark, data_dir, "request_codes")
    return monitoring.build_codebook(_read_model_rows(spark, data_dir), codes)


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    fraction: float = selection.SAMPLE_FRACTION,
    seed: int = selection.DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the training rows."""
    training_df = _read_training_rows(spark, data_dir)
    return selection.sample_rows(training_df, fraction, seed, training.SAMPLE_KEYS)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    test_share: float = selection.TEST_FRACTION,
    seed: int = selection.DEFAULT_SEED,
) -> DataFrame:
    """Assign each training row to the train or test set using a reproducible random split."""
    return selection.split_train_test(
        _read_training_rows(spark, data_dir), test_share, seed
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all training rows and return its 24 coefficients."""
    run = training.train(
        read_clean_trips(spark, data_dir), LogisticRegressionLearner(), test_share=0
    )
    classifier = run.model.classifier
    coefficients = [
        (label, term, value)
        for label, intercept, weights in zip(
            FARE_LABELS, classifier.intercepts, classifier.weights
        )
        for term, value in zip(("intercept", *FEATURES), (intercept, *weights))
    ]
    return create_local_dataframe(
        spark, coefficients, "fare_label int, term string, coefficient double"
    )


def fit_pricing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions per trip, with accuracy and F1 on the 20% test set."""
    return _train_model(
        _create_temp_model_store(spark), data_dir, LogisticRegressionLearner()
    ).predictions("accuracy", "f1")


def fit_sampled_pricing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression, band thresholds and category codes on an 82% sample."""
    fraction = selection.SAMPLE_FRACTION
    run = _train_model(
        _create_temp_model_store(spark),
        data_dir,
        LogisticRegressionLearner(),
        sample_fraction=fraction,
    )
    return run.predictions("accuracy", "f1")


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions per trip, with accuracy on the 20% test set."""
    return _train_model(
        _create_temp_model_store(spark), data_dir, RandomForestLearner()
    ).predictions("accuracy")


def fit_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient-boosted tree predictions per trip, with accuracy on the 20% test set."""
    return _train_model(
        _create_temp_model_store(spark), data_dir, GradientBoostingLearner()
    ).predictions("accuracy")


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-fold log loss for two category encodings and two C values, flagging the best."""
    return tuning.cross_validate(_read_training_rows(spark, data_dir))


def publish_and_serve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and reload a model, then score the logged request records with it."""
    store = _create_temp_model_store(spark)
    _train_model(
        store, data_dir, LogisticRegressionLearner(), alias=PRODUCTION, test_share=0
    )
    return scoring.score_records(
        _read_request_log(spark, data_dir), store.load(PRODUCTION)
    )


def challenge_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Production with a retrained model on the test set and flag the one to serve."""
    store = _create_temp_model_store(spark)
    store.set_alias(store.save(_load_production_model(spark, data_dir)), PRODUCTION)
    return promotion.promote_if_better(
        store, _train_model(store, data_dir, LogisticRegressionLearner())
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request log into one typed row per requested trip."""
    return explode_request_records(_read_request_log(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request record and list its missing and out-of-range fields."""
    return scoring.validate_records(read_requests(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's response to each logged request: one band text per record."""
    return scoring.answer_requests(
        _read_request_log(spark, data_dir), _load_production_model(spark, data_dir)
    )


def answer_requests_total_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request record's predicted class, class name and total-amount band."""
    amount_bands = fares.Bands.of(total_amount_bands(spark, data_dir))
    model = replace(_load_production_model(spark, data_dir), bands=amount_bands)
    class_name_col = class_name(col("prediction")).alias("class_name")
    scored = scoring.score_records(_read_request_log(spark, data_dir), model)
    return scored.select(
        "request_id", "position", "prediction", class_name_col, "band_text"
    )


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver trip's true and predicted fare band under the Production model."""
    silver = read_clean_trips(spark, data_dir)
    model = _load_production_model(spark, data_dir)
    return scoring.score_trips(silver, model, "trip_id", "pickup_datetime")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted F1 for every saved model version on all silver trips."""
    models = load_models_from_table(read_input(spark, data_dir, "pricing_models"))
    return monitoring.evaluate_models(read_clean_trips(spark, data_dir), models)


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's confusion matrix per trip type."""
    return monitoring.compute_confusion_matrix(
        read_clean_trips(spark, data_dir), _load_production_model(spark, data_dir)
    )


def model_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's coverage, accuracy and F1 per pickup month."""
    silver = read_clean_trips(spark, data_dir)
    return monitoring.compute_accuracy_by_month(
        silver, _load_production_model(spark, data_dir)
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's accuracy per predicted class and confidence bin."""
    return monitoring.calibration(
        read_clean_trips(spark, data_dir), _load_production_model(spark, data_dir)
    )


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors and payment types the Production model cannot score, with trip counts."""
    silver = read_clean_trips(spark, data_dir)
    return monitoring.unknown_categories(
        silver, _load_production_model(spark, data_dir)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Production predictions on logged requests with those of every other saved model."""
    models_df = read_input(spark, data_dir, "pricing_models")
    production_model = load_model_by_alias(models_df, PRODUCTION)
    other_models = [
        model
        for model in load_models_from_table(models_df)
        if model.version != production_model.version
    ]
    return monitoring.compare_versions(
        read_requests(spark, data_dir), production_model, other_models
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and logged requests."""
    records = read_requests(spark, data_dir)
    codes = read_input(spark, data_dir, "request_codes")
    return monitoring.compute_feature_drift(
        _read_model_rows(spark, data_dir), records, codes
    )


def request_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions change when documented codes are mapped to the model's encoding."""
    records = read_requests(spark, data_dir)
    codes = read_input(spark, data_dir, "request_codes")
    return monitoring.measure_encoding_mismatch(
        records, codes, _load_production_model(spark, data_dir)
    )


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.filter_model_rows(read_clean_trips(spark, data_dir))


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.select_training_rows(read_clean_trips(spark, data_dir))


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fare_requests")


def _load_production_model(spark: SparkSession, data_dir: str) -> PricingModel:
    return load_model_by_alias(
        read_input(spark, data_dir, "pricing_models"), PRODUCTION
    )


def _create_temp_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_dir(spark, "models"))


def _train_model(
    store: ModelStore, data_dir: str, learner: Learner, **options
) -> training.TrainingRun:
    with temporary_view(
        read_clean_trips(store.spark, data_dir), "silver"
    ) as silver_table:
        return training.train_and_save(store, silver_table, learner, **options)
