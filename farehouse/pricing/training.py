"""Training pipeline: labelling, encoding, train/test split, fitting and evaluation."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, lit, pmod, xxhash64

from farehouse.files.scratch import materialize
from farehouse.operators.selection import (
    DEFAULT_SEED,
    TEST_FRACTION,
    sample_rows,
    split_train_test,
)
from farehouse.pricing.classifiers import Learner
from farehouse.pricing.codes import CategoryEncoder, fit_category_encoder
from farehouse.pricing.fares import (
    FARE,
    Bands,
    compute_fare_counts_and_bands,
    compute_fare_bands,
    filter_model_rows,
)
from farehouse.pricing.metrics import compute_classification_metrics
from farehouse.pricing.model import PricingModel
from farehouse.pricing.store import ModelStore
from farehouse.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# The fare and features, plus trip_id to keep duplicates of a trip in the same split.
TRAINING_COLUMNS = (
    "trip_id",
    FARE,
    "time_period",
    "trip_type",
    "pickup_hour",
    "pickup_dayofweek",
    "vendor_id",
    "payment_type",
    "passenger_count",
)
# Sampling keys: enough columns to distinguish rows that share an id, while cheap to compute.
SAMPLE_KEYS = ("trip_id", *NUMERIC_FEATURES)
EXAMPLE_ROWS = 5
# Fitting makes dozens of passes. Below this partition size, task startup overhead dominates.
_CASES_PER_TASK = 40_000


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its labelled input trips with their ``split``, and the weighted cases."""

    model: PricingModel
    trips: DataFrame
    cases: DataFrame

    def saved_in(self, store: ModelStore, alias: str | None = None) -> "TrainingRun":
        """Save the model as a new version, set ``alias`` if given, and return the updated run."""
        version = store.save(self.model)
        if alias:
            store.set_alias(version, alias)
        return replace(self, model=replace(self.model, version=version, alias=alias))

    def predictions(self, *metric_names: str) -> DataFrame:
        """Return each trip's features, label, split and prediction, plus the named test metrics."""
        scored = self.model.classifier.transform(
            self.model.codes.encode(self.trips), self.cases
        )
        return scored.select(
            "trip_id",
            array(*FEATURES).alias("features"),
            "fare_label",
            "split",
            "prediction",
            *(
                lit(self.model.metrics[name]).cast("double").alias(name)
                for name in metric_names
            ),
        )


def select_training_rows(silver: DataFrame) -> DataFrame:
    """Filter to rows eligible for training and select ``TRAINING_COLUMNS``."""
    return filter_model_rows(silver).select(*TRAINING_COLUMNS)


def add_fare_labels(df: DataFrame) -> tuple[DataFrame, Bands]:
    """Compute fare bands from ``df`` and return it with ``fare_label`` added, plus the bands."""
    bands = Bands.of(compute_fare_bands(df))
    return df.withColumn("fare_label", bands.label(col(FARE))), bands


def build_weighted_cases(
    trips: DataFrame, *extra_keys: str
) -> tuple[DataFrame, CategoryEncoder]:
    """Aggregate trips by features, label and ``extra_keys`` into encoded, count-weighted cases."""
    grouped = trips.groupBy(*FEATURES, "fare_label", *extra_keys)
    cases = materialize(grouped.agg(count("*").alias("weight")))
    encoder = fit_category_encoder(cases)
    return encoder.encode(cases.coalesce(1 + cases.count() // _CASES_PER_TASK)), encoder


def build_feature_table(df: DataFrame) -> DataFrame:
    """Return each training row's fare, label and array of seven numeric features."""
    counts, bands = compute_fare_counts_and_bands(df, CATEGORICAL_FEATURES)
    label = bands.label(col(FARE)).alias("fare_label")
    features = array(*FEATURES).alias("features")
    return (
        fit_category_encoder(counts).encode(df).select("trip_id", FARE, label, features)
    )


def train(
    silver: DataFrame,
    learner: Learner,
    *,
    test_share: float = TEST_FRACTION,
    sample_fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> TrainingRun:
    """Fit a classifier and evaluate it on the test set, in two scans of silver.

    Bands and category codes are fitted on all rows, or on the sample if requested. The classifier
    is fitted on the train split only. With ``test_share=0`` it uses all rows and metrics are null.
    """
    df = select_training_rows(silver)
    if sample_fraction is not None:
        df = sample_rows(df, sample_fraction, seed, SAMPLE_KEYS)
    trips, bands = add_fare_labels(split_train_test(df, test_share, seed))
    shard = pmod(xxhash64(lit(seed), "trip_id"), learner.shards)
    cases, encoder = build_weighted_cases(
        trips.withColumn("shard", shard), "split", "shard"
    )

    train_cases = cases.filter("split = 'train'")
    classifier = learner.fit(train_cases)
    test_predictions = classifier.transform(cases.filter("split = 'test'"))
    metrics = (
        compute_classification_metrics(test_predictions, "weight")
        .select("accuracy", "f1")
        .first()
        .asDict()
    )
    most_frequent = (
        train_cases.orderBy(desc("weight"), *FEATURES)
        .select(*FEATURES)
        .take(EXAMPLE_ROWS)
    )

    split_params = {
        "test_share": test_share,
        "sample_fraction": sample_fraction,
        "split_seed": seed,
    }
    model = PricingModel(
        classifier,
        encoder,
        bands,
        examples=[row.asDict() for row in most_frequent],
        parameters=learner.parameters() | classifier.outcome() | split_params,
        metrics=metrics,
    )
    return TrainingRun(model, trips, cases)


def train_and_save(
    store: ModelStore,
    silver_table: str,
    learner: Learner,
    alias: str | None = None,
    **options,
) -> TrainingRun:
    """Train on the named silver table and save the model. ``options`` are passed to ``train``."""
    return train(store.spark.table(silver_table), learner, **options).saved_in(
        store, alias
    )
