"""Cross-validated grid search over category encoding and regularization for logistic regression."""

from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, ln, pmod, try_divide

from farehouse.files.scratch import materialize
from farehouse.functions.bands import FARE_LABELS
from farehouse.operators.frames import create_local_dataframe
from farehouse.pricing.classifiers import LogisticRegressionLearner, MissingClassError
from farehouse.pricing.training import build_weighted_cases, add_fare_labels
from farehouse.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from farehouse.session import run_concurrently

ENCODINGS = ("codes", "one_hot")
_RESULT_SCHEMA = "encoding string, c double, fold int, test_rows long, log_loss double, is_best boolean"


def cross_validate(
    df: DataFrame,
    c_values: Sequence[float] = (0.0001, LogisticRegressionLearner.C),
    num_folds: int = 3,
) -> DataFrame:
    """Compute validation log loss per encoding, ``C`` and fold, and flag the best parameters.

    Folds are assigned by ``trip_id``, so duplicates of a trip share a fold. Ties in mean loss are
    broken by the simpler encoding, then by the smaller ``C``.
    """
    trips, _ = add_fare_labels(
        df.withColumn("fold", pmod("trip_id", num_folds).cast("int"))
    )
    cases, _ = build_weighted_cases(trips, "fold")
    fold_sizes = _get_validated_fold_sizes(cases, num_folds)
    cases = materialize(_apply_encodings(cases))

    def compute_fold_loss(trial: tuple[str, float, int]) -> float | None:
        encoding, c, fold = trial
        encoded = cases.withColumnRenamed(encoding, "vector")
        is_validation = col("fold") == fold
        train_size = sum(fold_sizes) - fold_sizes[fold]
        model = LogisticRegressionLearner(C=c, tolerance=1e-4).fit_vectors(
            encoded.filter(~is_validation), train_size
        )
        log_loss = -ln(get(vector_to_array(col("probability")), "fare_label"))
        mean_loss = try_divide(F.sum(log_loss * col("weight")), F.sum("weight"))
        return model.transform(encoded.filter(is_validation)).agg(mean_loss).first()[0]

    param_grid = list(product(ENCODINGS, sorted(map(float, c_values))))
    trials = [(*params, fold) for params in param_grid for fold in range(num_folds)]
    losses = dict(
        zip(
            trials,
            run_concurrently(df.sparkSession, compute_fold_loss, trials),
            strict=True,
        )
    )
    nonempty_folds = [fold for fold in range(num_folds) if fold_sizes[fold]]
    best_params = min(
        param_grid,
        key=lambda params: fmean(losses[(*params, fold)] for fold in nonempty_folds),
    )
    results = [
        (encoding, c, fold, fold_sizes[fold], loss, (encoding, c) == best_params)
        for (encoding, c, fold), loss in losses.items()
    ]
    return create_local_dataframe(df.sparkSession, results, _RESULT_SCHEMA)


def _get_validated_fold_sizes(cases: DataFrame, num_folds: int) -> list[int]:
    """Return the trip count per fold, raising if any class occurs in fewer than two folds."""
    counts = (
        cases.groupBy("fold", "fare_label")
        .agg(F.sum("weight").alias("trips"))
        .collect()
    )
    for label in FARE_LABELS:
        if sum(row.fare_label == label for row in counts) < 2:
            raise MissingClassError(
                f"fare_label {label} must occur in at least two folds"
            )
    return [
        sum(row.trips for row in counts if row.fold == fold)
        for fold in range(num_folds)
    ]


def _apply_encodings(cases: DataFrame) -> DataFrame:
    index_cols = list(CATEGORICAL_FEATURES)
    one_hot_cols = [f"{name}_indicators" for name in CATEGORICAL_FEATURES]
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="codes"),
        # The extra indicator for unseen codes is always zero, but allows single-category features.
        OneHotEncoder(
            inputCols=index_cols,
            outputCols=one_hot_cols,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="one_hot"
        ),
    ]
    encoded = Pipeline(stages=stages).fit(cases).transform(cases)
    return encoded.select(*ENCODINGS, "fare_label", "fold", "weight")
