"""MLlib training and prediction for the fare-band classifiers.

The seven features are low-cardinality integers, so trips aggregate to a modest number of distinct
combinations (``cases``). Learners train on these with the trip count as the sample ``weight``, so
training iterations never rescan the trips.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, get, greatest, lit, struct, when

from farehouse.files.scratch import enable_checkpointing
from farehouse.functions.bands import FARE_LABELS
from farehouse.functions.rules import all_of
from farehouse.operators.joins import join_lookup_table
from farehouse.operators.selection import DEFAULT_SEED
from farehouse.schemas import FEATURES
from farehouse.session import run_concurrently

Ensemble = ProbabilisticClassificationModel

_COLUMN_PARAMS = {
    "featuresCol": "vector",
    "labelCol": "fare_label",
    "weightCol": "weight",
}


class MissingClassError(ValueError):
    """Raised when a fare class has no training rows."""


@dataclass(frozen=True)
class LinearClassifier:
    """Linear model with per-class intercepts and weights, scored with column expressions."""

    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]

    def outcome(self) -> dict[str, object]:
        """Return empty training metadata, since the coefficients fully describe the fit."""
        return {}

    def predict(self, features: Sequence[Column]) -> Column:
        """Predict the class from features in coefficient order; null if any feature is null."""
        has_all_features = all_of(value.isNotNull() for value in features)
        return when(has_all_features, _argmax_class(self._scores(features)))

    def confidence(self, features: Sequence[Column]) -> Column:
        """Return the softmax probability of the predicted class."""
        scores = self._scores(features)
        return 1 / sum(exp(score - greatest(*scores)) for score in scores)

    def transform(self, df: DataFrame, cases: DataFrame | None = None) -> DataFrame:
        """Add ``prediction`` based on the seven encoded features. ``cases`` is ignored."""
        return df.withColumn(
            "prediction", self.predict([col(name) for name in FEATURES])
        )

    def _scores(self, features: Sequence[Column]) -> list[Column]:
        return [
            sum(value * weight for value, weight in zip(features, weights, strict=True))
            + intercept
            for intercept, weights in zip(self.intercepts, self.weights, strict=True)
        ]


@dataclass(frozen=True)
class TreeClassifier:
    """A single multiclass tree ensemble, or a one-vs-rest ensemble for each class."""

    ensembles: PipelineModel

    def outcome(self) -> dict[str, object]:
        """Return training metadata: the number of trees in each ensemble."""
        return {
            "trees_built": [ensemble.getNumTrees for ensemble in self.ensembles.stages]
        }

    def transform(self, df: DataFrame, cases: DataFrame | None = None) -> DataFrame:
        """Add ``prediction`` based on the seven encoded features.

        Each distinct feature combination is scored once and joined back to ``df``. If the
        combinations in ``df`` are already available, pass them as ``cases`` to avoid a scan.
        """
        cases = (df if cases is None else cases).select(*FEATURES).dropna().distinct()
        raw_preds = [
            vector_to_array(col(m.getRawPredictionCol())) for m in self.ensembles.stages
        ]
        if len(raw_preds) == 1:
            scores = [get(raw_preds[0], label) for label in FARE_LABELS]
        else:
            scores = [raw_pred[1] for raw_pred in raw_preds]
        scored_df = self.ensembles.transform(_with_feature_vector(cases))
        predictions = scored_df.select(
            *FEATURES, _argmax_class(scores).alias("prediction")
        )
        return join_lookup_table(df, predictions, FEATURES)


Classifier = LinearClassifier | TreeClassifier


class Learner(ABC):
    """Base class for a classifier's hyperparameters and training logic.

    ``shards`` is the number of random splits of each case's trips, used by learners that
    subsample rows.
    """

    name: str
    shards = 1

    def parameters(self) -> dict[str, object]:
        """Return the model name and hyperparameters to log with the fitted model."""
        return {"model": self.name, **asdict(self)}

    @abstractmethod
    def fit(self, cases: DataFrame) -> Classifier:
        """Train on rows with the seven features, ``fare_label``, ``shard`` and ``weight``."""


@dataclass(frozen=True)
class LogisticRegressionLearner(Learner):
    """Multinomial logistic regression with summed cross-entropy and L2 strength ``1 / (2 * C)``."""

    name = "LogisticRegression"
    C: float = 5.0
    max_iter: int = 500
    tolerance: float = 1e-7

    def fit(self, cases: DataFrame) -> LinearClassifier:
        class_counts = _count_trips_per_class(cases)
        if missing := [label for label in FARE_LABELS if label not in class_counts]:
            raise MissingClassError(f"no training rows have fare_label {missing}")
        model = self.fit_vectors(
            _with_feature_vector(cases), sum(class_counts.values())
        )
        intercepts = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        return LinearClassifier(
            (intercepts - intercepts.mean()).tolist(), weights.tolist()
        )

    def fit_vectors(self, cases: DataFrame, trip_count: int) -> LogisticRegressionModel:
        """Train on cases that have a ``vector`` column and weights summing to ``trip_count``."""
        # MLlib minimises the mean loss rather than the sum, so scale the penalty to match.
        return LogisticRegression(
            family="multinomial",
            regParam=1 / (self.C * trip_count),
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tolerance,
            **_COLUMN_PARAMS,
        ).fit(cases)


@dataclass(frozen=True)
class RandomForestLearner(Learner):
    """Multiclass random forest learner."""

    name = "RandomForest"
    shards = 5
    trees: int = 30
    max_depth: int = 8
    min_leaf_weight: int = 20
    feature_share: float = 0.7
    seed: int = DEFAULT_SEED

    def fit(self, cases: DataFrame) -> TreeClassifier:
        # Set the class count, or MLlib may infer two. A binary forest references the session and
        # cannot be serialized for tasks once that session has observed metrics (as in silver).
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(FARE_LABELS)}}
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=_to_min_weight_fraction(
                self.min_leaf_weight, cases
            ),
            featureSubsetStrategy=str(self.feature_share),
            seed=self.seed,
            **_COLUMN_PARAMS,
        ).fit(_with_feature_vector(cases).withMetadata("fare_label", label_metadata))
        return TreeClassifier(
            PipelineModel([_set_raw_prediction_only(forest, "_votes")])
        )


@dataclass(frozen=True)
class GradientBoostingLearner(Learner):
    """Gradient-boosted trees, trained one-vs-rest because MLlib only supports binary boosting.

    Each ensemble is trained on all training trips, subsampling ``row_share`` per tree. A pilot run
    chooses the iteration count: it holds out ``pilot_shards`` of the five shards and stops early
    when validation loss no longer decreases. The final ensemble uses twice the pilot's iterations
    plus ``patience``, capped at ``max_trees``. If either pilot split is empty, it uses
    ``max_trees``. Loss keeps decreasing for longer on larger datasets, so the pilot also stops
    once the final ensemble is guaranteed to reach ``max_trees``.
    """

    name = "GradientBoostedTrees"
    shards = 5
    max_trees: int = 200
    learning_rate: float = 0.1
    max_depth: int = 6
    min_leaf_weight: int = 3
    row_share: float = 0.8
    feature_share: float = 0.8
    pilot_shards: int = 1
    patience: int = 20
    seed: int = DEFAULT_SEED

    def fit(self, cases: DataFrame) -> TreeClassifier:
        enable_checkpointing(cases.sparkSession)
        cases = _with_feature_vector(cases).withColumn(
            "judges", col("shard") < self.pilot_shards
        )
        pilot_rounds = ceil((self.max_trees - self.patience) / 2)
        has_pilot = pilot_rounds > 1 and cases.select("judges").distinct().count() == 2
        make_gbt = partial(
            GBTClassifier,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=_to_min_weight_fraction(
                self.min_leaf_weight, cases
            ),
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.feature_share),
            seed=self.seed,
            **_COLUMN_PARAMS,
        )

        def fit_one_vs_rest(label: int) -> Ensemble:
            ovr_df = cases.withColumn(
                "fare_label", (col("fare_label") == label).cast("int")
            )
            rounds = self.max_trees
            if has_pilot:
                pilot = make_gbt(
                    maxIter=pilot_rounds,
                    validationIndicatorCol="judges",
                    validationTol=0.0,
                )
                rounds = min(2 * pilot.fit(ovr_df).getNumTrees + self.patience, rounds)
            return _set_raw_prediction_only(
                make_gbt(maxIter=rounds).fit(ovr_df), f"_votes_{label}"
            )

        ensembles = run_concurrently(cases.sparkSession, fit_one_vs_rest, FARE_LABELS)
        return TreeClassifier(PipelineModel(ensembles))


def _argmax_class(scores: Sequence[Column]) -> Column:
    """Return the index of the highest score, breaking ties by the lowest class."""
    candidates = (
        struct(score.alias("score"), lit(-label).alias("negated"))
        for label, score in enumerate(scores)
    )
    return -greatest(*candidates)["negated"]


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(array(*FEATURES)))


def _count_trips_per_class(cases: DataFrame) -> dict[int, int]:
    return dict(cases.groupBy("fare_label").sum("weight").collect())


def _to_min_weight_fraction(min_leaf_weight: int, cases: DataFrame) -> float:
    """Convert a minimum leaf weight to a fraction of total weight, below 0.5 as MLlib requires."""
    total_weight = sum(_count_trips_per_class(cases).values())
    if not total_weight:
        raise MissingClassError("there are no training rows")
    return min(min_leaf_weight / total_weight, 0.49)


def _set_raw_prediction_only(ensemble: Ensemble, column: str) -> Ensemble:
    return (
        ensemble.setRawPredictionCol(column).setProbabilityCol("").setPredictionCol("")
    )
