"""Fare-band model bundled with the artifacts needed for inference."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col

from farehouse.functions.bands import format_band_labels
from farehouse.pricing.classifiers import Classifier, LinearClassifier
from farehouse.pricing.codes import CategoryEncoder, InlineCategoryEncoder
from farehouse.pricing.fares import Bands
from farehouse.schemas import CATEGORICAL_FEATURES, FEATURES

PRODUCTION = "Production"
CHALLENGER = "Challenger"

# Limit the model count because each loaded model is inlined into the scoring query plan.
_MAX_MODELS = 1_000


@dataclass(frozen=True)
class PricingModel:
    """A trained classifier with its category encoder, fare bands and training metadata."""

    classifier: Classifier
    codes: CategoryEncoder
    bands: Bands
    signature: Mapping[str, str] = field(
        default_factory=lambda: dict.fromkeys(FEATURES, "int")
    )
    examples: Sequence[Mapping[str, int]] = ()
    parameters: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    version: int | None = None
    alias: str | None = None


def load_models_from_table(df: DataFrame) -> list[PricingModel]:
    """Load linear models from a table such as ``pricing_models``, with one small row per model."""
    edges = [col(name) for name in ("p_min", "p33", "p66", "p_max")]
    with_bands = df.withColumns(
        {"edges": array(*edges), "texts": format_band_labels(edges)}
    )
    rows = with_bands.take(_MAX_MODELS + 1)
    if len(rows) > _MAX_MODELS:
        raise ValueError(f"filter the table down to at most {_MAX_MODELS} models")
    return sorted(map(_model_from_row, rows), key=lambda model: model.version)


def load_model_by_alias(df: DataFrame, alias: str = PRODUCTION) -> PricingModel:
    """Load the model with the given alias, which must match exactly one row."""
    models = load_models_from_table(df.filter(col("model_alias") == alias))
    if len(models) != 1:
        raise LookupError(
            f"expected one model with the alias {alias}, found {len(models)}"
        )
    return models[0]


def _model_from_row(row: Row) -> PricingModel:
    return PricingModel(
        LinearClassifier(row.intercepts, row.weights),
        InlineCategoryEncoder({name: row[f"{name}s"] for name in CATEGORICAL_FEATURES}),
        Bands(row.edges, row.texts),
        version=row.model_version,
        alias=row.model_alias,
    )
