"""Champion/challenger evaluation and promotion of newly trained models."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from farehouse.operators.frames import create_local_dataframe
from farehouse.pricing.model import CHALLENGER, PRODUCTION
from farehouse.pricing.monitoring import evaluate_models
from farehouse.pricing.store import ModelStore
from farehouse.pricing.training import TrainingRun


def promote_if_better(store: ModelStore, run: TrainingRun) -> DataFrame:
    """Promote the run's saved model if it outperforms Production, and return metrics for both.

    Both are evaluated on the run's test set using the run's bands, which reflect current fares.
    ``hit_rate`` counts unscored trips as incorrect. On a tie, the Production model is retained.
    If the store has no Production model, the challenger is always promoted.
    """
    candidates = [replace(run.model, alias=CHALLENGER)]
    if PRODUCTION in store.aliases():
        candidates.append(replace(store.load(PRODUCTION), bands=run.model.bands))
    num_correct = F.round(zeroifnull("accuracy") * col("scored_rows"))
    report = evaluate_models(run.trips.filter("split = 'test'"), candidates).withColumn(
        "hit_rate",
        zeroifnull(try_divide(num_correct, col("scored_rows") + col("skipped_rows"))),
    )

    rows = report.collect()
    best = max(rows, key=lambda row: (row.hit_rate, row.model_alias == PRODUCTION))
    should_promote = best.model_alias == CHALLENGER
    store.set_alias(run.model.version, PRODUCTION if should_promote else CHALLENGER)
    is_served = col("model_version") == best.model_version
    return create_local_dataframe(store.spark, rows, report.schema).withColumn(
        "is_served", is_served
    )
