"""Model monitoring: evaluation metrics, calibration, feature drift and encoding checks."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

from farehouse.files.scratch import materialize
from farehouse.functions.bands import FARE_LABELS
from farehouse.functions.clock import month_start
from farehouse.operators.frames import (
    explode_records,
    create_local_dataframe,
    sum_columns,
    union_all,
)
from farehouse.operators.joins import broadcast_if_small, with_group_totals
from farehouse.pricing.codes import assign_category_codes
from farehouse.pricing.fares import FARE
from farehouse.pricing.metrics import compute_classification_metrics
from farehouse.pricing.model import PricingModel
from farehouse.pricing.scoring import is_valid_record, score_trips
from farehouse.reports.quality import count_categories
from farehouse.schemas import CATEGORICAL_FEATURES, FEATURES


def evaluate_models(silver: DataFrame, models: Sequence[PricingModel]) -> DataFrame:
    """Compute each model's accuracy and F1 on all trips, using its own encoder and thresholds.

    Trips are aggregated by features and true labels in one scan; the models score the aggregate.
    """
    labels = [
        model.bands.label(col(FARE)).alias(f"label_{i}")
        for i, model in enumerate(models)
    ]
    cases = materialize(silver.groupBy(*FEATURES, *labels).count())
    predictions = [
        model.classifier.transform(model.codes.encode(cases)).select(
            lit(model.version), lit(model.alias), f"label_{i}", "prediction", "count"
        )
        for i, model in enumerate(models)
    ]
    # Zero-weight placeholder rows keep every model in the report when there are no trips.
    placeholders = create_local_dataframe(
        silver.sparkSession,
        [(model.version, model.alias, None, None, 0) for model in models],
        "model_version long, model_alias string, fare_label int, prediction int, count long",
    )
    keys = ["model_version", "model_alias"]
    return compute_classification_metrics(
        union_all([placeholders, *predictions]), "count", keys
    ).selectExpr(
        *keys,
        "scored_rows",
        "trip_count - scored_rows AS skipped_rows",
        "accuracy",
        "f1",
    )


def compute_accuracy_by_month(silver: DataFrame, model: PricingModel) -> DataFrame:
    """Compute coverage, accuracy, F1 and majority-class baseline accuracy per pickup month."""
    month = month_start(col("pickup_datetime")).alias("month_start")
    grouped = score_trips(silver, model, month).groupBy(
        "month_start", "fare_label", "prediction"
    )
    return compute_classification_metrics(grouped.count(), "count", ["month_start"])


def compute_confusion_matrix(silver: DataFrame, model: PricingModel) -> DataFrame:
    """Compute the full 3x3 confusion matrix per trip type, with row and column shares."""
    # Explode each group into all nine cells, with its count in the matching one and zero elsewhere.
    cells = explode_records(
        {"actual": a, "predicted": p} for a, p in product(FARE_LABELS, repeat=2)
    )
    cell_count = expr("int(fare_label = actual) * int(prediction = predicted) * count")
    matrix = (
        score_trips(silver, model, "trip_type")
        .groupBy("trip_type", "fare_label", "prediction")
        .count()
        .select("*", cells)
        .groupBy("trip_type", "actual", "predicted")
        .agg(F.sum(cell_count).alias("trip_count"))
        .filter("trip_count IS NOT NULL")
        .withColumnsRenamed({"actual": "fare_label", "predicted": "prediction"})
    )
    share_columns = {
        "share_of_label": "fare_label",
        "share_of_prediction": "prediction",
    }
    for share_col, partition_col in share_columns.items():
        total = F.sum("trip_count").over(Window.partitionBy("trip_type", partition_col))
        matrix = matrix.withColumn(share_col, try_divide("trip_count", total))
    return matrix


def calibration(
    silver: DataFrame, model: PricingModel, num_bins: int = 10
) -> DataFrame:
    """Compute a linear model's mean confidence and accuracy per predicted class and confidence bin.

    The model is overconfident where ``accuracy`` is below ``mean_confidence``.
    """
    label = model.bands.label(col(FARE)).alias("fare_label")
    cases = materialize(silver.groupBy(*FEATURES, label).count())
    confidence = col("confidence")
    weight = col("count")
    bin_index = least(floor(confidence * num_bins), lit(num_bins - 1))
    return (
        model.classifier.transform(model.codes.encode(cases).dropna())
        .withColumn(
            "confidence", model.classifier.confidence([col(name) for name in FEATURES])
        )
        .groupBy("prediction", (bin_index / num_bins).alias("confidence_from"))
        .agg(
            F.sum(weight).alias("trip_count"),
            (F.sum(weight * confidence) / F.sum(weight)).alias("mean_confidence"),
            expr("sum(count * int(fare_label = prediction)) / sum(count) AS accuracy"),
        )
    )


def unknown_categories(silver: DataFrame, model: PricingModel) -> DataFrame:
    """Count trips per category the model cannot encode, null included, with first and last seen."""
    combinations = silver.groupBy(*CATEGORICAL_FEATURES).agg(
        count("*").alias("trip_count"),
        F.min("pickup_datetime").alias("first_seen"),
        F.max("pickup_datetime").alias("last_seen"),
    )
    encoded = model.codes.encode(
        combinations.withColumn("written", struct(*CATEGORICAL_FEATURES))
    )
    categories = explode_records(
        {"feature": name, "category": col("written")[name], "code": col(name)}
        for name in CATEGORICAL_FEATURES
    )
    return (
        encoded.select("*", categories)
        .filter("code IS NULL")
        .groupBy("feature", "category")
        .agg(
            *sum_columns(["trip_count"]),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compare_versions(
    records: DataFrame,
    production_model: PricingModel,
    other_models: Sequence[PricingModel],
) -> DataFrame:
    """Count records and requests by production prediction and each other model's prediction."""
    scored = production_model.classifier.transform(records.dropna())
    scored = scored.withColumnRenamed("prediction", "production_class")
    map_args = []
    for i, model in enumerate(other_models):
        scored = model.classifier.transform(scored).withColumnRenamed(
            "prediction", f"_{i}"
        )
        map_args += [lit(model.version), col(f"_{i}")]
    class_by_version = create_map(*map_args).cast("map<long, int>")

    keys = ["model_version", "production_class", "version_class"]
    total_records = F.sum("record_count").over(Window.partitionBy("model_version"))
    return (
        scored.select(
            "*", explode(class_by_version).alias("model_version", "version_class")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("record_count"),
            count_distinct("request_id").alias("requests"),
        )
        .select(
            *keys,
            "record_count",
            (col("record_count") / total_records).alias("record_share"),
            col("requests").alias("request_count"),
        )
    )


def compute_feature_drift(
    training_df: DataFrame, records: DataFrame, request_codes: DataFrame
) -> DataFrame:
    """Compare each feature's distribution in the training data and in valid request records.

    ``feature_distance`` is the total variation distance: 0 if identical, 1 if disjoint.
    """
    decoded = _decode_categories(records.filter(is_valid_record()), request_codes)
    trip_counts = count_categories(training_df, FEATURES).withColumnRenamed(
        "trip_count", "trips"
    )
    request_counts = count_categories(decoded, FEATURES).withColumnRenamed(
        "trip_count", "requests"
    )
    counts = materialize(
        trip_counts.unionByName(request_counts, allowMissingColumns=True)
        .groupBy("feature", "category")
        .agg(*sum_columns(["trips", "requests"]))
    )
    with_totals = with_group_totals(
        counts, ["feature"], all_trips="trips", all_requests="requests"
    )
    shares = with_totals.selectExpr(
        "feature",
        "category AS feature_value",
        "zeroifnull(trips / all_trips) AS trip_share",
        "zeroifnull(requests / all_requests) AS request_share",
    )
    half_abs_diff = F.abs(col("trip_share") - col("request_share")) / 2
    return with_group_totals(shares, ["feature"], feature_distance=half_abs_diff)


def build_codebook(training_df: DataFrame, request_codes: DataFrame) -> DataFrame:
    """Return each category's code fitted on the training data and its documented request code."""
    documented_codes = request_codes.groupBy("feature", "category").agg(
        F.min("code").alias("documented_code")
    )
    return (
        assign_category_codes(count_categories(training_df, CATEGORICAL_FEATURES))
        .join(documented_codes, ["feature", "category"], "left")
        .select("feature", "category", "code", "trip_count", "documented_code")
    )


def measure_encoding_mismatch(
    records: DataFrame, request_codes: DataFrame, model: PricingModel
) -> DataFrame:
    """Count valid records by predicted class before and after re-encoding with the model's codes.

    Callers send the documented codes, but the model indexes the categories in its own order.
    """
    cases = records.filter(is_valid_record()).groupBy(*FEATURES).count()
    scored_as_sent = (
        model.classifier.transform(cases)
        .withColumnRenamed("prediction", "sent_class")
        .withColumn("sent_type", col("trip_type"))
    )
    reencoded = model.codes.encode(_decode_categories(scored_as_sent, request_codes))
    # The unpartitioned window has at most 48 rows: 4 trip types x 3 classes x (3 classes + null).
    total_records = F.sum("record_count").over(Window.partitionBy())
    return (
        model.classifier.transform(reencoded)
        .groupBy("sent_type", "sent_class", "prediction")
        .agg(F.sum("count").alias("record_count"))
        .withColumnsRenamed(
            {"sent_type": "trip_type", "prediction": "translated_class"}
        )
        .withColumn("record_share", col("record_count") / total_records)
    )


def _decode_categories(records: DataFrame, request_codes: DataFrame) -> DataFrame:
    """Decode documented request codes into categories. Unknown codes become null."""
    columns = records.columns
    documented_codes = broadcast_if_small(request_codes)
    for name in CATEGORICAL_FEATURES:
        codes = documented_codes.filter(col("feature") == name).selectExpr(
            f"code AS {name}", "category"
        )
        joined = records.join(codes, name, "left")
        records = joined.withColumn(name, col("category")).select(*columns)
    return records
