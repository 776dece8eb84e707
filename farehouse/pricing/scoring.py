"""Model scoring for trips and logged requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from farehouse.files.scratch import materialize
from farehouse.functions.rules import all_of, matching_condition_names
from farehouse.operators.frames import repartition_small_scan
from farehouse.pricing.classifiers import LinearClassifier
from farehouse.pricing.fares import FARE
from farehouse.pricing.model import PricingModel
from farehouse.sources.requests import parse_records, explode_request_records

# Documented range of each request field, with inclusive bounds.
REQUEST_DOMAINS = {
    "time_period": (0, 3),
    "trip_type": (0, 3),
    "vendor_id": (0, 1),
    "payment_type": (0, 4),
    "pickup_hour": (0, 23),
    "pickup_dayofweek": (1, 7),
    "passenger_count": (1, 8),
}


def score_trips(
    silver: DataFrame, model: PricingModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Return each trip's ``passthrough_cols``, true label under the model's bands, and prediction.

    The prediction is null for trips with a category unknown to the model.
    """
    encoded = model.codes.encode(
        silver.select(struct(*passthrough_cols).alias("kept"), FARE, *model.signature)
    )
    return model.classifier.transform(encoded).select(
        "kept.*",
        lit(model.version).cast("long").alias("model_version"),
        model.bands.label(col(FARE)).alias("fare_label"),
        "prediction",
        model.bands.text(col("prediction")).alias("band_text"),
    )


def is_valid_record() -> Column:
    """Return a predicate that is true when every request field is non-null and in range."""
    return all_of(
        col(name).between(*bounds) for name, bounds in REQUEST_DOMAINS.items()
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Flag each record as valid or invalid and list its missing and out-of-range fields."""
    out_of_range = {
        name: ~col(name).between(*bounds) for name, bounds in REQUEST_DOMAINS.items()
    }
    return records.select(
        "request_id",
        "position",
        is_valid_record().eqNullSafe(True).alias("is_valid"),
        matching_condition_names(
            {name: isnull(name) for name in REQUEST_DOMAINS}
        ).alias("missing_fields"),
        matching_condition_names(out_of_range).alias("out_of_range_fields"),
    )


def score_records(requests: DataFrame, model: PricingModel) -> DataFrame:
    """Return the prediction and band text for each record that has all model signature fields."""
    records = explode_request_records(requests, list(model.signature)).dropna()
    return model.classifier.transform(records).select(
        "request_id",
        "position",
        "prediction",
        model.bands.text(col("prediction")).alias("band_text"),
    )


def classify_requests(requests: DataFrame, model: PricingModel) -> DataFrame:
    """Replace ``payload`` with ``classes``, one per record. Linear models need no shuffle.

    ``classes`` is null for a malformed payload and contains a null for each incomplete record.
    """
    if not isinstance(model.classifier, LinearClassifier):
        return _classify_exploded_records(requests, model)
    classes = transform(
        parse_records(col("payload"), list(model.signature)),
        lambda record: model.classifier.predict(
            [record[name] for name in model.signature]
        ),
    )
    return requests.withColumn("classes", classes).drop("payload")


def format_responses(classified: DataFrame, model: PricingModel) -> DataFrame:
    """Replace ``classes`` with a ``status`` and, when it is "ok", one band text per record."""
    status = (
        when(isnull("classes"), "bad_payload")
        .when(exists("classes", lambda label: label.isNull()), "bad_record")
        .otherwise("ok")
    )
    band_texts = when(status == "ok", transform("classes", model.bands.text))
    return classified.withColumns({"status": status, "predictions": band_texts}).drop(
        "classes"
    )


def answer_requests(requests: DataFrame, model: PricingModel) -> DataFrame:
    """Return one response per ``request_id``. Deduplicates after scoring, while rows are small."""
    payloads = repartition_small_scan(requests.select("request_id", "payload"))
    return format_responses(classify_requests(payloads, model).distinct(), model)


def _classify_exploded_records(payloads: DataFrame, model: PricingModel) -> DataFrame:
    """Explode each payload, score its records, and collect the ordered results into ``classes``."""
    records = parse_records(col("payload"), list(model.signature)).alias("records")
    key_cols = payloads.drop("payload").columns
    requests = materialize(payloads.select(*key_cols, records).distinct())
    exploded = requests.select(
        *key_cols, posexplode("records").alias("position", "record")
    )
    ordered_classes = sort_array(collect_list(struct("position", "prediction")))[
        "prediction"
    ]
    classified = (
        model.classifier.transform(exploded.select(*key_cols, "position", "record.*"))
        .groupBy(*key_cols)
        .agg(ordered_classes.alias("classes"))
    )
    empty_classes = when(isnotnull("records"), array().cast("array<int>"))
    without_records = requests.filter("records IS NULL OR size(records) = 0")
    return classified.union(without_records.select(*key_cols, empty_classes))
