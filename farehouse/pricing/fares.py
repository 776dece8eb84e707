"""Fare-per-mile distribution statistics and the three quantile-based fare bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from farehouse.files.scratch import materialize
from farehouse.functions.bands import (
    FARE_LABELS,
    format_band_labels,
    fare_label,
    lookup_class_label,
)
from farehouse.functions.clock import month_start
from farehouse.functions.geo import PICKUP_ZONE, straight_miles, zone_columns
from farehouse.functions.numeric import is_number
from farehouse.functions.trips import speed_mph
from farehouse.operators.frames import explode_records, alias_columns
from farehouse.operators.joins import join_lookup_table
from farehouse.operators.quantiles import (
    exact_quantiles,
    quantile,
    value_counts,
    with_ranks,
)

FARE = "fare_per_mile"

# Quantiles that define the band edges. The outer two are for display only and exclude no trips.
FARE_EDGE_QUANTILES = (0.01, 0.33, 0.66, 0.99)
TOTAL_AMOUNT_EDGE_QUANTILES = (0.0, 0.33, 0.67, 1.0)

# Dollars per mile above which a fare is flagged as an outlier.
OUTLIER_THRESHOLDS = (20, 100)

_LEVELS = ("low", "mid", "high")


@dataclass(frozen=True)
class Bands:
    """Four band edges and three display labels. Empty input gives null edges and null labels."""

    edges: Sequence[float | None] = (None, None, None, None)
    texts: Sequence[str] = ()

    @classmethod
    def of(cls, bands_df: DataFrame) -> "Bands":
        """Collect the three rows from ``compute_fare_bands`` or ``compute_total_amount_bands``."""
        bands = sorted(bands_df.collect())
        if not bands:
            return cls()
        edges = [bands[0].lower_edge, *(band.upper_edge for band in bands)]
        return cls(edges, [band.band_text for band in bands])

    @property
    def thresholds(self) -> Sequence[float | None]:
        """The two inner edges that separate the classes."""
        return self.edges[1:3]

    def label(self, fare: Column) -> Column:
        """Return the class label for a fare."""
        return fare_label(fare, *self.thresholds)

    def text(self, label: Column) -> Column:
        """Return the display label for a class."""
        return lookup_class_label(self.texts, label)


def is_model_row() -> Column:
    """Check whether a silver trip has a fare per mile and all model features."""
    # Check the unrounded ratio so the pushed-down filter does not round every fare a second time.
    has_fare = is_number(try_divide("fare_amount", "trip_distance"))
    return isnotnull("vendor_id") & isnotnull("payment_type") & has_fare


def filter_model_rows(silver_df: DataFrame) -> DataFrame:
    """Filter to the trips used for fare statistics and models."""
    return silver_df.filter(is_model_row())


def compute_fare_bands(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the low, mid and high fare-per-mile bands with their display labels."""
    return _build_band_table(df, FARE, FARE_EDGE_QUANTILES, weight)


def compute_fare_counts_and_bands(
    df: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, Bands]:
    """Return materialized fare counts (``copies``) per group and overall bands, using one scan."""
    counts = materialize(value_counts(df, FARE, by))
    return counts, Bands.of(compute_fare_bands(counts, weight="copies"))


def compute_total_amount_bands(silver_df: DataFrame) -> DataFrame:
    """Compute the low, mid and high ``total_amount`` bands with their display labels."""
    return _build_band_table(silver_df, "total_amount", TOTAL_AMOUNT_EDGE_QUANTILES)


def _build_band_table(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    edge_quantiles = {f"edge_{index}": p for index, p in enumerate(probabilities)}
    edges = array(*edge_quantiles)
    label = col("fare_label")
    band_labels = posexplode(format_band_labels([col(edge) for edge in edge_quantiles]))
    return (
        exact_quantiles(df, column, edge_quantiles, weight=weight)
        .filter("edge_0 IS NOT NULL")
        .select(edges.alias("edges"), band_labels.alias("fare_label", "band_text"))
        .select(
            label,
            get("edges", label).alias("lower_edge"),
            get("edges", label + 1).alias("upper_edge"),
            "band_text",
        )
    )


def compute_fare_profile(df: DataFrame) -> DataFrame:
    """Return one row with the count, min, max, quartiles and 99th percentile of fare per mile."""
    quantiles = {
        "min_fare": 0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "p99": 0.99,
        "max_fare": 1,
    }
    return exact_quantiles(df, FARE, quantiles)


def compute_label_distribution(df: DataFrame) -> DataFrame:
    """Return the trip count per fare class, along with the two class thresholds."""
    counts, bands = compute_fare_counts_and_bands(df)
    p33, p66 = (lit(threshold).cast("double") for threshold in bands.thresholds)
    return counts.groupBy(bands.label(col(FARE)).alias("fare_label")).agg(
        F.sum("copies").alias("trip_count"), p33.alias("p33"), p66.alias("p66")
    )


def count_outliers(
    df: DataFrame, thresholds: Sequence[int] = OUTLIER_THRESHOLDS
) -> DataFrame:
    """Return the count and percentage of trips strictly above each fare-per-mile threshold."""
    outlier_counts = array(
        *(count_if(col(FARE) > threshold) for threshold in thresholds)
    )
    per_threshold = explode_records(
        {"cut_off": threshold, "outlier_count": get("above", index)}
        for index, threshold in enumerate(thresholds)
    )
    return (
        df.agg(F.count("*").alias("trips"), outlier_counts.alias("above"))
        .select(per_threshold, "trips")
        .withColumn(
            "outlier_percent", try_divide(col("outlier_count") * 100.0, "trips")
        )
        .drop("trips")
    )


def get_outlier_trips(
    df: DataFrame, threshold: float = OUTLIER_THRESHOLDS[0]
) -> DataFrame:
    """Return trips above the threshold, with speed and straight-line miles to find meter faults."""
    return df.filter(col(FARE) > threshold).select(
        "trip_id",
        "vendor_id",
        "rate_code_id",
        "fare_amount",
        "trip_distance",
        FARE,
        speed_mph().alias("speed_mph"),
        straight_miles().alias("straight_miles"),
    )


def compute_percentile_ranks(df: DataFrame) -> DataFrame:
    """Compute each trip's fare-per-mile percentile rank (``cume_dist``), overall and by trip type.

    Only distinct fares are ranked and then joined back, which avoids sorting the trips.
    """
    by_type = materialize(value_counts(df, FARE, ["trip_type"]))
    overall = value_counts(by_type, FARE, weight="copies")

    def cume_dist(counts: DataFrame, output_col: str, *by: str) -> DataFrame:
        ranks = with_ranks(counts, FARE, by)
        return ranks.selectExpr(
            *by, FARE, f"running_total / group_total AS {output_col}"
        )

    lookup = cume_dist(overall, "overall_share").join(
        cume_dist(by_type, "type_share", "trip_type"), FARE
    )
    return join_lookup_table(
        df.select("trip_id", "trip_type", FARE), lookup, ["trip_type", FARE]
    )


def compute_approx_quantiles(
    df: DataFrame, percents: Sequence[int] = (1, 33, 66, 99)
) -> DataFrame:
    """Estimate fare quantiles per trip type and for "All", with relative rank error 1/10,000."""
    quantiles = percentile_approx(FARE, [percent / 100 for percent in percents], 10_000)
    return (
        df.rollup("trip_type")
        .agg(F.count("*").alias("row_count"), quantiles.alias("fares"))
        .select("trip_type", "row_count", posexplode("fares").alias("index", FARE))
        .select(
            coalesce("trip_type", lit("All")).alias("trip_group"),
            get(lit(list(percents)), "index").alias("percent"),
            "row_count",
            FARE,
        )
    )


def compute_band_mix_by_zone(df: DataFrame) -> DataFrame:
    """Compute trip counts per citywide band and the median fare, by pickup cell and time period."""
    keys = [*PICKUP_ZONE, "time_period"]
    counts, bands = compute_fare_counts_and_bands(
        df.select(*zone_columns(), "time_period", FARE), keys
    )
    band_counts = {
        f"{level}_trips": count
        for level, count in _build_band_count_exprs(bands).items()
    }
    return (
        with_ranks(counts, FARE, keys)
        .groupBy(*keys)
        .agg(
            *alias_columns(band_counts),
            quantile(FARE, 0.5).alias("median_fare_per_mile"),
        )
    )


def compute_monthly_thresholds(df: DataFrame, serving_bands: Bands) -> DataFrame:
    """Compute each month's own thresholds and its class distribution under ``serving_bands``."""
    fares = df.select(month_start(col("pickup_datetime")).alias("month_start"), FARE)
    total = F.sum("copies")
    shares = {
        f"{level}_share": count / total
        for level, count in _build_band_count_exprs(serving_bands).items()
    }
    return (
        with_ranks(value_counts(fares, FARE, ["month_start"]), FARE, ["month_start"])
        .groupBy("month_start")
        .agg(
            total.alias("trip_count"),
            quantile(FARE, FARE_EDGE_QUANTILES[1]).alias("month_p33"),
            quantile(FARE, FARE_EDGE_QUANTILES[2]).alias("month_p66"),
            *alias_columns(shares),
        )
    )


def _build_band_count_exprs(bands: Bands) -> dict[str, Column]:
    """Build aggregate expressions that count trips per band from ``value_counts`` output."""
    label = bands.label(col(FARE))
    return {
        level: F.sum(when(label == class_id, col("copies")).otherwise(0))
        for class_id, level in zip(FARE_LABELS, _LEVELS, strict=True)
    }
