"""Schemas and column lists shared by the warehouse layers and the fare-band model."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A trip record as exported by the meters. Delivered CSV files have these columns, in this order.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("rate_code_id", IntegerType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

# Schemas of the inputs that can be streamed: trip history, the revision feed and requests.
HISTORY_SCHEMA = StructType(
    [*TRIP_SCHEMA, StructField("store_and_fwd_flag", StringType())]
)
FEED_SCHEMA = StructType(
    [
        *TRIP_SCHEMA,
        StructField("revision", IntegerType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")

LINEAGE_COLUMNS = ("_ingested_at", "_source")

# Columns of the published fact table, in order.
FACT_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
    "rate_code_id",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "pickup_year",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "time_period",
    "trip_type",
    "fare_per_mile",
    "fare_per_minute",
)
FACT_PARTITIONS = ("pickup_year", "pickup_month")

# Fare-band classifier features, ordered to match the weights. The first four are category codes.
CATEGORICAL_FEATURES = ("time_period", "trip_type", "vendor_id", "payment_type")
NUMERIC_FEATURES = ("pickup_hour", "pickup_dayofweek", "passenger_count")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
