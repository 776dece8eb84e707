"""Small test datasets. All trips, files and payloads are synthetic, including malformed ones."""

import json
import random
from datetime import date, datetime, timedelta
from math import exp, inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from farehouse.schemas import (
    FEATURES,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    REQUEST_SCHEMA,
    TRIP_SCHEMA,
)

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "trips": to_arrow_schema(HISTORY_SCHEMA),
    "trip_feed": to_arrow_schema(FEED_SCHEMA),
    "trip_files": pa.schema(
        {"file_path": "string", "delivered_at": _TIMESTAMP_TYPE, "file_text": "string"}
    ),
    "fare_requests": to_arrow_schema(REQUEST_SCHEMA),
    "price_trials": pa.schema(
        {"trial_id": "int64", "trial_date": "date32", "pickup_hour": "int32"}
        | dict.fromkeys(
            ["pickup_zone_lat", "pickup_zone_lng", "price_factor"], "double"
        )
        | {"quotes": "int32", "bookings": "int32"}
    ),
}

SUNDAY_MORNING = datetime(2024, 1, 7, 8)
HEADER = ",".join(TRIP_SCHEMA.names)


def trip(
    trip_id: int = 1, at: datetime = SUNDAY_MORNING, minutes: float = 10, **changes
) -> dict:
    """Build a valid two-mile trip with a $10 fare, overriding columns with `changes`."""
    return {
        "trip_id": trip_id,
        "vendor_id": "V1",
        "pickup_datetime": at,
        "dropoff_datetime": at + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_latitude": 38.6,
        "pickup_longitude": -41.25,
        "dropoff_latitude": 38.62,
        "dropoff_longitude": -41.24,
        "rate_code_id": 1,
        "payment_type": "Credit",
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.5,
    } | changes


def report(trip_id: int, revision: int = 0, **changes) -> dict:
    """Build a trip feed record."""
    received_at = datetime(2025, 1, 5) + timedelta(minutes=7 * trip_id % 900 + revision)
    return trip(trip_id, **changes) | {"revision": revision, "received_at": received_at}


def make_trial(
    trial_id: int, price_factor: float, quotes: int, bookings: int, **changes
) -> dict:
    """Build a price trial for the default trip's pickup zone and hour."""
    zone_hour = {"pickup_hour": 8, "pickup_zone_lat": 38.6, "pickup_zone_lng": -41.25}
    outcome = {"price_factor": price_factor, "quotes": quotes, "bookings": bookings}
    return (
        {"trial_id": trial_id, "trial_date": date(2025, 3, 1)}
        | zone_hour
        | outcome
        | changes
    )


def make_trials_with_elasticity(
    elasticity: float, quotes: int, first_id: int, **changes
) -> list[dict]:
    """Build trials at five price factors, with noise-free bookings for the given elasticity."""
    return [
        make_trial(
            first_id + i,
            price,
            quotes,
            round(quotes * exp(elasticity * (price - 1)) / 2),
        )
        | changes
        for i, price in enumerate([0.8, 0.9, 1.0, 1.1, 1.2])
    ]


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "trips"
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(rows, SCHEMAS[table_name])
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def csv_line(trip_id: int = 1, **changes) -> str:
    values = trip(trip_id, **changes).values()
    return ",".join("" if value is None else str(value) for value in values)


def make_csv_text(*trip_ids: int) -> str:
    return "".join(f"{line}\n" for line in [HEADER, *map(csv_line, trip_ids)])


def record(**changes) -> dict:
    return dict(zip(FEATURES, [0, 1, 0, 1, 8, 2, 1])) | changes


def payload(*records) -> str:
    return json.dumps({"dataframe_records": records})


def make_request(request_id: int, body: str | None) -> dict:
    """Build a request log record."""
    return {"request_id": request_id, "received_at": SUNDAY_MORNING, "payload": body}


def write_table(path: Path, rows: list[dict], table_name: str = "trips") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS.get(table_name)), path)
    return str(path)


def make_valid_trips(count: int, seed: int = 1, days: int = 540) -> list[dict]:
    """Generate valid trips with distance-based fares, starting in July 2023."""
    rng = random.Random(seed)
    trips = []
    for trip_id in range(count):
        miles = round(rng.lognormvariate(0.8, 1.0) + 0.1, 2)
        fare = round(3 + 2.5 * miles + rng.random(), 1)
        lat = round(rng.gauss(38.6, 0.01), 4)
        lng = round(rng.gauss(-41.25, 0.01), 4)
        trips.append(
            trip(
                trip_id,
                datetime(2023, 7, 1) + timedelta(seconds=rng.randrange(days * 86_400)),
                minutes=round(miles * rng.uniform(3, 6)) + 1,
                vendor_id=rng.choice(["V1", "V2"]),
                payment_type=rng.choice(["Credit", "Cash", "Dispute"]),
                passenger_count=rng.randint(1, 4),
                trip_distance=miles,
                pickup_latitude=lat,
                pickup_longitude=lng,
                dropoff_latitude=round(lat + miles / rng.uniform(85, 100), 4),
                dropoff_longitude=lng,
                fare_amount=fare,
                total_amount=fare + 2.5,
            )
        )
    return trips


def edge_case_trips() -> list[dict]:
    values_by_column = {
        "passenger_count": [-1, 0, 8, 9],
        "trip_distance": [
            -1.0,
            -0.0,
            0.0,
            0.01,
            0.99,
            1.0,
            5.0,
            5.01,
            15.0,
            15.01,
            nan,
            inf,
        ],
        "fare_amount": [-5.0, -0.001, 0.0, 2.01, 40.0, 40.02, 1e13, nan],
        "total_amount": [-0.01, 0.0, 12.505, 1e9, nan],
        "tip_amount": [nan, inf],
        "pickup_latitude": [-90.0, 90.0, 90.01, 38.575, -0.004, nan],
        "pickup_longitude": [-180.0, 180.0, -180.01, -41.285, inf],
        "dropoff_latitude": [-90.01, nan],
        "vendor_id": ["", "v1", "V2 ", "Ｖ1", "🚕"],
        "payment_type": [
            "",
            "CASH",
            " credit",
            "Crédito",
            "no charge ",
            "Cash\n",
            "Diſpute",
        ],
        "rate_code_id": [2, 99],
    }
    changes = [
        {name: value} for name, values in values_by_column.items() for value in values
    ]
    changes += [{name: None} for name in TRIP_SCHEMA.names[1:]]
    changes += [
        {"pickup_latitude": 0.0, "pickup_longitude": 0.0, "trip_distance": 0.1},
        {"dropoff_latitude": -38.6, "dropoff_longitude": 138.75, "trip_distance": 0.1},
        {"trip_distance": 0.0, "passenger_count": None, "minutes": -1},
        {"minutes": 0},
        {"minutes": 30_000},
    ]
    # Three pickups at the same hour of the week: before the quarter, during it, and a week later.
    pickup_times = [
        datetime(2023, 11, 5, 1, 55),
        datetime(2024, 11, 3, 1),
        datetime(2024, 11, 10, 1),
    ]
    trips = [
        trip(1000 + i, pickup_times[i % 3], **change)
        for i, change in enumerate(changes)
    ]
    trips += [trip(2000 + i, ts, vendor_id=None) for i, ts in enumerate(pickup_times)]
    trips += [trip(2100 + hour, datetime(2024, 3, 10, hour, 55)) for hour in range(24)]
    trips += [
        trip(2200, datetime(2024, 1, 7, 8, 0, 0, 900_000), minutes=0.2 / 60),
        trip(2201, datetime(2024, 1, 7, 8, 0, 0, 100_000), minutes=0.8 / 60),
        trip(2202, datetime(1969, 12, 31, 23, 59, 59, 500_000), minutes=0.7 / 60),
        trip(2203, datetime(2036, 2, 7, 23, 59)),
        trip(2204, datetime(2024, 2, 22, 9), vendor_id="V7", total_amount=0.0),
        trip(2205, datetime(2024, 2, 29, 9), vendor_id="V7"),
        trip(2206, datetime(2024, 2, 29, 9, 10), vendor_id="V7"),
    ]
    duplicate_totals = {
        3000: [12.5, 12.5, 12.5],
        3001: [12.5, 20.0, 20.0, -1.0],
        3002: [12.5, nan],
        3003: [nan, nan],
        3004: [12.5, -1.0],
    }
    trips += [
        trip(key, total_amount=total)
        for key, totals in duplicate_totals.items()
        for total in totals
    ]
    return make_valid_trips(300) + trips


def edge_case_feed() -> list[dict]:
    new_year = datetime(2025, 1, 1)
    feed_records = [
        report(5000, at=new_year),
        report(5001, 2, at=new_year, vendor_id=None, total_amount=30.0),
        report(5002, at=new_year, total_amount=nan),
        report(5003, at=new_year, total_amount=1e18),
        report(5004, at=datetime(2025, 3, 9, 2, 15)),
        report(5005, at=new_year, vendor_id="V8"),
        report(5006, passenger_count=0),
        report(5001, 0, at=new_year),
        report(5001, 1, at=datetime(2025, 2, 1)),
        report(5002, 1, at=new_year),
        report(5003, 1, at=new_year),
        report(5005, 1, trip_distance=0.0),
        report(
            5006, 1, at=datetime(2025, 6, 1), total_amount=nan, pickup_latitude=10.0
        ),
        report(2203, 1, at=new_year),
        report(2202, 1, pickup_latitude=None),
        report(3000, 1, pickup_latitude=38.7),
        report(3002, 1),
        report(3003, 1, minutes=0),
    ]
    corrections = [report(trip_id, 1) for trip_id in range(1000, 1040)]
    return (
        feed_records + corrections + feed_records[:6] + [report(5000, at=new_year)] * 40
    )


def edge_case_files() -> dict[str, str | None]:
    malformed_lines = [
        csv_line(passenger_count="two"),
        csv_line(passenger_count="1.0"),
        csv_line(passenger_count=2**31),
        csv_line(trip_distance="2d"),
        csv_line(trip_distance=" 2"),
        csv_line(total_amount="$12.50"),
        csv_line(pickup_datetime="2024-02-30 08:00:00"),
        csv_line(pickup_datetime="2024-01-07"),
        csv_line(pickup_datetime="2024-01-07T08:00:00"),
        csv_line() + ",",
        csv_line()[:30],
        " ",
        HEADER,
    ]
    edge_case_lines = [
        "," * 17,
        csv_line(vendor_id=' "V1" ', payment_type="Crédito"),
        csv_line(fare_amount="NaN", extra="1e-3", tip_amount="-.5"),
        csv_line(at=datetime(2024, 3, 10, 2, 30, 0, 250_000)),
    ]
    return {
        "in/2024-01-01/a.csv": make_csv_text(1, 2, 2),
        "in/2024-01-01/copy of a.csv": make_csv_text(1, 2, 2),
        "in/2024-01-02/crlf.csv": "\ufeff"
        + make_csv_text(3, 4).upper().replace("\n", "\r\n\r\n"),
        "in/2024-01-02/mixed.csv": "\n".join(
            [HEADER, *malformed_lines, "", *edge_case_lines]
        ),
        "in/2024-01-03/large.csv": make_csv_text(*range(1200)),
        "in/Z/é+%41 [1]:*.csv": make_csv_text(5),
        "in/_hidden/.name.csv": make_csv_text(6),
        "../outside.csv": make_csv_text(7),
        "in/plain.csv.gz": make_csv_text(7),
        "in/Z": make_csv_text(7),
        f"/in//{'é' * 120}_/": make_csv_text(7),
        "in/header_only.csv": HEADER,
        "in/no_header.csv": "\n".join([csv_line(8), csv_line(8)]),
        "in/blank_first.csv": "\n" + make_csv_text(9),
        "in/short_header.csv": "trip_id,vendor_id\n" + csv_line(10),
        "in/semicolons.csv": make_csv_text(11).replace(",", ";"),
        "in/error.csv": "<html>Export failed</html>",
        "in/deep/er/still/empty.csv": "",
        "null.csv": None,
    }


def edge_case_payloads() -> list[str | None]:
    valid_payload = payload(record())
    edge_values = [
        "7",
        "-1",
        "007",
        " 7",
        "+7",
        "7\n",
        "",
        2.0,
        1e2,
        True,
        None,
        [1],
        {"a": 1},
        "x",
    ]
    boundary_values = [2**31 - 1, 2**31, -(2**31), 10**30, -1, 24]
    return [
        *(
            payload(*(record(trip_type=t, time_period=p) for t in range(4)))
            for p in range(4)
        ),
        *(
            payload(record(pickup_hour=value), record())
            for value in edge_values + boundary_values
        ),
        payload(record(payment_type=4, vendor_id=1), record(), record()),
        payload(record(note='a "quoted" \\ café {1} 🚕')),
        payload({name.upper(): 1 for name in FEATURES}),
        payload(
            None, 5, [0, 1, 0, 1, 8, 2, 1], [record()], json.dumps(record()), record()
        ),
        payload(),
        json.dumps(
            {"x": {"y": []}, "dataframe_records": [dict(reversed(record().items()))]}
        ),
        f"\n {valid_payload}\t",
        *(
            valid_payload + suffix
            for suffix in (" x", "]", "}", f",{valid_payload}", valid_payload)
        ),
        valid_payload[:-1],
        valid_payload[:40],
        f"[{valid_payload}]",
        valid_payload.replace('"', "'"),
        valid_payload.replace("dataframe_records", "DataFrame_Records"),
        *(
            json.dumps({"dataframe_records": value})
            for value in (None, record(), "[]", "", 3)
        ),
        "null",
        "hour=8",
        "",
        None,
    ]


def edge_case_trials() -> list[dict]:
    valid = [
        *make_trials_with_elasticity(-0.5, 400, 0),
        *make_trials_with_elasticity(-2.0, 90, 10, pickup_hour=9),
    ]
    return [
        *valid,
        *valid[:3],
        *(
            make_trial(20 + i, 1.1, 10, 5) | {name: None}
            for i, name in enumerate(list(valid[0])[1:])
        ),
        *(
            make_trial(30 + i, price, 10, 5)
            for i, price in enumerate([0.0, 0.5, 2.0, 110.0, nan])
        ),
        *(
            make_trial(40 + i, 1.1, *counts)
            for i, counts in enumerate([(0, 0), (5, -1), (5, 6)])
        ),
        *make_trials_with_elasticity(-1.0, 50, 50, pickup_hour=24),
        *make_trials_with_elasticity(
            -1.0, 50, 60, pickup_zone_lat=0.0, pickup_zone_lng=0.0
        ),
        make_trial(70, 1.2, 10, 5, pickup_hour=7),
        *(
            make_trial(71, 1.0, 10, 0, pickup_hour=2),
            make_trial(72, 0.9, 10, 3, pickup_hour=2),
        ),
        *(
            make_trial(73, 1.0, 10, 4, pickup_hour=12),
            make_trial(74, 1.2, 10, 0, pickup_hour=12),
        ),
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    files = [
        {
            "file_path": path,
            "delivered_at": SUNDAY_MORNING - timedelta(age_days),
            "file_text": text,
        }
        for age_days, (path, text) in enumerate(edge_case_files().items())
    ]
    requests = [
        make_request(request_id, body)
        for request_id, body in enumerate(edge_case_payloads())
    ]
    return {
        "trips": edge_case_trips(),
        "trip_feed": edge_case_feed(),
        "trip_files": files,
        "fare_requests": requests + requests[::3] + requests[:1] * 30,
        "price_trials": edge_case_trials(),
    }


def saved_models() -> list[dict]:
    """Return three model versions. Challenger scores all classes equally; Archived has no vendor IDs."""
    production = {
        "model_version": 2,
        "model_alias": "Production",
        "time_periods": ["Evening_Rush", "Morning_Rush", "Night", "Off_Peak"],
        "trip_types": ["Local", "Long", "Medium", "Very_Long"],
        "vendor_ids": ["V1", "V2"],
        "payment_types": ["CASH", "Cash", "Credit"],
        "intercepts": [0.0, -0.75, 1.25],
        "weights": [
            [0.25, 0.5, 0.0, 0.0, -0.03125, 0.0, 0.0],
            [-0.125, 1.0, 0.25, 0.0, 0.0, 0.0, 0.0],
            [0.0, -1.25, 0.0, 0.0625, 0.0, -0.03125, 0.0],
        ],
        "p_min": -0.5,
        "p33": 3.5,
        "p66": 5.0,
        "p_max": 1234.5,
    }
    tied_score_params = {
        "intercepts": [0.0] * 3,
        "weights": [[1.0] * 7] * 3,
        "p33": 4.0,
    }
    return [
        production | {"model_version": 1, "model_alias": "Archived", "vendor_ids": []},
        production,
        production
        | {"model_version": 3, "model_alias": "Challenger"}
        | tied_score_params,
    ]


def documented_category_codes() -> list[dict]:
    categories_by_feature = {
        "time_period": ["Morning_Rush", "Evening_Rush", "Night", "Off_Peak"],
        "trip_type": ["Local", "Medium", "Long", "Very_Long"],
        "vendor_id": ["V1", "V2"],
        "payment_type": ["Credit", "Cash", "No Charge", "Dispute", "Other"],
    }
    return [
        {"feature": feature, "code": code, "category": category}
        for feature, categories in categories_by_feature.items()
        for code, category in enumerate(categories)
    ]


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Trip, feed, file, request and trial tables default to empty."""
    reference_tables = {
        "pricing_models": saved_models(),
        "request_codes": documented_category_codes(),
    }
    for name, rows in (dict.fromkeys(SCHEMAS, []) | reference_tables | tables).items():
        write_table(data_dir / f"{name}.parquet", rows, name)
    return str(data_dir)
