"""Test request parsing against Python's JSON parser. The corrupted payloads are synthetic."""

import json
import random
import re

from pyspark.sql.functions import col

from farehouse.schemas import FEATURES
from farehouse.sources.requests import parse_records, explode_request_records
from tests.compare import assert_same_rows
from tests.samples import edge_case_payloads, make_df, make_request


def expected_records(payload: str | None) -> list[tuple] | None:
    try:
        records = json.loads(payload, parse_constant=int)["dataframe_records"]
    except (ValueError, TypeError, KeyError):
        return None
    if not isinstance(records, list):
        return None
    objects = [record if isinstance(record, dict) else {} for record in records]
    return [
        tuple(parse_integer(record.get(name)) for name in FEATURES)
        for record in objects
    ]


def parse_integer(value) -> int | None:
    if re.fullmatch(r"-?[0-9]+", str(value)) and -(2**31) <= int(value) < 2**31:
        return int(value)
    return None


def corrupted_payloads(count: int) -> list[str]:
    """Fuzz the edge case payloads by randomly deleting, inserting or replacing a character."""
    rng = random.Random(5)
    payloads = [payload for payload in edge_case_payloads() if payload]
    corrupted = []
    for payload in rng.choices(payloads, k=count):
        offset = rng.randrange(len(payload))
        inserted = rng.choice(["", *'{}[],:"\\ -.0e'])
        corrupted.append(
            payload[:offset] + inserted + payload[offset + rng.randrange(2) :]
        )
    return corrupted


def test_corrupted_payload_parsing_matches_strict_json_parser(spark):
    payloads = edge_case_payloads() + corrupted_payloads(5000)
    requests_df = make_df(
        spark, [make_request(*pair) for pair in enumerate(payloads)], "fare_requests"
    )

    for payload, records in requests_df.select(
        "payload", parse_records(col("payload"))
    ).collect():
        assert records == expected_records(payload), payload
    assert_same_rows(
        explode_request_records(requests_df),
        [
            (request_id, position, *record)
            for request_id, payload in enumerate(payloads)
            for position, record in enumerate(expected_records(payload) or [])
        ],
    )
