"""Test PII detection against reference regexes. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from farehouse.llm.pii import BASE_PII_TYPES, PiiModel, estimate_reliabilities
from tests.llm.texts import make_df, prose, with_duplicate_and_null_ids


def passes_luhn(digits: list[int]) -> bool:
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled) % 10 == 0


def find_reference_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    spans = [
        (match.start(), match.end(), pii_type)
        for pii_type, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[pii_type](
            match[0], [int(digit) for digit in re.findall("[0-9]", match[0])]
        )
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def untrained() -> PiiModel:
    return PiiModel.from_counts([])


def test_base_spans_match_reference_regexes(spark):
    fragments = [*"@.. -+(é😀_a19", "a@b.c", "255.", "256.", "001."]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010"]
    texts = [
        *(
            "".join(random.Random(seed).choices(fragments, k=120))
            for seed in range(150)
        ),
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 +37828224631000 5 1.2.3.4@x.y",
        "😀 10.0.0.1 " * 3000,
        "1 " * 40_000,
        "",
        None,
    ]
    docs = make_df(spark, with_duplicate_and_null_ids(texts))
    actual = PiiModel.fit(docs).find(docs).collect()
    assert len(actual) == len(texts) + 3
    for row in actual:
        base_spans = [
            (s.start, s.end, s.kind) for s in row.spans if s.kind in BASE_PII_TYPES
        ]
        assert base_spans == find_reference_spans(row.text or "")


def test_long_inputs_do_not_hang_or_overflow_stack(spark, untrained):
    texts = [
        "a" * 300_000 + " @ (1",
        "7" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "Aa " * 3000,
    ]
    actual = (
        untrained.find(make_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [[span.kind for span in row.spans] for row in actual] == [
        [],
        [],
        ["email"],
        [],
    ]


def test_redacts_additional_pii_types_by_labeler_vote(spark, untrained):
    key = "9f2c41d07be85a36c1e04d97f3a8b52e60d7c19a"
    cases = {
        f'token = "{key}" é': 'token = "<SECRET>" é',
        f"commit {key}": f"commit {key}",
        "Dear Mary Smith, hello": "Dear <PERSON>, hello",
        "as told by Dr. Anna Quillfeather": "as told by Dr. <PERSON>",
        "under the General Public License": "under the General Public License",
        "call (555) 010-4477 now": "call <LOCAL_PHONE> now",
        "SSN: 219-09-9999": "SSN: <NATIONAL_ID>",
        "order 219099999": "order 219099999",
        "to GB82 WEST 1234 5698 7654 32 please": "to <IBAN> please",
        "jo [at] example [dot] org": "<SPELLED_EMAIL>",
        "at 12 Elm Tree Road.": "at <ADDRESS>.",
        "﻿😀 a@b.c﻿,": "﻿😀 <EMAIL>﻿,",
        "+1 4111 1111 1111 9 and 1.2.3.4@x.y": "<PHONE> and <EMAIL>",
        prose(1, 200): prose(1, 200),
        "": "",
        None: None,
    }
    docs = make_df(spark, enumerate(cases))
    redacted_df = untrained.redact(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_estimates_labeler_reliability_from_agreement():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((20_000, 4)) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_detection_plan_has_no_python_udf_or_shuffle(spark, untrained, capsys):
    untrained.find(spark.range(1).selectExpr("string(id) AS text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_fit_on_empty_input_keeps_priors(spark, untrained):
    empty_df = make_df(spark, [])
    assert PiiModel.fit(empty_df) == untrained
    assert untrained.find(empty_df).collect() == []
