"""Weakly supervised PII detection and redaction using only DataFrame expressions.

Strict matches of the base formats (e-mail, IP address, card, international phone) are always
accepted. Ambiguous candidates, such as secrets, names and addresses, have no labelled data, so
regex, gazetteer and context labelers vote on each. Expectation-maximisation estimates how reliable
each labeler is from their agreement across the corpus (Dawid and Skene, 1979; Ratner et al., "Data
programming", 2016), and the resulting soft labels train a logistic span classifier.

Fitting takes one scan, which counts candidates per vote and feature pattern into a table of bounded
size. The classifier is applied as a column expression, so detection and redaction need no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    exp,
    flatten,
    format_string,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from farehouse.llm.logistic import fit_logistic, logit, sigmoid
from farehouse.llm.pii_rules import (
    BASE_FORMATS,
    CANDIDATE_FORMATS,
    LABELERS,
    SPAN_FEATURES,
    PiiFormat,
    evaluate_hints,
)
from farehouse.llm.spans import let, matches, replaced

BASE_PII_TYPES = [fmt.kind for fmt in BASE_FORMATS]
PII_TYPES = BASE_PII_TYPES + [fmt.kind for fmt in CANDIDATE_FORMATS]

# Priors for the positive rate and labeler reliability, and the reliability prior's pseudo-count.
_PRIOR_SHARE = 0.3
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and the span classifier trained with them."""

    reliabilities: dict[str, float]
    intercepts: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit on the candidate spans in ``text``. With few candidates, the priors dominate."""

        def extract_features(fmt: PiiFormat, spans: Column) -> Column:
            kind = lit(CANDIDATE_FORMATS.index(fmt)).alias("kind")
            return transform(
                spans, lambda s: struct(kind, _signs(fmt, s).alias("signs"))
            )

        candidates = docs.select(
            inline_outer(_flat_map_matches(CANDIDATE_FORMATS, extract_features))
        )
        pattern_counts = candidates.groupBy("kind", "signs").count().collect()
        return cls.from_counts(
            sorted(row for row in pattern_counts if row.kind is not None)
        )

    @classmethod
    def from_counts(
        cls, pattern_counts: Sequence[tuple[int, list[bool], int]]
    ) -> "PiiModel":
        """Fit on candidate counts grouped by format and by labeler and feature indicators."""
        n_kinds = len(CANDIDATE_FORMATS)
        n_indicators = len(LABELERS) + len(SPAN_FEATURES)
        # Add no-vote and single-vote samples per kind so that unseen patterns follow the labelers.
        synthetic_patterns = np.eye(len(LABELERS) + 1, n_indicators, -1)
        samples = [
            *pattern_counts,
            *(
                (kind, pattern, 0)
                for kind in range(n_kinds)
                for pattern in synthetic_patterns
            ),
        ]
        kinds, indicators, counts = map(np.array, zip(*samples))
        votes = indicators[:, : len(LABELERS)] * [labeler.vote for labeler in LABELERS]
        reliabilities = estimate_reliabilities(votes, counts)
        features = np.hstack([np.eye(n_kinds)[kinds], indicators])
        soft_labels = _posterior_probability(votes, reliabilities)
        coefficients = fit_logistic(
            features, soft_labels, counts + 1, np.zeros(n_kinds + n_indicators), 0.01
        )
        return cls(
            {
                labeler.name: accuracy
                for labeler, accuracy in zip(LABELERS, reliabilities.tolist())
            },
            {
                fmt.kind: weight
                for fmt, weight in zip(CANDIDATE_FORMATS, coefficients.tolist())
            },
            coefficients[n_kinds:].tolist(),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``spans`` column containing all PII detected in ``text``.

        A span has ``start`` and ``end`` in code points, ``kind`` and ``confidence``, which is 1 for
        the base formats. Spans may overlap and are sorted by start, then in ``PII_TYPES`` order.
        Null and empty texts have no spans. Rows are processed independently, so duplicates are
        preserved and empty input returns no rows.
        """
        return docs.withColumn("spans", self._spans())

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its type, such as ``<EMAIL>``.

        Overlapping spans share one placeholder. Null texts and texts without spans are unchanged.
        """

        def redact_spans(spans: Column) -> Column:
            return replaced(
                col("text"), spans, lambda span: format_string("<%S>", span.kind)
            )

        return docs.withColumn("text", let(self._spans(), redact_spans))

    def _spans(self) -> Column:
        def score_and_filter(fmt: PiiFormat, candidates: Column) -> Column:
            scored_spans = transform(
                candidates,
                lambda span: struct(
                    span.start.alias("start"),
                    lit(PII_TYPES.index(fmt.kind)).alias("order"),
                    span.end.alias("end"),
                    lit(fmt.kind).alias("kind"),
                    self._confidence(fmt, span).alias("confidence"),
                ),
            )
            return F.filter(scored_spans, lambda span: span.confidence > 0.5)

        sorted_spans = sort_array(
            _flat_map_matches(BASE_FORMATS + CANDIDATE_FORMATS, score_and_filter)
        )
        return transform(sorted_spans, lambda span: span.dropFields("order"))

    def _confidence(self, fmt: PiiFormat, span: Column) -> Column:
        if fmt in BASE_FORMATS:
            return fmt.is_strict(span.value).cast("double")
        terms = zip_with(
            _signs(fmt, span), lit(self.weights), lambda x, w: x.cast("int") * w
        )
        log_odds = aggregate(
            terms, lit(self.intercepts[fmt.kind]), lambda acc, x: acc + x
        )
        return 1 / (1 + exp(-log_odds))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, from rows of 1, -1 or 0 (abstain)."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # Ignore single-vote rows, which carry no information about labeler accuracy.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        posterior = _posterior_probability(votes, reliabilities)[:, None]
        correct_votes = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        total_votes = counts @ np.abs(votes)
        accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = accuracies.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def _posterior_probability(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(logit(_PRIOR_SHARE) + votes @ logit(reliabilities))


def _signs(fmt: PiiFormat, span: Column) -> Column:
    """Return a boolean array with one indicator per labeler, then one per span feature."""
    labeler_indicators = [labeler.fires(fmt, span) for labeler in LABELERS]
    return array(
        *labeler_indicators, *(predicate(span) for predicate in SPAN_FEATURES.values())
    )


def _flat_map_matches(
    formats: list[PiiFormat], map_fn: Callable[[PiiFormat, Column], Column]
) -> Column:
    """Apply ``map_fn`` to each format's matches in ``text`` and concatenate the results."""
    text = coalesce("text", lit(""))

    def match_formats(hints: Column) -> Column:
        conditions = (hints[fmt.hint] if fmt.hint else lit(True) for fmt in formats)
        results = (map_fn(fmt, matches(text, fmt.pattern)) for fmt in formats)
        return flatten(array_compact(array(*map(when, conditions, results))))

    return let(evaluate_hints(text), match_formats)
