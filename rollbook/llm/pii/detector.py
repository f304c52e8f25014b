"""Classify candidate spans and redact those that are PII."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.common.spans import (
    nested_literal,
    make_finding,
    let,
    redact_spans,
    drop_covered_findings,
)
from rollbook.llm.common.tables import text_or_empty, with_struct_fields
from rollbook.llm.pii.boosting import BoostedTrees
from rollbook.llm.pii.patterns import KINDS, generate_candidates, find_rule_matches

# One in this many labeled texts is held out from training, for calibration and threshold selection.
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree classifier with a redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        false_negative_cost: float = 1.0,
        max_candidates: int = 50_000,
    ) -> Detector:
        """Train on rows of ``text`` and ground-truth ``spans``, each with ``start``, ``end`` and ``kind``.

        A candidate is labeled positive if it overlaps a ground-truth span of the same kind. At most
        ``max_candidates``, sampled by hash, are collected to the driver. The thresholds minimize the
        error cost on the calibration set, where a false negative costs ``false_negative_cost`` times
        as much as a false positive.
        """
        text = text_or_empty()
        candidate = F.col("candidate")

        def matches_candidate(span: Column) -> Column:
            overlaps = (span["start"] < candidate["end"]) & (
                candidate["start"] < span["end"]
            )
            return overlaps & (span["kind"] == candidate["kind"])

        candidates_df = examples_df.select(
            "spans",
            F.xxhash64(text).alias("hash"),
            F.explode_outer(generate_candidates(text)).alias("candidate"),
        )
        labeled_df = candidates_df.filter(F.isnotnull(candidate)).select(
            "hash",
            "candidate.kind",
            "candidate.features",
            F.exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
        )
        rows = labeled_df.orderBy(*labeled_df.columns).take(max_candidates)
        if len({(row.hash % _CALIBRATION_SHARE == 0, row.label) for row in rows}) < 4:
            raise UsageError(
                "the examples need more right and wrong candidates to fit and calibrate a detector"
            )

        hashes, kinds, samples, labels = map(np.array, zip(*rows))
        is_holdout = hashes % _CALIBRATION_SHARE == 0
        trees = BoostedTrees.fit(samples[~is_holdout], labels[~is_holdout]).calibrated(
            samples[is_holdout], labels[is_holdout]
        )
        scores, kinds, labels = (
            trees.probabilities(samples[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        return cls(
            trees,
            {
                kind: _select_threshold(
                    scores[kinds == kind], labels[kinds == kind], false_negative_cost
                )
                for kind in KINDS
            },
        )

    def findings(self, text: Column) -> Column:
        """Return all strict rule matches, plus the accepted candidates not covered by another finding."""
        thresholds = nested_literal(self.thresholds, "map<string,double>")
        scored = F.transform(
            generate_candidates(text),
            lambda candidate: make_finding(
                candidate,
                candidate["kind"],
                self.trees.probability(candidate["features"]),
            ),
        )
        accepted = F.filter(
            scored, lambda finding: finding["score"] >= thresholds[finding["kind"]]
        )
        return drop_covered_findings(F.concat(find_rule_matches(text), accepted))


def find_personal_data(docs_df: DataFrame, detector: Detector) -> DataFrame:
    """Add ``personal_data``: spans sorted by ``start``, with ``end``, ``kind``, ``by_rule`` and ``score``.

    Rules always detect well-formed emails, IPv4 addresses, card numbers and international phone
    numbers. The classifier adds obfuscated emails, IPv6 addresses, mistyped card numbers, national
    phone numbers, social security numbers, bank accounts and birth dates. Spans may overlap, and
    null text produces no spans. Runs as a single projection, with no shuffle.
    """
    return docs_df.withColumn("personal_data", detector.findings(text_or_empty()))


def redact_personal_data(
    docs_df: DataFrame, detector: Detector, placeholder: str = "[PII]"
) -> DataFrame:
    """Detect PII as in ``find_personal_data`` and redact it from ``text``. Span offsets refer to the original text."""

    def redact(spans: Column) -> Column:
        return F.struct(
            redact_spans(F.col("text"), spans, placeholder).alias("text"),
            spans.alias("personal_data"),
        )

    return with_struct_fields(docs_df, let(detector.findings(text_or_empty()), redact))


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    thresholds = np.linspace(0.01, 0.99, 99)
    is_accepted = scores >= thresholds[:, None]
    costs = (is_accepted & ~labels).sum(axis=1) + false_negative_cost * (
        ~is_accepted & labels
    ).sum(axis=1)
    best_thresholds = thresholds[costs == costs.min()]
    return float(
        best_thresholds[
            np.abs(best_thresholds - 1 / (1 + false_negative_cost)).argmin()
        ]
    )
