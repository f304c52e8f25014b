"""Tests for the strict PII rules against reference regexes, and for the model on held-out sentences."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.pii.boosting import BoostedTrees
from rollbook.llm.pii.detector import Detector, find_personal_data, redact_personal_data
from rollbook.llm.pii.examples import generate_training_examples
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    uses_python_workers,
)

# All addresses and numbers are synthetic. Spans that must be redacted are enclosed in « and ».
HELD_OUT_EXAMPLES = [
    "You can reach Mara at «mara.lind (at) example (dot) com» most days.",
    "Send it to «jo_k [at] example.org» please",
    "😀 Her mobile is «(415) 555-0132», evenings only.",
    "Reception: «212-555-0188».",
    "Telefon «0301 5550123» ab neun Uhr",
    "The applicant's SSN is «900-12-3456» as filed.",
    "He was born on «14/03/1987» in a small town.",
    "My visa card «4111 1111 1111 1112» was declined.",
    "Pay into IBAN «DE00 1234 5678 9012 3456 78» by Friday.",
    "The login came from «2001:db8:85a3::8a2e:370:7334» at night.",
    "Write to «a.b@example.com» or call «+1 (202) 555-0147» today.",
    "Your order 4155550132 has shipped.",
    "The article was published 14/03/2007 and revised later.",
    "See ISBN 978-3-16-148410-0 for the proof.",
    "The train leaves at 12:30:45 sharp.",
    "About 1 250 000 people live there, and pi is 3.14159265.",
    "The counter stood at 4111111111111112 that morning.",
    "The war of 1914-1918 changed it.",
]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_reference_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    )


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.fit(generate_training_examples(spark))


def test_rules_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"a_@..  -+(é😀\n",
        "1",
        "25",
        "256",
        "0000000000007",
        "1.2.",
        "b.c",
        "x@y.z",
        "+49 30",
        "4111111111111111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    result_df = find_personal_data(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), detector
    )
    rows = result_df.collect()
    assert (
        len(rows) == len(texts) + len(EDGE_CASE_ROWS)
        and preserves_extra_columns(rows)
        and not uses_python_workers(result_df)
    )
    assert {
        span.kind for row in rows for span in row.personal_data if span.by_rule
    } == {"email", "ip", "card", "phone"}
    for row in rows:
        assert sorted(
            span[:3] for span in row.personal_data if span.by_rule
        ) == find_reference_matches(row.text)


def test_redacts_held_out_sentences_and_very_long_texts(spark, detector):
    annotated = [
        *HELD_OUT_EXAMPLES,
        generate_text(500, seed=1),
        "«10.0.0.1», " * 8_000,
        "7 " * 50_000,
        f"{'y' * 100_000} «a@b{'.c' * 30_000}»",
        "",
    ]
    rows = [
        *enumerate(re.sub("[«»]", "", text) for text in annotated),
        (len(annotated), None),
    ]
    redacted = dict(
        redact_personal_data(make_documents_df(spark, rows), detector)
        .select("doc_id", "text")
        .collect()
    )
    assert [redacted[doc_id] for doc_id, _ in rows] == [
        *(re.sub("«.*?»", "[PII]", text) for text in annotated),
        None,
    ]
    assert redact_personal_data(make_documents_df(spark, []), detector).collect() == []


def test_boosted_trees_learn_xor_with_calibrated_scores_that_match_in_spark(spark):
    rng = np.random.default_rng(2)
    samples = rng.integers(0, 4, (9_000, 3)).astype(float)
    labels = rng.random(9_000) < np.where(
        (samples[:, 0] > 1) ^ (samples[:, 1] > 0), 0.9, 0.2
    )
    trees = BoostedTrees.fit(samples[:3_000], labels[:3_000]).calibrated(
        samples[3_000:6_000], labels[3_000:6_000]
    )
    scores = trees.probabilities(samples[6_000:])
    test_labels = labels[6_000:]
    for mask, rate in ((scores > 0.5, 0.9), (scores <= 0.5, 0.2)):
        assert scores[mask].mean() == pytest.approx(rate, abs=0.03) and test_labels[
            mask
        ].mean() == pytest.approx(rate, abs=0.03)

    features_df = create_literal_df(
        spark,
        "features array<double>",
        [(sample,) for sample in samples[6_000:6_050].tolist()],
    )
    assert [
        row[0]
        for row in features_df.select(trees.probability(F.col("features"))).collect()
    ] == pytest.approx(scores[:50])


def test_fit_rejects_too_few_examples(spark):
    with pytest.raises(UsageError, match="more right and wrong"):
        Detector.fit(generate_training_examples(spark, rows=1))
