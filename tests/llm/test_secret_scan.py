"""Tests for the secret detection rules against reference regexes, and for the Markov models on held-out strings."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.secret_scan import (
    SecretModel,
    find_secrets,
    redact_secrets,
    generate_training_samples,
)
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    uses_python_workers,
)

IDENTIFIERS = """
    getElementsByTagName internationalization ConcurrentModificationException MAXIMUM_RETRY_ATTEMPTS_2
    responsibilities-of-the-board usr/share/applications/defaults student_enrollment_history_2024 XMLHttpRequestUpload
    Donaudampfschifffahrt componentWillReceiveProps ThreadPoolExecutor64 1234567890123456x access-control-allow-origin
""".split()


def find_reference_matches(text):
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )


@pytest.fixture(scope="module")
def model(spark):
    return SecretModel.fit(
        generate_training_samples(
            make_documents_df(spark, [(1, generate_text(500, seed=1)), *EDGE_CASE_ROWS])
        )
    )


def test_rules_match_reference_regexes(spark, model):
    # Fake credentials and credential fragments.
    fragments = [
        *"\"' :==é😀\n",
        "Token",
        "API_key=",
        "password: ",
        "ſecret=",
        "AKIA",
        "AKIAX7Q2X7Q",
        "X7Q2X7Q",
        "0123abcd",
        "zz-zz.",
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    result_df = find_secrets(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), model
    )
    rows = result_df.collect()
    assert (
        len(rows) == len(texts) + len(EDGE_CASE_ROWS)
        and preserves_extra_columns(rows)
        and not uses_python_workers(result_df)
    )
    assert {span.kind for row in rows for span in row.secrets if span.by_rule} == {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        assert sorted(
            span[:3] for span in row.secrets if span.by_rule
        ) == find_reference_matches(row.text)


def test_model_distinguishes_held_out_random_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    fake_keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(300)
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [
                *fake_keys,
                *IDENTIFIERS,
                generate_text(2_000, seed=4),
                "-" * 60,
                "x" * 40,
                "ab" * 20 + "z",
            ]
        ),
    )
    flagged = {
        row.text
        for row in find_secrets(docs_df, model).collect()
        if any(not span.by_rule for span in row.secrets)
    }
    assert flagged <= set(fake_keys) and len(flagged) >= 0.98 * len(fake_keys)


def test_overlapping_secrets_are_redacted_once(spark, model):
    # Fake credentials.
    rows = [
        (1, "😀 token=0123456789abcdef01 and q8Zr2LxV7mKp4TnW9yHs."),
        (2, None),
        (3, "0123456789abcdef " * 9_000),
    ]
    redacted = dict(
        redact_secrets(make_documents_df(spark, rows), model)
        .select("doc_id", "text")
        .collect()
    )
    assert redacted == {1: "😀 [SECRET] and [SECRET].", 2: None, 3: "[SECRET] " * 9_000}
    assert redact_secrets(make_documents_df(spark, []), model).collect() == []


def test_evidence_equals_log_likelihood_ratio(spark):
    samples_df = create_literal_df(
        spark,
        "value string, is_secret boolean",
        [("ab", True), ("ab", True), ("aa", False), (None, False)],
    )
    log_ratio = (
        spark.range(1)
        .select(SecretModel.fit(samples_df).evidence(F.lit("ab")))
        .first()[0]
    )
    assert log_ratio == pytest.approx(
        math.log((2.5 / 35.5) ** 2 / (1.5 / 34.5 * 0.5 / 34.5)), abs=0.002
    )
    with pytest.raises(UsageError, match="both"):
        SecretModel.fit(samples_df.filter("is_secret"))
