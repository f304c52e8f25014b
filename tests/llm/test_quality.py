"""Tests for the quality counts against a pure-Python reference, and for each rule on a text that violates it."""

import random
import re
from collections import Counter

from rollbook.llm.quality import QualityRule, apply_quality_rules, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    uses_python_workers,
    split_on_whitespace,
)

GOOD_TEXT = generate_text(60, seed=1)
LINES = [generate_text(7, seed) for seed in range(10, 16)]

# Deliberately low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(19, seed=2),
    "repetitive": f"{GOOD_TEXT} {generate_text(14, seed=3)} {generate_text(14, seed=3)}",
    "word_length": GOOD_TEXT.replace("a", "a" * 20),
    "symbols": GOOD_TEXT.replace("the ", "the #").replace("of ", "of $"),
    "few_letters": GOOD_TEXT.replace(" ", " 1234 "),
    "few_stop_words": re.sub(r"\b(the|of|and) ", "", GOOD_TEXT),
    "capitals": GOOD_TEXT.upper(),
    "repeated_lines": "\nmenu\nmenu\n".join(LINES),
    "bullet_lines": "\n".join(f" • {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}... \r" for line in LINES),
}


def expected_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#\t", "\n"], k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    texts = [
        *random_texts,
        "w " * 8,
        "w " * 9,
        generate_text(40_000, seed=5) + f" {GOOD_TEXT}" * 2,
        *LOW_QUALITY_TEXTS.values(),
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    rows = result_df.collect()
    assert (
        len(rows) == len(texts) + len(EDGE_CASE_ROWS)
        and preserves_extra_columns(rows)
        and not uses_python_workers(result_df)
    )
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_lines,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == expected_counts(row.text)


def test_each_rule_rejects_only_the_text_that_violates_it(spark):
    boundary_texts = [
        generate_text(20, seed=6),
        f"{generate_text(70, seed=7)} {generate_text(15, seed=3)} {generate_text(15, seed=3)}",
    ]
    expected = {text: [rule] for rule, text in LOW_QUALITY_TEXTS.items()} | {
        text: [] for text in (GOOD_TEXT, *boundary_texts)
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    assert {
        row.text: row.broken_rules for row in apply_quality_rules(docs_df).collect()
    } == expected
    assert {row.text for row in drop_low_quality(docs_df).collect()} == {
        GOOD_TEXT,
        *boundary_texts,
    }


def test_reapplying_with_custom_rules_overwrites_previous_results(spark):
    initial_df = apply_quality_rules(
        make_documents_df(spark, [(1, "two words"), (2, GOOD_TEXT), (3, None)])
    )
    reapplied_df = apply_quality_rules(
        initial_df, [QualityRule("long_lines", "n_words", "n_lines", at_most=5)]
    )
    assert reapplied_df.columns == initial_df.columns
    assert {row.doc_id: row.kept for row in reapplied_df.collect()} == {
        1: True,
        2: False,
        3: True,
    }
    assert apply_quality_rules(make_documents_df(spark, []), []).collect() == []
