"""Filter out non-prose documents using a table of threshold rules.

The rules compile to a single projection of built-in functions, so there is no shuffle and no
Python on the executors. The rule types follow Rae et al., "Scaling language models", 2021.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common.spans import let
from rollbook.llm.common.tables import text_or_empty, with_struct_fields

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = """
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was
    we were which will with you
    au avec ce dans de des du elle en est et il je la le les ne nous ou par pas pour que qui se sur un une vous
    auch auf das dem den der die ein eine es für ich im ist mit nicht sich sie sind und von wir zu
    al como con del el las lo los más no para pero por su una y
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or a ratio of two counts. A ratio with a zero denominator always passes."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates this rule."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(~value.between(self.at_least, self.at_most), F.lit(False))


TOO_SHORT = QualityRule("too_short", "n_words", at_least=20)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", "n_words", at_most=0.3)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letterless_words", "n_words", at_most=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts available to rules, the names of any ``broken_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. A null text has no words or
    lines, so all of its counts are 0.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_stop_words`` (case-insensitive) and ``n_letterless_words``.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    - ``n_lines``; ``n_dup_lines``, which duplicate an earlier line; ``n_bullet_lines``, which start
      with a bullet; and ``n_ellipsis_lines``, which end with an ellipsis.
    """
    return with_struct_fields(docs, quality_report(text_or_empty(), rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass every rule, with their columns unchanged."""
    return docs.filter(quality_report(text_or_empty(), rules, stop_words)["kept"])


def quality_report(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Return the columns that ``apply_quality_rules`` adds, as a single struct."""
    counters = _build_counters(stop_words)

    def compute_counts(parts: Column) -> Column:
        return F.struct(
            *(
                counter(parts).cast("bigint").alias(name)
                for name, counter in counters.items()
            )
        )

    def evaluate_rules(counts: Column) -> Column:
        rule_results = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        violations = F.array_compact(rule_results.cast("array<string>"))
        fields = (counts[name].alias(name) for name in counters)
        return F.struct(
            *fields,
            violations.alias("broken_rules"),
            (F.size(violations) == 0).alias("kept"),
        )

    parts = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    return let(let(parts, compute_counts), evaluate_rules)


def _build_counters(stop_words: Sequence[str]) -> dict[str, Callable[[Column], Column]]:
    """Map each count's name to a function that computes it from a struct of text, words and lines."""

    def make_match_counter(field: str, pattern: str) -> Callable[[Column], Column]:
        return lambda parts: F.size(F.filter(parts[field], lambda x: x.rlike(pattern)))

    return {
        "n_words": lambda parts: F.size(parts["words"]),
        "word_chars": lambda parts: F.length(F.concat_ws("", parts["words"])),
        "n_stop_words": lambda parts: F.size(
            F.filter(parts["words"], lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_letterless_words": make_match_counter("words", r"\A\P{L}++\z"),
        "n_repeat_words": lambda parts: _count_repeated_words(parts["words"]),
        "n_symbols": lambda parts: F.regexp_count(parts["text"], F.lit("[#*$%&|<>]")),
        "n_capitals": lambda parts: F.regexp_count(parts["text"], F.lit(r"\p{Lu}")),
        "n_lines": lambda parts: F.size(parts["lines"]),
        "n_dup_lines": lambda parts: _count_duplicates(parts["lines"]),
        "n_bullet_lines": make_match_counter("lines", r"\A\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": lambda parts: F.size(
            F.filter(parts["lines"], _ends_with_ellipsis)
        ),
    }


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check lets most texts skip the exact comparison."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = F.transform(
            repeated_starts,
            lambda start, index: start - F.get(repeated_starts, index - 1),
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
