"""Column expressions that find, merge and extract text spans using only built-in Spark functions.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
All operations are subquadratic in both the text length and the number of spans.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of context characters returned on each side of a match.
CONTEXT_CHARS = 32

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, keeping the query plan small regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = Column.__add__
) -> Column:
    """Compute the inclusive prefix scan of an integer array with ``combine`` (a cumulative sum by default).

    Each step combines every element with an earlier one, or with 0 if out of range, and the
    stride doubles between steps. Appending one element at a time would copy the array on each append.
    """

    def step(acc: Column, exponent: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(F.lit(2), exponent).cast("int"))
        shifted = F.slice(F.concat(padding, acc), 1, F.size(acc))
        return F.zip_with(shifted, acc, lambda left, right: combine(left, right))

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, step
        )

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match the empty string.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it, truncated at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(end_deltas), build_match)

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""

    def sweep(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        run_starts = F.filter(
            starts,
            lambda start, index: F.coalesce(
                F.get(ends, index - 1) < start, F.lit(True)
            ),
        )
        run_ends = F.filter(
            ends,
            lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True)),
        )
        return F.zip_with(run_starts, run_ends, span)

    def sort_and_merge(input_spans: Column) -> Column:
        endpoints = F.array(
            F.sort_array(input_spans["start"]), F.sort_array(input_spans["end"])
        )
        return let(
            endpoints,
            lambda sorted_endpoints: sweep(sorted_endpoints[0], sorted_endpoints[1]),
        )

    return let(spans, sort_and_merge)


def span(start: Column, end: Column) -> Column:
    """Build a span struct with only ``start`` and ``end`` fields."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Slicing fixed-width UTF-32 avoids rescanning the text from the start."""

    def extract_span(utf32: Column, s: Column) -> Column:
        span_bytes = F.substring(utf32, s["start"] * 4 + 1, (s["end"] - s["start"]) * 4)
        # The decoder strips one leading BOM, so prepend one to preserve a BOM in the text itself.
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    def extract_all(input_spans: Column) -> Column:
        encoded = F.when(F.size(input_spans) > 0, F.encode(text, "UTF-32"))
        return let(
            encoded,
            lambda utf32: F.transform(input_spans, lambda s: extract_span(utf32, s)),
        )

    return let(spans, extract_all)


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Merge the spans and replace each merged span in the text with ``placeholder``."""

    def redact(merged: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(merged["end"], 0),
            F.array_append(merged["start"], F.length(text)),
            span,
        )
        return F.when(
            F.size(merged) > 0,
            F.array_join(extract_span_texts(text, gaps), placeholder),
        ).otherwise(text)

    return let(merge_spans(spans), redact)


def make_finding(
    match: Column, kind: str | Column, score: Column | None = None
) -> Column:
    """Build a span labeled with ``kind``. Model findings have a ``score``; all others are marked ``by_rule``."""
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(score is None).alias("by_rule"),
        F.lit(score).cast("double").alias("score"),
    )


def drop_covered_findings(findings: Column) -> Column:
    """Sort findings by start offset and drop model findings that are contained in another finding."""

    def sort_key(f: Column) -> Column:
        return F.struct(
            f["start"], -f["end"], ~f["by_rule"], -f["score"], f.alias("finding")
        )

    def drop_covered(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda f, index: f["by_rule"] | (f["end"] > max_ends[index])
        )

    def sweep(ordered: Column) -> Column:
        return let(
            prefix_scan(F.array_prepend(ordered["end"], 0), F.greatest),
            lambda max_ends: drop_covered(ordered, max_ends),
        )

    return let(F.sort_array(F.transform(findings, sort_key))["finding"], sweep)
