"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.database import create_literal_df
from tests.support.plans import get_physical_plan

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu fé ño".split()

# Null, blank and unusual texts, a duplicate row, an id shared by two texts, and a null id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "﻿Été 😀 İstanbul ÄÖ x\x00y"),
    (9005, "one and the same row"),
    (9005, "one and the same row"),
    (9006, "first text of an id"),
    (9006, "its second text"),
    (None, "a row that has no id"),
    (9007, "x" * 100_000),
]

# Names that could collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = "result Result_ row digest document lines found hits node bucket block first serial a.b".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text in which every fifth word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if position % 5 == 2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for position in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: str = "q") -> str:
    """Return the text with ``suffix`` appended to the words at the given positions."""
    positions = set(positions)
    return " ".join(
        word + suffix * (position in positions)
        for position, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    df = create_literal_df(spark, "doc_id bigint, text string", rows)
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    ).repartition(3, "doc_id")


def preserves_extra_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))
