"""Column expressions that generate deterministic synthetic training samples from row numbers."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common.spans import nested_literal

# Maps each template placeholder to the characters that can replace it.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_lowercase + string.digits,
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_letters + string.digits + "+/-_",
}


def seeded_randint(limit: Column | int, *seed: Column | str | int) -> Column:
    """Return a pseudorandom integer in ``[0, limit)`` determined by the seed."""
    return F.pmod(F.xxhash64(*map(F.lit, seed)), F.lit(limit)).cast("int")


def seeded_choice(choices: Sequence[str], *seed: Column | str | int) -> Column:
    """Return a pseudorandom element of ``choices`` determined by the seed."""
    return nested_literal(list(choices), "array<string>")[
        seeded_randint(len(choices), *seed)
    ]


def fill_placeholders(template: Column, *seed: Column | str | int) -> Column:
    """Replace each placeholder in the template with a pseudorandom character from its alphabet."""
    alphabets = nested_literal(PLACEHOLDERS, "map<string,string>")

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
        return F.substring(
            alphabet,
            seeded_randint(F.greatest(F.length(alphabet), F.lit(1)), position, *seed)
            + 1,
            1,
        )

    return F.array_join(F.transform(F.split(template, ""), sample_char), "")
