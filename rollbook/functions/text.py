"""String normalization, matching and formatting."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.schema import ACTIVE

# The LIKE pattern for student emails, and the error message for a mismatch.
EMAIL_PATTERN = "%@%.%"
INVALID_EMAIL = "Invalid email format"

# The combining accents of Latin, Greek and Cyrillic, and the voicing marks of kana.
_ACCENTS = r"[\u0300-\u036f\u3099\u309a]"
_END_OF_KANA = 0x3100


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase letter to its base letter, using Unicode NFD decomposition."""
    accent_map = {"ς": "σ"}
    for letter in map(chr, range(_END_OF_KANA)):
        base_letter = re.sub(_ACCENTS, "", unicodedata.normalize("NFD", letter))
        if (
            letter.isalpha()
            and letter == letter.lower()
            and len(base_letter) == 1
            and base_letter != letter
        ):
            accent_map[letter] = base_letter
    return accent_map


def _fold_case_and_accents_sql(column: str) -> str:
    accent_map = _build_accent_map()
    unaccented = f"translate(lower({column}), '{''.join(accent_map)}', '{''.join(accent_map.values())}')"
    is_ascii = f"octet_length({column}) = char_length({column})"
    return f"if({is_ascii}, lower({column}), regexp_replace({unaccented}, r'{_ACCENTS}', ''))"


def fold(column: str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Spark's accent-insensitive collation is not used: it also equates different kinds of whitespace
    and ignores control characters, and grouping by a collated key sorts instead of hashing. Stroked
    letters such as ø, ł and đ have no Unicode decomposition, so they remain distinct.
    """
    return F.expr(_fold_case_and_accents_sql(column))


def lookup_label_value(column: str, values_by_label: Mapping[str, str | int]) -> Column:
    """Return the value for the matching ASCII label, ignoring case and accents, or null if none matches."""
    exact_entries = ", ".join(
        f"{label!r}, {value!r}" for label, value in values_by_label.items()
    )
    folded_entries = ", ".join(
        f"{label.lower()!r}, {value!r}" for label, value in values_by_label.items()
    )
    # Fast path: nearly all values match exactly and skip case and accent folding.
    return F.expr(
        f"coalesce(map({exact_entries})[{column}], map({folded_entries})[{_fold_case_and_accents_sql(column)}])"
    )


def normalize_label(column: str, labels: Iterable[str]) -> Column:
    """Return the matching canonical label, ignoring case and accents, or null if none matches."""
    return lookup_label_value(column, {label: label for label in labels})


def is_active(column: str) -> Column:
    """Return whether an enrollment status is active. A null status returns false."""
    return fold(column).eqNullSafe(ACTIVE.lower())


def is_email(text: Column | str) -> Column:
    """Return whether the text contains an '@' with a '.' somewhere after it. Null input returns null."""
    return F.like(text, F.lit(EMAIL_PATTERN))


def email_error(text: Column | str) -> Column:
    """Return the error message for a malformed email, or null if the email is valid or null."""
    return F.when(~is_email(text), INVALID_EMAIL)


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space. The result is null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")
