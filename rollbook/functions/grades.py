"""The grade scale and grade point calculations."""

from __future__ import annotations

from pyspark.sql import Column

from rollbook.functions.text import lookup_label_value, normalize_label

# Valid grades. I is incomplete and W is withdrawn.
GRADE_SCALE = ("A", "A-", "B+", "B", "B-", "C+", "C", "C-", "D+", "D", "F", "I", "W")

# Grade points in tenths, so that sums are exact and equal averages tie. I and W have no points.
GRADE_TENTHS = {
    "A": 40,
    "A-": 37,
    "B+": 33,
    "B": 30,
    "B-": 27,
    "C+": 23,
    "C": 20,
    "C-": 17,
    "D+": 13,
    "D": 10,
    "F": 0,
}


def scale_grade(column: str) -> Column:
    """Normalize a grade to its canonical spelling, ignoring case and accents. Invalid grades become null."""
    return normalize_label(column, GRADE_SCALE)


def is_valid_grade(column: str) -> Column:
    """Return whether the grade is on the scale. Null grades are invalid."""
    return scale_grade(column).isNotNull()


def grade_tenths(column: str) -> Column:
    """Return the grade points in tenths, or null for a grade with no point value."""
    return lookup_label_value(column, GRADE_TENTHS)


def grade_average(weighted_tenths: Column, total_weight: Column) -> Column:
    """Compute the grade point average from a weighted sum of tenths and the total weight."""
    return weighted_tenths / (total_weight * 10)
