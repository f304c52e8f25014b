"""Sets of calendar days encoded as bitmasks, which can be merged with ``bit_or`` and counted with ``bit_count``.

Dates are bucketed into nine-week blocks that start on a Monday. Each mask covers one block, with
the earliest day in the least significant bit. The row's ``block`` column holds the block index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_DAYS = 63
_FIRST_MONDAY = "DATE '1970-01-05'"
_MONDAY_MASK = sum(1 << day for day in range(0, _BLOCK_DAYS, 7))


def _day_number_sql(date: str) -> str:
    return f"datediff({date}, {_FIRST_MONDAY})"


def date_to_block(date: str) -> Column:
    """Return the index of the block that contains the date."""
    return F.expr(f"int(floor({_day_number_sql(date)} / {_BLOCK_DAYS}))")


def single_day_mask(date: str) -> Column:
    """Return a mask with only the date's bit set, relative to the date's block."""
    return F.expr(f"shiftleft(1L, pmod({_day_number_sql(date)}, {_BLOCK_DAYS}))")


def between(start_date: str, end_date: str) -> Column:
    """Return the mask of an inclusive date range, clipped to the row's block. The range must overlap the block."""
    start_bit, end_bit = (
        f"{_day_number_sql(date)} - block * {_BLOCK_DAYS}"
        for date in (start_date, end_date)
    )
    return F.expr(
        f"shiftleft(-1L, greatest({start_bit}, 0)) & ~shiftleft(-1L, least({end_bit} + 1, {_BLOCK_DAYS}))"
    )


def weekly_day_mask(weekdays: str) -> Column:
    """Repeat a weekday mask (Monday is bit 0) across every week of a block."""
    return F.col(weekdays) * _MONDAY_MASK


def subtract_days(mask: Column, excluded_mask: Column) -> Column:
    """Return the days in ``mask`` that are not in ``excluded_mask``."""
    return mask.bitwiseAND(F.bitwise_not(excluded_mask))


def earliest_date(mask: Column) -> Column:
    """Return the earliest date in a mask for the row's block, or null if the mask is empty."""
    trailing_zeros = F.bit_count(subtract_days(mask - 1, mask))
    return F.when(
        mask != 0,
        F.date_add(
            F.expr(_FIRST_MONDAY), F.col("block") * _BLOCK_DAYS + trailing_zeros
        ),
    )
