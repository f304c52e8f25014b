"""Parse weekly schedules such as ``Tue/Thu 09:30-10:40``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_DAY = f"(?:{'|'.join(WEEKDAYS)})"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SCHEDULE_PATTERN = rf"\A{_DAY}(?:/{_DAY})*+ {_TIME}-{_TIME}\z"


def _minute_of_day(time: Column) -> Column:
    return time.substr(1, 2).try_cast("int") * 60 + time.substr(4, 2).try_cast("int")


def with_meeting_times(offerings_df: DataFrame) -> DataFrame:
    """Parse meeting times, keeping the offerings whose schedule is well-formed and ends after it starts.

    Adds ``weekdays``, a bitmask with Monday as bit 0, and ``starts`` and ``ends`` in minutes
    after midnight.
    """
    schedule = F.col("schedule")
    meeting_columns = {
        "weekdays": sum(
            schedule.contains(day).cast("int") * 2**bit
            for bit, day in enumerate(WEEKDAYS)
        ),
        "starts": _minute_of_day(F.substring_index(schedule, " ", -1)),
        "ends": _minute_of_day(F.substring_index(schedule, "-", -1)),
    }
    return (
        offerings_df.filter(schedule.rlike(_SCHEDULE_PATTERN))
        .withColumns(meeting_columns)
        .filter("ends > starts")
    )
