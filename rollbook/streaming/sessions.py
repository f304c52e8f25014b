"""Streaming sessionization of each student's enrollment requests.

Spark's session windows require a watermark, which would drop late requests and delay the output of
open sessions, and they cannot count distinct offerings without collecting them into one row.
Session state is instead stored as a table of partial aggregates, one per session and offering, partitioned
by session end date. Each batch rewrites only the partitions with sessions that its requests may extend.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.plans.joins import skew_join
from rollbook.schema import ENROLL_REQUESTS
from rollbook.sources.database import Folder
from rollbook.sources.records import drop_nulls
from rollbook.sources.revision import Revision
from rollbook.streaming.runner import StreamJob

_PIECES = "request_session_pieces"
_VISITS = "request_sessions"
_SESSION_COLUMNS = ["student_id", "first_at", "last_at"]
_SESSION_SCHEMA = (
    "student_id string, first_at timestamp_ntz, last_at timestamp_ntz, requests bigint"
)


def stream_request_sessions(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize requests per student to expose retries and scripted bursts, and return ``request_sessions``.

    An inactivity gap longer than ``pause_minutes`` starts a new session. Late requests are included and
    may merge two sessions. Each session has a count of ``requests`` and of distinct ``offerings``.
    """

    def apply_batch(revision: Revision, requests: DataFrame, _batch_id: int) -> None:
        incoming_df = drop_nulls(requests, "student_id").selectExpr(
            "student_id",
            "requested_at AS first_at",
            "requested_at AS last_at",
            "1L AS requests",
            "offering_id",
        )
        min_day = incoming_df.agg(
            _epoch_day(F.min("first_at") - timedelta(minutes=pause_minutes))
        ).first()[0]
        if min_day is None:
            return
        days = _find_affected_days(
            revision.read_segments(_VISITS, lambda day: int(day) >= min_day),
            incoming_df,
            pause_minutes,
        )
        existing_df, _ = (
            revision.take_segments(name, lambda day: int(day) in days)
            for name in (_PIECES, _VISITS)
        )
        end_day = _epoch_day(F.col("last_at"))
        merged_df = _merge_sessions(existing_df.unionByName(incoming_df), pause_minutes)
        partial_aggs = revision.append_segments(_PIECES, merged_df, end_day)
        agg_exprs = F.sum("requests").alias("requests"), F.count("offering_id").alias(
            "offerings"
        )
        revision.append_segments(
            _VISITS, partial_aggs.groupBy(_SESSION_COLUMNS).agg(*agg_exprs), end_day
        )

    output_schemas = {
        _PIECES: f"{_SESSION_SCHEMA}, offering_id string",
        _VISITS: f"{_SESSION_SCHEMA}, offerings bigint",
    }
    return StreamJob(ENROLL_REQUESTS, output_schemas, apply_batch).run(
        spark, database, output, inbox
    )[_VISITS]


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(F.to_date(timestamp))


def _find_affected_days(
    sessions: DataFrame, incoming_df: DataFrame, pause_minutes: int
) -> set[int]:
    """Return the end days of sessions within ``pause_minutes`` of a day with a new request from the same student."""
    gap = timedelta(minutes=pause_minutes)
    day_range = F.sequence(
        _epoch_day(F.col("first_at") - gap), _epoch_day(F.col("last_at") + gap)
    )
    session_days = sessions.select(
        "student_id",
        _epoch_day(F.col("last_at")).alias("ending"),
        F.explode(day_range).alias("day"),
    )
    request_days = incoming_df.select(
        "student_id", _epoch_day(F.col("first_at")).alias("day")
    ).distinct()
    return {
        row.ending
        for row in session_days.join(request_days, ["student_id", "day"])
        .select("ending")
        .distinct()
        .collect()
    }


def _merge_sessions(partial_aggs: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge partial aggregates whose intervals overlap or are at most ``pause_minutes`` apart.

    Rows that start in the same ``pause_minutes`` bucket of a day always share a session, so they are
    pre-aggregated. This limits the window input to one row per bucket, even for heavily skewed student ids.
    """
    minute_of_day = F.hour("first_at") * 60 + F.minute("first_at")
    bucket_cols = {
        "day": F.to_date("first_at"),
        "slot": F.floor(minute_of_day / pause_minutes),
    }
    bucket_key = ["student_id", *bucket_cols]
    partial_aggs = partial_aggs.withColumns(bucket_cols)
    intervals = partial_aggs.groupBy(bucket_key).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )

    student_window = Window.partitionBy("student_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        student_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("student_id", "visit")
    session_bounds = (
        intervals.withColumn(
            "follows_pause",
            F.col("first_at") > previous_end + timedelta(minutes=pause_minutes),
        )
        .withColumn("visit", F.count_if("follows_pause").over(student_window))
        .select(
            *bucket_key,
            F.min("first_at").over(session_window).alias("first_at"),
            F.max("last_at").over(session_window).alias("last_at"),
        )
    )
    return (
        skew_join(partial_aggs.drop("first_at", "last_at"), session_bounds, bucket_key)
        .groupBy(*_SESSION_COLUMNS, "offering_id")
        .agg(F.sum("requests").alias("requests"))
    )
