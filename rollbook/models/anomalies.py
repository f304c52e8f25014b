"""Flag days on which an account's writes suggest tampering with enrollment records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.plans.joins import skew_join
from rollbook.schema import DELETE, UPDATE
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import get_offering_details, drop_nulls

SIGNALS = ("night_writes", "late_changes", "deletes")

_DAYTIME_HOURS = (6, 21)

# Lower bounds on a signal's expected count and on the standard deviation of log daily writes.
# Without them, a short or very regular history would make any change look anomalous.
_MIN_EXPECTED = 0.5
_MIN_LOG_STDDEV = 0.5


def unusual_audit_activity(
    spark: SparkSession, database: Source, threshold: float = 6.0, grace_days: int = 30
) -> DataFrame:
    """Return the days on which an account deviates from its own baseline, most anomalous first.

    Four metrics are scored: total ``writes``, writes at night, deletes, and changes more than
    ``grace_days`` after the semester ends. Each day is compared with the account's *other* days, so
    a spike cannot inflate its own baseline. ``score`` is the highest anomaly score, in standard
    deviations, and ``reasons`` lists the metrics whose scores reach ``threshold``.
    """
    daily_activity = _aggregate_daily_activity(open_tables(spark, database), grace_days)
    scores = {"writes": _volume_anomaly_score()} | {
        signal: _signal_anomaly_score(signal) for signal in SIGNALS
    }
    score_map = F.map_from_arrays(F.lit(list(scores)), F.array(*scores.values()))
    return (
        daily_activity.withColumn("surprises", score_map)
        .select(
            *daily_activity.columns,
            F.array_max(F.map_values("surprises")).alias("score"),
            F.map_keys(
                F.map_filter("surprises", lambda _, score: score >= threshold)
            ).alias("reasons"),
        )
        .filter(F.col("score") >= threshold)
        .orderBy(F.desc("score"), "changed_by", "action_day")
    )


def _aggregate_daily_activity(tables: Tables, grace_days: int) -> DataFrame:
    records = drop_nulls(tables["enrollment_audit"], "changed_by", "action_date")
    day = F.to_date("action_date")
    action = F.col("action_type")
    return (
        skew_join(
            records, get_offering_details(tables, "end_date"), "offering_id", "left"
        )
        .groupBy("changed_by", day.alias("action_day"))
        .agg(
            F.count("*").alias("writes"),
            F.count_if(~F.hour("action_date").between(*_DAYTIME_HOURS)).alias(
                "night_writes"
            ),
            F.count_if(
                action.isin(UPDATE, DELETE) & (F.datediff(day, "end_date") > grace_days)
            ).alias("late_changes"),
            F.count_if(action == DELETE).alias("deletes"),
        )
    )


def _sum_over_other_days(value: Column) -> Column:
    """Sum ``value`` over the account's other days. One row per day keeps the window partition bounded."""
    return F.sum(value).over(Window.partitionBy("changed_by")) - value


def _volume_anomaly_score() -> Column:
    """Return the z-score of daily writes, on a log scale because volume varies multiplicatively."""
    log_writes = F.log("writes")
    num_days = _sum_over_other_days(F.lit(1))
    mean = F.try_divide(_sum_over_other_days(log_writes), num_days)
    variance = (
        F.try_divide(_sum_over_other_days(log_writes * log_writes), num_days)
        - mean * mean
    )
    return (log_writes - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_LOG_STDDEV**2)))


def _signal_anomaly_score(signal: str) -> Column:
    """Return the Poisson deviance residual of a count above both its daily and volume-adjusted baselines, else 0."""
    observed = F.col(signal)
    baseline_total = _sum_over_other_days(F.col(signal))
    daily_mean = F.try_divide(baseline_total, _sum_over_other_days(F.lit(1)))
    volume_adjusted = F.try_divide(
        baseline_total, _sum_over_other_days(F.col("writes"))
    ) * F.col("writes")
    expected = F.greatest(daily_mean, volume_adjusted, F.lit(_MIN_EXPECTED))
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    return F.when(
        observed > expected, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)
