"""Forecast enrollment for course offerings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.joins import skew_join
from rollbook.plans.lineage import materialize
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import get_offering_seats

# Grouping keys for comparable past offerings, from broadest to most specific.
_PEER_GROUP_KEYS = (
    ("capacity_band", "season"),
    ("course_id",),
    ("course_id", "season"),
)

# Weight of the prior estimate from the broader groups, as an equivalent number of offerings.
_PRIOR_WEIGHT = 1.0

_MEDIAN_ACCURACY = 1_000


def forecast_offering_size(
    spark: SparkSession, database: Source, year: int = 2024
) -> DataFrame:
    """Return the ``predicted`` and ``actual`` size of each offering whose semester starts in ``year``.

    Only the sizes of earlier years' offerings are used. The forecast starts at their overall median
    and is blended with the median of each narrower peer group in turn: similar capacity and same
    season, same course, then same course and season. Groups with more offerings get more weight,
    so a new course falls back on the estimate for its capacity band.
    """
    tables = open_tables(spark, database)
    dated_offerings = skew_join(
        tables["course_offering"],
        tables["semester"].select("semester_id", "start_date"),
        "semester_id",
    )
    offerings = materialize(
        dated_offerings.join(
            get_offering_seats(tables).select("offering_id", "seats_taken"),
            "offering_id",
        ).select(
            "offering_id",
            "course_id",
            F.year("start_date").alias("year"),
            F.floor(F.month("start_date") / 4).alias("season"),
            F.coalesce(F.round(3 * F.log2("max_capacity")), F.lit(-1)).alias(
                "capacity_band"
            ),
            F.col("seats_taken").alias("actual"),
        )
    )
    history = offerings.filter(F.col("year") < year)
    median = F.percentile_approx("actual", 0.5, _MEDIAN_ACCURACY)

    overall_median = history.agg(median).first()[0] or 0
    forecasts = offerings.filter(F.col("year") == year).withColumn(
        "predicted", F.lit(float(overall_median))
    )
    for group_keys in _PEER_GROUP_KEYS:
        peer_stats = history.groupBy(*group_keys).agg(
            median.alias("median"), F.count("*").alias("peers")
        )
        weight = F.col("peers") / (F.col("peers") + _PRIOR_WEIGHT)
        blended = weight * F.col("median") + (1 - weight) * F.col("predicted")
        forecasts = skew_join(forecasts, peer_stats, group_keys, "left").withColumn(
            "predicted", F.coalesce(blended, "predicted")
        )
        forecasts = forecasts.drop("median", "peers")
    return forecasts.select("offering_id", "actual", "predicted")
