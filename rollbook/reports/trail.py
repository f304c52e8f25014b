"""Audit trail reports: reconciliation, enrollment history and account activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.values import first_matching_label, timestamp_ntz_literal
from rollbook.operators.ordered import OrderedGroups, nearest_non_null, total
from rollbook.plans.joins import skew_join
from rollbook.schema import ACTIONS, DELETE, UPDATE
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import (
    get_distinct_enrollments,
    get_offering_details,
    drop_nulls,
)

# Records can arrive days late, so order by event time and use the id only as a tiebreaker.
_AUDIT_ORDER = ["action_date", "audit_id"]


def _get_valid_records(tables: Tables) -> DataFrame:
    """Return audit records with an enrollment id, a timestamp and a known action, adding a ``deleted`` flag."""
    records = drop_nulls(tables["enrollment_audit"], "enrollment_id", "action_date")
    action = F.col("action_type")
    return records.filter(action.isin(*ACTIONS)).select(
        "enrollment_id",
        *_AUDIT_ORDER,
        "student_id",
        "offering_id",
        (action == DELETE).alias("deleted"),
    )


def _get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record per group. Partial aggregation reduces hot keys before the shuffle."""
    latest_record = F.max(
        F.struct(*_AUDIT_ORDER, "student_id", "offering_id", "deleted")
    )
    return (
        records.groupBy(*keys).agg(latest_record.alias("last")).select(*keys, "last.*")
    )


def audit_reconciliation(spark: SparkSession, database: Source) -> DataFrame:
    """Return enrollments whose state in the enrollment table differs from their latest audit record.

    The finding is ``unaudited``, ``deleted_but_present``, ``ids_differ`` or ``vanished``.
    """
    discrepancies = find_discrepancies(open_tables(spark, database))
    return discrepancies.select(
        "enrollment_id", "finding", F.col("audit_id").alias("last_audit_id")
    )


def find_discrepancies(tables: Tables) -> DataFrame:
    """Return each enrollment that has a ``finding``, with its latest audit record and its table ids as ``stored``."""
    ids = F.struct("student_id", "offering_id")
    enrollments = get_distinct_enrollments(tables, "student_id", "offering_id").select(
        "enrollment_id", ids.alias("stored")
    )
    is_stored = F.isnotnull("stored")
    is_deleted = F.col("deleted")
    finding_conditions = {
        "unaudited": F.isnull("audit_id"),
        "deleted_but_present": is_stored & is_deleted,
        "ids_differ": is_stored & ~F.col("stored").eqNullSafe(ids),
        "vanished": ~is_stored & ~is_deleted,
    }
    return (
        enrollments.join(
            _get_latest_records(_get_valid_records(tables), "enrollment_id"),
            "enrollment_id",
            "full",
        )
        .withColumn("finding", first_matching_label(finding_conditions))
        .filter("finding IS NOT NULL")
    )


def enrollment_as_of(
    spark: SparkSession, database: Source, moment: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Rebuild a point-in-time snapshot of enrollments as of ``moment`` from the audit trail."""
    records = _get_valid_records(open_tables(spark, database)).filter(
        F.col("action_date") <= timestamp_ntz_literal(moment)
    )
    return (
        _get_latest_records(records, "enrollment_id")
        .filter("NOT deleted")
        .select(
            "enrollment_id",
            "student_id",
            "offering_id",
            F.col("action_date").alias("last_changed"),
        )
    )


def enrollment_history(spark: SparkSession, database: Source) -> DataFrame:
    """Build an SCD Type 2 history of each enrollment's student and offering, with numbered versions.

    A record that changes neither id, such as a grade update, does not create a version.
    ``valid_to`` is null for a version that is still current.
    """
    state = F.struct("deleted", "student_id", "offering_id")
    opens_version = ~F.col("deleted")
    changes = (
        OrderedGroups.of(
            _get_valid_records(open_tables(spark, database)),
            "enrollment_id",
            _AUDIT_ORDER,
        )
        .with_preceding(previous=nearest_non_null(state))
        .transform(lambda df: df.filter(~state.eqNullSafe(F.col("previous"))))
        .with_preceding(opened=total(opens_version))
        .with_following(valid_to=nearest_non_null(F.col("action_date")))
    )
    return changes.rows.filter(opens_version).select(
        "enrollment_id",
        (F.col("opened") + 1).cast("int").alias("version"),
        "student_id",
        "offering_id",
        F.col("action_date").alias("valid_from"),
        "valid_to",
    )


def offering_seat_timeline(spark: SparkSession, database: Source) -> DataFrame:
    """Return each offering's end-of-day count of occupied seats for every day on which it changed."""
    records = _get_valid_records(open_tables(spark, database)).withColumn(
        "seat_date", F.to_date("action_date")
    )
    # Both windows run over daily aggregates, so each partition has at most one row per day.
    current_offering = F.when(~F.col("deleted"), F.col("offering_id"))
    transitions = _get_latest_records(records, "enrollment_id", "seat_date").select(
        "seat_date",
        current_offering.alias("entered"),
        F.lag(current_offering)
        .over(Window.partitionBy("enrollment_id").orderBy("seat_date"))
        .alias("vacated"),
    )
    return (
        transitions.filter("NOT entered <=> vacated")
        .selectExpr(
            "seat_date", "stack(2, entered, 1, vacated, -1) AS (offering_id, change)"
        )
        .filter("offering_id IS NOT NULL")
        .groupBy("offering_id", "seat_date")
        .agg(F.sum("change").alias("net_change"))
        .filter("net_change != 0")
        .withColumn(
            "seats",
            F.sum("net_change").over(
                Window.partitionBy("offering_id").orderBy("seat_date")
            ),
        )
    )


def late_record_changes(
    spark: SparkSession, database: Source, grace_days: int = 30
) -> DataFrame:
    """Return accounts that updated or deleted enrollments more than ``grace_days`` after the semester ended."""
    tables = open_tables(spark, database)
    records = drop_nulls(tables["enrollment_audit"], "changed_by", "action_date")
    changes = records.filter(F.col("action_type").isin(UPDATE, DELETE))
    delay_days = F.datediff(F.to_date("action_date"), "end_date")
    is_late = delay_days > grace_days
    return (
        skew_join(
            changes,
            get_offering_details(tables, "semester_id", "end_date"),
            "offering_id",
        )
        .groupBy("changed_by", "semester_id")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_late).alias("late_changes"),
            F.count_distinct(F.when(is_late, F.col("enrollment_id"))).alias(
                "late_enrollments"
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
        .filter("late_changes > 0")
    )


def audit_sample(
    spark: SparkSession, database: Source, per_group: int = 25, seed: str = "review"
) -> DataFrame:
    """Return a deterministic sample of audit records for manual review, stratified by account and action.

    Records are ranked by a hash of the seed and their id. ``weight`` is the number of records
    that each sampled record represents. Each task keeps only its local top-k before the shuffle.
    """
    records = open_tables(spark, database)["enrollment_audit"]
    group_keys = ["changed_by", "action_type"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("audit_id").cast("string")), 256)
    ranked_records = records.withColumn(
        "draw", F.row_number().over(Window.partitionBy(group_keys).orderBy(digest))
    )
    # A struct join key is null-safe, so a null account or action forms its own stratum.
    group_sizes = (
        records.groupBy(group_keys)
        .count()
        .select(
            F.struct(*group_keys).alias("stratum"), F.col("count").alias("group_size")
        )
    )
    weight = F.col("group_size") / F.least("group_size", F.lit(per_group))
    return (
        ranked_records.filter(F.col("draw") <= per_group)
        .withColumn("stratum", F.struct(*group_keys))
        .join(group_sizes, "stratum")
        .select(
            "audit_id",
            "enrollment_id",
            *group_keys,
            "group_size",
            weight.alias("weight"),
        )
    )
