"""Writers for the audit trail, which records every write to the enrollment table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT, LOADED_AT
from rollbook.functions.values import first_matching_label, timestamp_ntz_literal
from rollbook.operators.numbering import with_serial_ids
from rollbook.plans.lineage import materialize
from rollbook.reports.trail import find_discrepancies
from rollbook.schema import DELETE, ENROLLMENT_AUDIT, INSERT, UPDATE
from rollbook.sources.database import Folder
from rollbook.sources.records import get_distinct_enrollments
from rollbook.sources.revision import Revision

# Enrollment columns captured in each audit record: new values for inserts and updates, old values for deletes.
AUDITED_IDS = ["enrollment_id", "student_id", "offering_id"]


def record_writes(
    revision: Revision,
    writes: DataFrame,
    action: Column | str,
    order: Sequence[str],
    changed_by: str,
    at: datetime | None = None,
) -> DataFrame:
    """Append and return one audit record per write, assigning ids in ``order`` after the current maximum.

    ``writes`` must contain ``AUDITED_IDS``. The timestamp is ``at`` if given, otherwise each row's ``requested_at``.
    """
    records = writes.select(
        *dict.fromkeys([*AUDITED_IDS, *order]),
        F.lit(action).alias("action_type"),
        (timestamp_ntz_literal(at) if at else F.col("requested_at")).alias(
            "action_date"
        ),
    )
    audit_table = ENROLLMENT_AUDIT.name
    existing_ids = revision[audit_table].select("audit_id")
    last_id = revision.last_id(audit_table)
    numbered_df = with_serial_ids(
        records, "audit_id", order, after=existing_ids if last_id is None else last_id
    )
    written_df = revision.append(
        audit_table, numbered_df.withColumn("changed_by", F.lit(changed_by))
    )
    revision.note_last_id(
        audit_table,
        written_df.agg(F.coalesce(F.max("audit_id"), F.lit(last_id))).first()[0],
    )
    return written_df


def audit_inserts(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    changed_by: str = ACCOUNT,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Append an INSERT audit record for every bulk-loaded enrollment and return the new records."""
    revision = Revision.of(spark, database, output)
    enrollments = get_distinct_enrollments(revision, "student_id", "offering_id")
    records = record_writes(
        revision, enrollments, INSERT, ["enrollment_id"], changed_by, loaded_at
    )
    revision.publish()
    return records


def repair_audit_trail(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    changed_by: str = ACCOUNT,
    repaired_at: datetime = LOADED_AT,
) -> DataFrame:
    """Reconcile the audit trail with the enrollment table and return the appended records.

    Appends an INSERT for each enrollment that is unaudited or recorded as deleted, an UPDATE if its ids
    differ, and a DELETE if it no longer exists. Existing records are not modified. Each repair uses the
    later of ``repaired_at`` and the timestamp of the record it corrects, which makes the job idempotent.
    """
    revision = Revision.of(spark, database, output)
    action_conditions = {DELETE: F.isnull("stored"), UPDATE: ~F.col("deleted")}
    ids = F.coalesce("stored", F.struct("student_id", "offering_id"))
    repairs = find_discrepancies(revision).select(
        "enrollment_id",
        *(ids[column].alias(column) for column in ("student_id", "offering_id")),
        first_matching_label(action_conditions, otherwise=INSERT).alias("action"),
        F.greatest("action_date", timestamp_ntz_literal(repaired_at)).alias(
            "requested_at"
        ),
    )
    records = record_writes(
        revision, materialize(repairs), F.col("action"), ["enrollment_id"], changed_by
    )
    revision.publish()
    return records
