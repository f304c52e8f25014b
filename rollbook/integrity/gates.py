"""Dry-run validation that reports which write requests would be rejected, without applying any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import email_error, is_email
from rollbook.functions.values import any_true
from rollbook.operators.ordered import OrderedGroups, nearest_non_null
from rollbook.plans.joins import skew_join, prefilter_by_keys, union_all
from rollbook.schema import (
    DELETE,
    RECORD_TABLES,
    STUDENT,
    UPDATE,
    Table,
    get_referencing_fields,
)
from rollbook.sources.changes import (
    assigned_value,
    assigned_value_sql,
    filter_changes,
    is_assigned,
    is_assigned_sql,
)
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import drop_nulls


def email_gate_insert(spark: SparkSession, database: Source) -> DataFrame:
    """Return every student row with the email validation ``error`` it would get on insert.

    A null email passes this check; the not-null rule rejects it instead.
    """
    return open_tables(spark, database)["student"].select(
        "student_id", "email", email_error("email").alias("error")
    )


def email_gate_update(spark: SparkSession, database: Source) -> DataFrame:
    """Return every student update with the email validation ``error`` for the resulting row.

    If a request omits the email, the current one is validated, so even a phone-only update is rejected
    while that email is malformed. An id with multiple stored emails is evaluated once per email.
    """
    tables = open_tables(spark, database)
    updates = drop_nulls(
        filter_changes(tables["change_requests"], STUDENT, UPDATE), "row_key"
    ).select(
        "request_seq",
        F.col("row_key").alias("student_id"),
        is_assigned("email").alias("sets_email"),
        assigned_value("email").alias("email"),
    )
    valid_email = F.when(is_email("email"), F.col("email"))
    updates = OrderedGroups.of(updates, "student_id", "request_seq").with_preceding(
        changed=nearest_non_null(valid_email)
    )
    stored_emails_df = (
        tables["student"]
        .select("student_id", F.col("email").alias("stored_email"))
        .distinct()
    )
    new_email = F.when(F.col("sets_email"), F.col("email")).otherwise(
        F.coalesce("changed", "stored_email")
    )
    return (
        skew_join(updates.rows, stored_emails_df, "student_id")
        .select(
            "request_seq", "student_id", "stored_email", new_email.alias("new_email")
        )
        .withColumn("error", email_error("new_email"))
    )


def restrict_delete(spark: SparkSession, database: Source) -> DataFrame:
    """Report whether child rows block each requested delete or primary key update of a parent row.

    Each request is evaluated independently against the stored tables. Changes do not cascade.
    """
    tables = open_tables(spark, database)
    parents = [table for table in RECORD_TABLES if get_referencing_fields(table)]
    requests_df = tables["change_requests"].filter(
        any_true(map(_removes_key_sql, parents))
    )

    def select_keys(parent: Table, source_table: Table, column: str) -> DataFrame:
        return tables[source_table.name].selectExpr(
            f"'{parent.name}' AS table_name",
            f"{column} AS row_key",
            f"{source_table is parent} AS is_parent",
        )

    join_keys = ["table_name", "row_key"]
    primary_key_dfs = [select_keys(parent, parent, parent.key) for parent in parents]
    foreign_key_dfs = [
        select_keys(parent, child, field.name)
        for parent in parents
        for child, field in get_referencing_fields(parent)
    ]
    parent_exists = F.bool_or("is_parent")
    key_status_df = (
        prefilter_by_keys(
            union_all(primary_key_dfs + foreign_key_dfs), requests_df, join_keys
        )
        .groupBy(join_keys)
        .agg(
            parent_exists.alias("found"),
            (parent_exists & ~F.bool_and("is_parent")).alias("blocked"),
        )
    )
    result_df = skew_join(requests_df, key_status_df, join_keys, "left").fillna(
        False, ["found", "blocked"]
    )
    return result_df.select(
        "request_seq", "table_name", "action_type", "row_key", "found", "blocked"
    )


def _removes_key_sql(table: Table) -> str:
    """Build a SQL predicate that matches requests to delete a row of the table or change its primary key."""
    changes_key = f"{is_assigned_sql(table.key)} AND {assigned_value_sql(table.key)} IS DISTINCT FROM row_key"
    return f"table_name = '{table.name}' AND (action_type = '{DELETE}' OR action_type = '{UPDATE}' AND {changes_key})"
