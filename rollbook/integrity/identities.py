"""Entity resolution for people registered under multiple student ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import fold, is_email
from rollbook.operators.components import connected_components
from rollbook.plans.joins import skew_join
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import drop_nulls


def duplicate_student_groups(spark: SparkSession, database: Source) -> DataFrame:
    """Find student ids that belong to the same person, with each group's smallest id and size.

    Two ids match if they share a well-formed email, or a name and date of birth, ignoring case
    and accents. Matches are transitive: each group is a connected component.
    """
    students_df = drop_nulls(open_tables(spark, database)["student"], "student_id")
    emails_df = students_df.filter(is_email("email")).select(
        "student_id", fold("email").alias("email")
    )
    name_dob_df = drop_nulls(students_df, "first_name", "last_name", "dob").select(
        "student_id",
        fold("first_name").alias("first_name"),
        fold("last_name").alias("last_name"),
        "dob",
    )
    members_df = connected_components(
        _build_star_edges(emails_df).union(_build_star_edges(name_dob_df))
    ).toDF("student_id", "component")
    groups_df = members_df.groupBy("component").agg(
        F.min("student_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members_df, groups_df, "component").drop("component")


def _build_star_edges(df: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same match key, so the edge count is linear in group size."""
    match_columns = df.columns[1:]
    duplicate_keys_df = (
        df.groupBy(match_columns)
        .agg(
            F.min("student_id").alias("first_id"), F.max("student_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    return skew_join(df, duplicate_keys_df, match_columns).select(
        "student_id", "first_id"
    )
