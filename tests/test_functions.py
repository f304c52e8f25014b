"""Edge-case tests for the column expressions. The malformed strings are synthetic."""

import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook.functions.grades import scale_grade
from rollbook.functions.schedules import with_meeting_times
from rollbook.functions.text import fold, is_email
from rollbook.functions.values import try_parse_sql
from tests.support.tables import index_by_key, make_df, values

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def assert_expression_results(spark, expression, expected):
    input_df = make_df(spark, "text", [(text,) for text in expected])
    assert (
        index_by_key(
            input_df.withColumn("result", expression("text")), "text", "result"
        )
        == expected
    )


def test_fold_normalizes_case_and_accents_but_preserves_whitespace(spark):
    decomposed = unicodedata.normalize("NFD", "Zoë")
    expected = {
        "ZOË": "zoe",
        decomposed: "zoe",
        "İç": "ic",
        "Ёж": "еж",
        "ΟΔΌΣ": "οδοσ",
        "ガパ": "カハ",
        None: None,
    }
    assert_expression_results(
        spark,
        fold,
        expected
        | {text: text for text in ("", " a\n", f"a{NO_BREAK_SPACE}", "𠀀", "한")},
    )


def test_email_validation_is_permissive(spark):
    accepted = ("a@b.c", "@.", "a@@b.c", "a @\n. ")
    rejected = ("a.b@c", "abc", "")
    assert_expression_results(
        spark,
        is_email,
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False) | {None: None},
    )


def test_scale_grade_ignores_case_and_accents(spark):
    assert_expression_results(
        spark,
        scale_grade,
        {"b+": "B+", "ç-": "C-", "Á": "A"}
        | dict.fromkeys(["A+", "D-", "B ", "", None]),
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+2": 2, "0" * 30 + "7": 7, "-2147483648": -(2**31)},
            ["2147483648", "2.0", " 2", "2\n", "", "+", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, [str(2**63), "1e3"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-09 ",
                "2024-02-09T08",
                "0000-00-00",
            ],
        ),
    ],
)
def test_try_parse_requires_exact_format(spark, kind, readable, unreadable):
    assert_expression_results(
        spark,
        lambda column: F.expr(try_parse_sql(column, kind)),
        readable | dict.fromkeys(unreadable),
    )


def test_with_meeting_times_drops_invalid_schedules(spark):
    invalid_schedules = [
        "tue 09:30-10:40",
        "Tue 9:30-10:40",
        "Tue 10:40-09:30",
        "Tue 09:30-24:00",
        "Tue/ 09:30-10:40",
        None,
    ]
    schedules_df = make_df(
        spark,
        "schedule",
        [(text,) for text in ["Sun/Tue/Tue 09:30-10:40", *invalid_schedules]],
    )
    assert values(with_meeting_times(schedules_df), "weekdays starts ends") == [
        (0b1000010, 570, 640)
    ]
