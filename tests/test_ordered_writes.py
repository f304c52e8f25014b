"""Test jobs with order-dependent requests against a serial reference implementation."""

from datetime import date
from random import Random

import pytest

from rollbook.integrity.summary import check_database
from rollbook.plans.sizing import GROUP_ROWS_SETTING
from rollbook.schema import TABLES
from rollbook.sources.database import Database
from rollbook.writes.loads import load_database
from rollbook.writes.registration import registration_replay
from rollbook.writes.students import insert_students_atomic
from tests.support import serial
from tests.support.tables import (
    index_by_key,
    make_request,
    change,
    read_database,
    values,
)


def get_column_names(table):
    return " ".join(TABLES[table].columns)


def get_latest_audit_records(database, count):
    """Return the last `count` audit records in ID order, without IDs, and assert that the IDs are consecutive."""
    audit_records = values(
        database["enrollment_audit"], f"audit_id {serial.AUDIT_COLUMNS}"
    )
    latest_records = audit_records[len(audit_records) - count :]
    next_id = audit_records[-1][0] + 1
    assert [record[0] for record in latest_records] == list(
        range(next_id - count, next_id)
    )
    return [record[1:] for record in latest_records]


def assert_registration_is_serial(spark, folder, output):
    before = read_database(folder)
    outcomes, enrollments, audit_records = serial.replay_registration(before)
    result_df = registration_replay(spark, folder, output)
    assert values(result_df) == sorted(
        (*key, outcome) for key, outcome in outcomes.items()
    )
    after = Database(spark, output)
    assert values(after["enrollment"]) == values(
        enrollments, get_column_names("enrollment")
    )
    assert after["enrollment_audit"].count() == len(before["enrollment_audit"]) + len(
        audit_records
    )
    assert get_latest_audit_records(after, len(audit_records)) == audit_records
    return outcomes


def test_registration_matches_serial_replay_on_messy_data(
    spark, messy, output, any_group_size
):
    outcomes = assert_registration_is_serial(spark, messy, output)
    assert len({(kind, outcome) for (kind, _), outcome in outcomes.items()}) == 11


@pytest.mark.parametrize(
    ("capacity", "students", "drop_rate"), [(1, 3, 1.0), (12, 150, 0.4), (20, 25, 0.7)]
)
def test_registration_matches_serial_replay_for_hot_offering(
    spark, campus, output, configure, capacity, students, drop_rate
):
    configure({GROUP_ROWS_SETTING: 200})
    rng = Random(capacity)
    requests = [
        make_request(seq, student_id=f"B{rng.randrange(students)}", offering_id="HOT")
        for seq in range(0, 500, 2)
    ]
    drops = {
        request["request_seq"]
        + rng.randint(-2, 60): f"ENR{request['request_seq']:012d}"
        for request in requests
        if rng.random() < drop_rate
    }
    drops |= {9: "H0", 41: "H1"}
    folder = campus(
        student=[{"student_id": f"B{i}"} for i in range(students)],
        course_offering=[{"offering_id": "HOT", "max_capacity": capacity}],
        enrollment=[
            {"enrollment_id": f"H{i}", "student_id": "B0", "offering_id": "HOT"}
            for i in range(2)
        ],
        enroll_requests=requests,
        change_requests=[
            change(seq, "DELETE", "enrollment", key) for seq, key in drops.items()
        ],
    )
    assert_registration_is_serial(spark, folder, output)


def make_student_insert(request_seq, statement, student_id, email, **other):
    fields = {"first_name": "Ny", "last_name": "Ulm", "dept_id": "ART"} | other
    return change(
        request_seq,
        "INSERT",
        "student",
        statement=statement,
        student_id=student_id,
        email=email,
        **fields,
    )


def assert_inserts_are_serial(spark, folder, output):
    before = read_database(folder)
    outcomes, inserted_rows = serial.replay_student_inserts(before)
    assert (
        index_by_key(
            insert_students_atomic(spark, folder, output), "statement_id", "outcome"
        )
        == outcomes
    )
    assert values(Database(spark, output)["student"]) == values(
        before["student"] + inserted_rows, get_column_names("student")
    )
    return outcomes


def test_student_insert_outcomes_alternate_along_conflict_chain(
    spark, campus, output, any_group_size
):
    requests = [
        make_student_insert(
            2 * statement + offset,
            statement,
            f"N{statement + offset}",
            f"n{statement}.{offset}@campus.example",
        )
        for statement in range(60)
        for offset in range(2)
    ]
    outcomes = assert_inserts_are_serial(
        spark, campus(change_requests=requests), output
    )
    assert [outcomes[statement] for statement in range(60)] == [
        "stored",
        "duplicate",
    ] * 30


def test_student_inserts_with_random_conflicts_match_serial_replay(
    spark, campus, output, any_group_size
):
    rng = Random(4)
    # Synthetic bad values, one for each kind of error that invalidates a statement.
    invalid_fields = [
        {"dob": "2004-02-30"},
        {"dept_id": "NONE"},
        {"first_name": None},
        {"phone": "1" * 16},
    ]
    rejected_emails = ["zoe", "ADA@campus.example"]
    requests = [
        make_student_insert(
            seq,
            rng.randrange(120),
            rng.choice([f"S{rng.randrange(150)}"] * 30 + [None]),
            rng.choice(
                [f"{rng.choice(['zoe', 'ZOË'])}{rng.randrange(150)}@x.y"] * 30
                + rejected_emails
            ),
            **rng.choice(invalid_fields + [{}] * 60),
        )
        for seq in range(200)
    ]
    outcomes = assert_inserts_are_serial(
        spark, campus(change_requests=requests), output
    )
    assert set(outcomes.values()) == {"stored", "duplicate", "invalid"}


def test_student_inserts_reject_retries_and_duplicate_emails(
    spark, campus, output, any_group_size
):
    retried_inserts = [
        make_student_insert(100 * attempt + i, attempt, f"N{i}", f"n{i}@campus.example")
        for attempt in range(3)
        for i in range(40)
    ]
    same_email_inserts = [
        make_student_insert(seq, seq, f"N{seq - 262}", "desk@campus.example")
        for seq in range(300, 340)
    ]
    outcomes = assert_inserts_are_serial(
        spark, campus(change_requests=retried_inserts + same_email_inserts), output
    )
    assert [
        statement for statement, outcome in outcomes.items() if outcome == "stored"
    ] == [0, 302]
