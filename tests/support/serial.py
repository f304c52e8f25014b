"""Brute-force reference implementations that apply requests serially to lists of rows, sharing no logic with the jobs."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime
from operator import itemgetter

from rollbook.schema import RECORD_TABLES, TABLES, Field, Table, get_referencing_fields
from tests.support.tables import Campus, Rows

GRADE_SCALE = "a a- b+ b b- c+ c c- d+ d f i w".split()
AUDIT_COLUMNS = "enrollment_id student_id offering_id action_type action_date"

by_request_seq = itemgetter("request_seq")


class Refused(Exception):
    """Raised when a write violates a constraint."""


def fold_case_and_accents(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(char)
    )


def is_malformed_email(email: str | None) -> bool:
    return email is not None and not re.search(r"@.*\.", email, re.DOTALL)


def get_assignments(request: dict) -> dict:
    return {
        entry["column_name"]: entry["raw_value"]
        for entry in request["assignments"] or []
    }


def group_by_statement(requests: Rows) -> list[Rows]:
    grouped = defaultdict(list)
    for request in sorted(requests, key=by_request_seq):
        grouped[request["statement_id"]].append(request)
    return list(grouped.values())


def filter_changes(tables: Campus, table: str, action: str) -> Rows:
    return [
        row
        for row in tables["change_requests"]
        if (row["table_name"], row["action_type"]) == (table, action)
    ]


def make_audit_record(enrollment: dict, action: str, request: dict) -> tuple:
    return (
        *itemgetter("enrollment_id", "student_id", "offering_id")(enrollment),
        action,
        request["requested_at"],
    )


def parse_field_value(raw_value: str | None, field: Field):
    """Parse a raw string as the field's type, raising ``Refused`` if it is invalid for the field."""
    if raw_value is None:
        if field.required:
            raise Refused
        return None
    try:
        if field.type == "date" and re.fullmatch(
            r"\d{4}-\d\d-\d\d", raw_value, re.ASCII
        ):
            return date.fromisoformat(raw_value)
        if field.type == "timestamp_ntz":
            return datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S")
        if field.labels:
            return field.labels[
                [label.lower() for label in field.labels].index(
                    fold_case_and_accents(raw_value)
                )
            ]
    except ValueError as error:
        raise Refused from error
    if field.type in ("int", "bigint") and re.fullmatch(
        r"[+-]?\d+", raw_value, re.ASCII
    ):
        bound = 2**31 if field.type == "int" else 2**63
        if -bound <= int(raw_value) < bound:
            return int(raw_value)
    if (
        field.type == "string"
        and len(raw_value.encode() if field.octets else raw_value) <= field.max_size
    ):
        return raw_value
    raise Refused


def replay_registration(tables: Campus) -> tuple[dict, Rows, list[tuple]]:
    """Replay enroll, grade and drop requests. Return the outcomes, final enrollments and new audit records."""
    student_ids = {row["student_id"] for row in tables["student"]} - {None}
    capacities = {
        row["offering_id"]: row["max_capacity"] for row in tables["course_offering"]
    }
    ids_with_attendance = {row["enrollment_id"] for row in tables["attendance"]}
    enrollments = {row["enrollment_id"]: dict(row) for row in tables["enrollment"]}
    audit_records = []

    def enroll(request: dict) -> str:
        student_id = request["student_id"]
        offering_id = request["offering_id"]
        enrolled_students = [
            row["student_id"]
            for row in enrollments.values()
            if row["offering_id"] == offering_id
        ]
        if student_id not in student_ids:
            return "no_student"
        if offering_id not in capacities:
            return "no_offering"
        if student_id in enrolled_students:
            return "duplicate"
        if (
            capacities[offering_id] is not None
            and len(enrolled_students) >= capacities[offering_id]
        ):
            return "full"
        row = (
            f"ENR{request['request_seq']:012d}",
            student_id,
            offering_id,
            request["requested_at"].date(),
            None,
            "Active",
        )
        enrollments[row[0]] = dict(zip(TABLES["enrollment"].columns, row))
        audit_records.append(make_audit_record(enrollments[row[0]], "INSERT", request))
        return "ok"

    def grade(request: dict) -> str:
        if request["enrollment_id"] not in enrollments:
            return "not_found"
        if fold_case_and_accents(request["grade"]) not in GRADE_SCALE:
            return "invalid"
        enrollments[request["enrollment_id"]]["grade"] = request["grade"]
        audit_records.append(
            make_audit_record(enrollments[request["enrollment_id"]], "UPDATE", request)
        )
        return "ok"

    def delete(request: dict) -> str:
        if request["row_key"] not in enrollments:
            return "not_found"
        if request["row_key"] in ids_with_attendance:
            return "blocked"
        audit_records.append(
            make_audit_record(enrollments.pop(request["row_key"]), "DELETE", request)
        )
        return "ok"

    drop_requests = filter_changes(tables, "enrollment", "DELETE")
    requests_by_handler = {
        enroll: tables["enroll_requests"],
        grade: tables["grade_requests"],
        delete: drop_requests,
    }
    calls = [
        (handler, request)
        for handler, requests in requests_by_handler.items()
        for request in requests
    ]
    calls.sort(key=lambda call: by_request_seq(call[1]))
    outcomes = {
        (handler.__name__, request["request_seq"]): handler(request)
        for handler, request in calls
    }
    return outcomes, list(enrollments.values()), audit_records


def replay_student_inserts(tables: Campus) -> tuple[dict, Rows]:
    """Replay student inserts. Return each statement's outcome and the inserted rows."""
    dept_ids = {row["dept_id"] for row in tables["department"]}
    outcomes, inserted_rows = {}, []

    def get_unique_keys(students: Rows) -> list[tuple]:
        return [
            key
            for row in students
            for key in (
                ("id", row["student_id"]),
                ("email", fold_case_and_accents(row["email"])),
            )
        ]

    def parse_student(request: dict) -> dict:
        assignments = get_assignments(request)
        row = {
            field.name: parse_field_value(assignments.get(field.name), field)
            for field in TABLES["student"].fields
        }
        if (
            row["student_id"] is None
            or row["dept_id"] not in dept_ids
            or is_malformed_email(row["email"])
        ):
            raise Refused
        return row

    for statement in group_by_statement(filter_changes(tables, "student", "INSERT")):
        try:
            rows = [parse_student(request) for request in statement]
        except Refused:
            outcome = "invalid"
        else:
            is_unique = len(
                set(get_unique_keys(rows))
                - set(get_unique_keys(tables["student"] + inserted_rows))
            ) == 2 * len(rows)
            outcome = "stored" if is_unique else "duplicate"
            inserted_rows += rows if is_unique else []
        outcomes[statement[0]["statement_id"]] = outcome
    return outcomes, inserted_rows


def replay_changes(tables: Campus) -> tuple[dict, Campus, list[tuple]]:
    """Replay all change requests. Return each request's outcome, the final tables and the new audit records."""
    db = _SerialDatabase(tables)
    for statement in group_by_statement(tables["change_requests"]):
        db.change(statement)
    return (
        {seq: outcome for (_, seq), outcome in db.outcomes.items()},
        db.tables,
        db.trail,
    )


def replay_deliveries(tables: Campus) -> tuple[dict, Campus, list[tuple]]:
    """Replay enroll, grade and change requests together. Outcomes are keyed by request type and sequence number."""
    db = _SerialDatabase(tables)
    transactions = [(db.enroll, [request]) for request in tables["enroll_requests"]]
    transactions += [(db.grade, [request]) for request in tables["grade_requests"]]
    transactions += [
        (db.change, statement)
        for statement in group_by_statement(tables["change_requests"])
    ]
    for handler, requests in sorted(
        transactions,
        key=lambda txn: (
            max(row["delivery_no"] for row in txn[1]),
            by_request_seq(txn[1][0]),
        ),
    ):
        handler(requests)
    return db.outcomes, db.tables, db.trail


class _SerialDatabase:
    """In-memory database that executes one statement or procedure call at a time."""

    def __init__(self, tables: Campus) -> None:
        self.tables = {table.name: tables[table.name] for table in RECORD_TABLES}
        self.outcomes = {}
        self.trail = []
        self.last_ids = {}
        for table in (table for table in RECORD_TABLES if table.fields[0].generated):
            requested_rows = [
                _get_validated_values(request) or {}
                for request in tables["change_requests"]
                if request["table_name"] == table.name
            ]
            self.last_ids[table.name] = max(
                {row.get(table.key) for row in tables[table.name] + requested_rows}
                - {None},
                default=0,
            )

    def change(self, statement: Rows) -> None:
        staged_tables = dict(self.tables)
        affected_rows = []
        for request in list(map(self._with_id, statement)):
            try:
                affected_rows.append(_apply_write(staged_tables, request))
            except Refused:
                self.outcomes |= {
                    ("change", other["request_seq"]): "aborted" for other in statement
                }
                self.outcomes["change", request["request_seq"]] = "refused"
                return
        self.tables = staged_tables
        for request, row in zip(statement, affected_rows):
            self.outcomes["change", request["request_seq"]] = (
                "applied" if row else "not_found"
            )
            if row and request["table_name"] == "enrollment":
                self.trail.append(
                    make_audit_record(row, request["action_type"], request)
                )

    def enroll(self, requests: Rows) -> None:
        (request,), enrollments = requests, self.tables["enrollment"]
        new_row = {
            "enrollment_id": f"ENR{request['request_seq']:012d}",
            "enrollment_date": request["requested_at"].date(),
        }
        new_row |= {
            "student_id": request["student_id"],
            "offering_id": request["offering_id"],
            "grade": None,
            "status": "Active",
        }
        capacities = {
            row["offering_id"]: row["max_capacity"]
            for row in self.tables["course_offering"]
        }
        enrolled_students = {
            row["enrollment_id"]: row["student_id"]
            for row in enrollments
            if row["offering_id"] == new_row["offering_id"]
        }
        violations = {
            "no_student": new_row["student_id"]
            not in {row["student_id"] for row in self.tables["student"]} - {None},
            "no_offering": new_row["offering_id"] not in capacities,
            "duplicate": new_row["student_id"] in enrolled_students.values(),
            "full": capacities.get(new_row["offering_id"]) is not None
            and len(enrolled_students) >= capacities[new_row["offering_id"]],
            "id_taken": any(
                row["enrollment_id"] == new_row["enrollment_id"] for row in enrollments
            ),
        }
        self.outcomes["enroll", request["request_seq"]] = next(
            filter(violations.get, violations), "ok"
        )
        if not any(violations.values()):
            self.tables["enrollment"] = [*enrollments, new_row]
            self.trail.append(make_audit_record(new_row, "INSERT", request))

    def grade(self, requests: Rows) -> None:
        (request,), enrollments = requests, self.tables["enrollment"]
        matches = [
            row
            for row in enrollments
            if row["enrollment_id"] == request["enrollment_id"]
        ]
        is_valid = (
            fold_case_and_accents(request["grade"])
            in "a a- b+ b b- c+ c c- d+ d f i w".split()
        )
        self.outcomes["grade", request["request_seq"]] = (
            "not_found" if not matches else "ok" if is_valid else "invalid"
        )
        if matches and is_valid:
            self.tables["enrollment"] = [
                row | {"grade": request["grade"]} if row in matches else row
                for row in enrollments
            ]
            self.trail.append(make_audit_record(matches[0], "UPDATE", request))

    def _with_id(self, request: dict) -> dict:
        table_name = request["table_name"]
        values = (
            _get_validated_values(request)
            if request["table_name"] in self.last_ids
            else None
        )
        if (
            request["action_type"] != "INSERT"
            or values is None
            or values[TABLES[table_name].key] is not None
        ):
            return request
        self.last_ids[table_name] += 1
        id_assignment = {
            "column_name": TABLES[table_name].key,
            "raw_value": str(self.last_ids[table_name]),
        }
        return request | {
            "assignments": [*(request["assignments"] or []), id_assignment]
        }


def _get_validated_values(request: dict) -> dict | None:
    """Return the parsed values of an insert or update, or None for other actions or if field validation fails."""
    table, assignments = TABLES[request["table_name"]], get_assignments(request)
    if request["action_type"] == "INSERT":
        assignments = {
            field.name: field.default for field in table.fields
        } | assignments
    try:
        values = {
            field.name: parse_field_value(assignments[field.name], field)
            for field in table.fields
            if field.name in assignments
        }
    except Refused:
        return None
    return values if request["action_type"] in ("INSERT", "UPDATE") else None


def _apply_write(tables: Campus, request: dict) -> dict | None:
    action = request["action_type"]
    if request["table_name"] not in tables or action not in (
        "INSERT",
        "UPDATE",
        "DELETE",
    ):
        raise Refused
    table, assignments = TABLES[request["table_name"]], get_assignments(request)
    rows = tables[table.name]
    if action == "INSERT":
        target_rows, assignments = [dict.fromkeys(table.columns)], {
            field.name: field.default for field in table.fields
        } | assignments
    else:
        target_rows = [
            row
            for row in rows
            if row[table.key] is not None and str(row[table.key]) == request["row_key"]
        ]
        rows = [row for row in rows if row not in target_rows]
    if not target_rows:
        return None
    constrained_columns = [
        *(column for key in table.unique.values() for column in key),
        *(field.name for field in table.references),
    ]
    if (
        len({_normalized_key(table, row, constrained_columns) for row in target_rows})
        > 1
    ):
        raise Refused

    old_row = target_rows[0]
    new_row = None
    changed_rows = []
    if action != "DELETE":
        values = {
            field.name: parse_field_value(assignments[field.name], field)
            for field in table.fields
            if field.name in assignments
        }
        if values.get(table.key, "") is None and not (
            action == "INSERT" and table.fields[0].generated
        ):
            raise Refused
        if values.get("credits", 1) <= 0:
            raise Refused
        changed_rows = [row | values for row in target_rows]
        new_row = changed_rows[0]
        _check_row(tables, table, rows, old_row, new_row)
    if action != "INSERT" and (
        new_row is None or new_row[table.key] != old_row[table.key]
    ):
        if any(
            row[field.name] == old_row[table.key]
            for child, field in get_referencing_fields(table)
            for row in tables[child.name]
        ):
            raise Refused
    tables[table.name] = rows + changed_rows
    return new_row or old_row


def _normalized_key(table: Table, row: dict, columns) -> tuple:
    return tuple(
        fold_case_and_accents(row[column]) if table[column].loose else row[column]
        for column in columns
    )


def _check_row(
    tables: Campus, table: Table, other_rows: Rows, old_row: dict, new_row: dict
) -> None:
    if table.name == "student" and is_malformed_email(new_row["email"]):
        raise Refused
    if (
        new_row.get("start_date")
        and new_row.get("end_date")
        and new_row["end_date"] <= new_row["start_date"]
    ):
        raise Refused
    for columns in [[table.key], *table.unique.values()]:
        key = _normalized_key(table, new_row, columns)
        is_new_key = None not in key and key != _normalized_key(table, old_row, columns)
        if is_new_key and any(
            _normalized_key(table, row, columns) == key for row in other_rows
        ):
            raise Refused
    for field in table.references:
        parent_keys = {row[TABLES[field.parent].key] for row in tables[field.parent]}
        if (
            new_row[field.name] != old_row[field.name]
            and new_row[field.name] not in parent_keys
        ):
            raise Refused
