"""Two small test databases. All names, addresses and corrupted values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from rollbook.schema import RECORD_TABLES, TABLES
from tests.support.tables import FIRST_REQUEST_TIME, Campus, make_request, make_rows


def make_clean_campus() -> Campus:
    """Build a valid database small enough to compute expected results by hand.

    Economics has a student but no faculty or courses. S1 has two enrollments and S4 has none.
    GEO1 is offered but has no enrollments, and ART9 is never offered.
    """
    return {
        "department": make_rows(
            "dept_id dept_name",
            ("ART", "Arts"),
            ("GEO", "Geology"),
            ("ECO", "Economics"),
        ),
        "semester": make_rows(
            "semester_id semester_name start_date end_date",
            ("AUT2024", "Autumn 2024", date(2024, 9, 2), date(2024, 12, 14)),
            ("SPR2025", "Spring 2025", date(2025, 2, 3), date(2025, 5, 17)),
        ),
        "faculty": make_rows(
            "faculty_id first_name last_name dept_id email",
            ("T1", "Ona", "Vell", "ART", "ona@campus.example"),
            ("T2", "Pim", "Dorr", "ART", "pim@campus.example"),
            ("T3", "Ruk", "Sael", "GEO", "ruk@campus.example"),
        ),
        "student": make_rows(
            "student_id first_name last_name dept_id email",
            ("S1", "Ada", "Brin", "ART", "ada@campus.example"),
            ("S2", "Bo", "Cael", "GEO", "bo@campus.example"),
            ("S3", "Cy", "Dunn", "GEO", "cy@campus.example"),
            ("S4", "Di", "Eske", "ECO", "di@campus.example"),
        ),
        "course": make_rows(
            "course_id course_title dept_id credits",
            ("ART1", "Drawing", "ART", 4),
            ("ART2", "Etching", "ART", 2),
            ("ART9", "Drawing", "ART", 1),
            ("GEO1", "Minerals", "GEO", 3),
        ),
        "course_offering": make_rows(
            "offering_id course_id semester_id faculty_id schedule max_capacity",
            ("O1", "ART1", "AUT2024", "T1", "Mon/Wed 10:00-11:30", 3),
            ("O2", "ART2", "SPR2025", "T1", "Tue 14:00-15:30", 2),
            ("O3", "ART1", "SPR2025", "T1", "Fri 09:00-10:00", None),
            ("O4", "GEO1", "SPR2025", "T3", "Tue 15:00-16:00", 0),
        ),
        "enrollment": make_rows(
            "enrollment_id student_id offering_id enrollment_date grade status",
            ("E1", "S1", "O1", date(2024, 8, 20), "A", "Completed"),
            ("E2", "S1", "O2", date(2025, 1, 2), None, "Active"),
            ("E3", "S2", "O2", date(2025, 1, 3), None, "Active"),
            ("E4", "S3", "O3", date(2025, 1, 3), None, "Active"),
        ),
        "attendance": make_rows(
            "attendance_id enrollment_id attendance_date status",
            (1, "E1", date(2024, 9, 2), "Present"),
            (2, "E1", date(2024, 9, 4), "Late"),
            (5, "E1", date(2024, 9, 9), "Absent"),
        ),
        "enrollment_audit": make_rows(
            "audit_id enrollment_id student_id offering_id action_type action_date changed_by",
            (10, "E1", "S1", "O1", "INSERT", datetime(2024, 8, 20, 9), "portal"),
        ),
    }


_SCHEDULES = [
    *(
        "Mon 09:00-10:00",
        "Mon 10:00-11:00",
        "Mon/Wed 09:30-12:15",
        "Wed/Mon/Mon 09:59-10:01",
        "Sun/Wed 00:00-23:59",
    ),
    *(
        "Mon 10:00-10:00",
        "mon 09:00-10:00",
        "Mon 9:00-10:00",
        "Mon 09:00-24:00",
        "Mon 09:00-10:00\n",
    ),
]
_GRADES = ["A", "a-", "B+", "ç+", "Á", "D", "F", "f", "I", "W", "A+", "B ", "", "PASS"]
_MALFORMED_VALUES = [
    *("", " 7", "+2", "007", "2.5", "99999999999"),
    *("2024-02-30", "2024-1-5", "2024-01-05\n", "0000-01-01", "x" * 101),
]
_START_DATE = date(2023, 9, 25)


class MessyCampus:
    """Generate random tables from small pools of ids and edge-case values to force collisions between rows.

    There are only two invariants: most primary keys are unique, and enrollment or attendance rows that share
    an id are exact duplicates. ``error_rate`` is the probability that a value is null, unknown or malformed.
    """

    SIZES = {
        "department": 4,
        "semester": 5,
        "faculty": 6,
        "student": 30,
        "course": 8,
        "course_offering": 24,
        "enrollment": 200,
        "attendance": 500,
        "enrollment_audit": 500,
    }

    def __init__(self, seed: int, error_rate: float = 0.06, **sizes: int) -> None:
        self.random, self.dirt, self.sizes = (
            Random(seed),
            error_rate,
            self.SIZES | sizes,
        )

    def tables(self, requests: int = 300) -> Campus:
        """Generate the record tables, plus ``requests`` rows for each request type."""
        campus = {table.name: self._stored(table.name) for table in RECORD_TABLES}
        # All three request types use the same sequence numbers, which produces ties across types.
        campus["enroll_requests"] = [
            self._call(
                seq,
                student_id=self._reference("student"),
                offering_id=self._reference("course_offering"),
            )
            for seq in range(requests)
        ]
        campus["grade_requests"] = [
            self._call(
                seq,
                enrollment_id=self._enrollment_id(seq),
                grade=self._maybe(self.random.choice(_GRADES)),
            )
            for seq in range(requests)
        ]
        campus["change_requests"] = [self._change(seq) for seq in range(requests)]
        return campus

    def _maybe(self, value):
        return None if self.random.random() < self.dirt else value

    def _id(self, table: str, index: int):
        return (
            index
            if TABLES[table].fields[0].generated
            else f"{table[:2].upper()}{index}"
        )

    def _reference(self, table: str):
        """Generate a possibly invalid foreign key to the table. A third of all references target one hot key."""
        index = (
            0
            if self.random.random() < 1 / 3
            else self.random.randrange(self.sizes[table] + 2)
        )
        key = self._id(table, index)
        return self._maybe(f"{key} " if self.random.random() < self.dirt else key)

    def _enrollment_id(self, request_seq: int):
        """Pick the id of a stored enrollment, or of one that a nearby request may create."""
        generated_id = f"ENR{max(request_seq + self.random.randint(-25, 3), 0):012d}"
        return self.random.choice([self._reference("enrollment"), generated_id])

    def _value(self, table: str, column: str):
        field = TABLES[table][column]
        choice = self.random.choice
        if field.parent:
            return self._reference(field.parent)
        number = self.random.randrange(60)
        pools = {
            "email": [f"{choice(['zoe', 'Zoë', 'ZOE'])}{number}@campus.example"] * 12
            + ["@.", "a.b@c", "", "a@\n.b"],
            "dept_name": [f"{choice(['Études', 'etudes'])} {number // 4}"],
            "schedule": _SCHEDULES[:5] + _SCHEDULES,
            "grade": _GRADES + [None] * 3,
            "status": (
                ["Present", "LATE", "Absent", "absént", "Absent", " Late", "Excused"]
                if table == "attendance"
                else ["Active", "actíve", "Active ", "", *["Completed"] * 12]
            ),
            "credits": [1, 3, 3, 4, 6, 6, 0, -1],
            "max_capacity": [None, -1, 0, 5, 7, 9, 12, 70],
            "start_date": [date(2023, 1, 2) + timedelta(weeks=18 * (number % 6))],
            "end_date": [date(2023, 7, 3) + timedelta(weeks=10 * (number % 6))],
            "dob": [date(2004, 2, 28), date(2004, 2, 29)],
            "enrollment_date": [date(2021 + number % 4, 8, 1)],
            "action_type": ["INSERT", "UPDATE", "UPDATE", "DELETE", "update"],
            "action_date": [
                datetime(2023, 10, 1) + timedelta(hours=18 * (number - 20))
            ],
            "changed_by": ["portal", "Portal", "clerk"],
            "enrollment_id": [self._reference("enrollment")],
            "student_id": ["ST0", "ST1"],
            "offering_id": ["CO0", "CO0", "CO1", "CO2"],
        }
        default_pool = (
            [_START_DATE + timedelta(number)]
            if field.type == "date"
            else ["Noa", "NÖA", "Йия", "ガイ", "", "Noa "]
        )
        if field.max_size and self.random.random() < self.dirt / 3:
            return "𠀀" * (
                field.max_size // (4 if field.octets else 1) + choice([0, 1])
            )
        return self._maybe(choice(pools.get(column, default_pool)))

    def _row(self, table: str, index: int) -> dict:
        primary_key, *other_columns = TABLES[table].columns
        return {primary_key: self._id(table, index)} | {
            column: self._value(table, column) for column in other_columns
        }

    def _stored(self, table: str) -> list[dict]:
        rows = [self._row(table, index) for index in range(self.sizes[table])]
        num_duplicates = round(len(rows) * self.dirt * 2)
        if table == "student":
            rows += [
                self._row(table, 0) | {"student_id": key}
                for key in ["ST1", None, "ST2", None][:num_duplicates]
            ]
        if table in ("student", "enrollment", "attendance"):
            rows += self.random.choices(rows, k=num_duplicates)
        self.random.shuffle(rows)
        return rows

    def _call(self, request_seq: int, **fields) -> dict:
        requested_at = FIRST_REQUEST_TIME + timedelta(
            minutes=10 * request_seq, seconds=self.random.choice([0, 0, 1])
        )
        return make_request(
            request_seq,
            requested_at=requested_at,
            delivery_no=self.random.randint(1, 12),
            **fields,
        )

    def _change(self, request_seq: int) -> dict:
        choice = self.random.choice
        table = choice([*self.sizes, *["student", "enrollment"] * 3, "attendance"])
        action = choice(["INSERT", "UPDATE", "DELETE"])
        row = self._row(
            table, self.sizes[table] + self.random.randint(-2, self.sizes[table] // 2)
        )
        include_prob = 1 - self.dirt if action == "INSERT" else 0.3
        entries = [
            (column, self._typed(value))
            for column, value in row.items()
            if self.random.random() < include_prob
        ]
        if table == "attendance" and action == "INSERT" and self.random.random() < 0.7:
            entries = [entry for entry in entries if entry[0] != "attendance_id"]
        if entries and self.random.random() < 0.2:
            entries = [
                (choice(entries)[0], "overruled"),
                ("nickname", "ignored"),
                (None, "ignored"),
                *entries,
            ]
        is_enrollment_delete = (table, action) == ("enrollment", "DELETE")
        row_key = (
            self._enrollment_id(request_seq)
            if is_enrollment_delete
            else self._reference(table)
        )
        return self._call(
            request_seq,
            statement_id=request_seq + self.random.choice([0, 0, 0, -2, 1]),
            table_name=table.title() if self.random.random() < self.dirt / 4 else table,
            action_type=(
                action.lower() if self.random.random() < self.dirt / 4 else action
            ),
            row_key=None if action == "INSERT" or row_key is None else str(row_key),
            assignments=[
                {"column_name": name, "raw_value": raw_value}
                for name, raw_value in entries
            ]
            or None,
        )

    def _typed(self, value) -> str | None:
        if self.random.random() < self.dirt / 2:
            return self.random.choice(_MALFORMED_VALUES)
        return None if value is None else str(value)
