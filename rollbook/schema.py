"""Table schemas: columns, types and constraints.

Parquet does not enforce these constraints, so stored rows may violate any of them. Readers use only
the column names and types; the remaining metadata drives validation, loads and writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Expected values of the status and action columns.
ACTIVE = "Active"
ATTENDANCE_STATUSES = ("Present", "Absent", "Late")
INSERT, UPDATE, DELETE = ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Maximum size of a free-text column, in UTF-8 bytes.
TEXT_BYTES = 65_535


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        chars: Maximum length in code points.
        octets: Maximum length in UTF-8 bytes.
        required: Whether the column is NOT NULL. Primary keys are always required.
        parent: The referenced table, if the column is a foreign key.
        loose: Whether comparisons are case- and accent-insensitive. Never true for ids.
        labels: The allowed values, if the column is an enum.
        default: The value used when an insert omits the column.
        generated: Whether the writing job assigns auto-increment values to new rows.
    """

    name: str
    type: str = "string"
    chars: int | None = None
    octets: int | None = None
    required: bool = False
    parent: str | None = None
    loose: bool = False
    labels: tuple[str, ...] = ()
    default: str | None = None
    generated: bool = False

    @property
    def max_size(self) -> int | None:
        """The maximum length in code points or bytes, as declared, or None if unbounded."""
        return self.chars or self.octets


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    Attributes:
        unique: Unique constraints, as a mapping from constraint name to columns.
        ascending: A pair of columns where the second must be greater than the first.
    """

    name: str
    fields: tuple[Field, ...]
    unique: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ascending: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [column.name for column in self.fields]

    @property
    def references(self) -> list[Field]:
        """The foreign key fields."""
        return [column for column in self.fields if column.parent]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)


DEPARTMENT = Table(
    "department",
    (
        Field("dept_id", chars=5),
        Field("dept_name", chars=50, required=True, loose=True),
        Field("hod_name", chars=100),
        Field("office_location", chars=50),
        Field("contact_phone", chars=15),
        Field("established_date", "date"),
    ),
    unique={"dept_name": ("dept_name",)},
)

SEMESTER = Table(
    "semester",
    (
        Field("semester_id", chars=10),
        Field("semester_name", chars=20, required=True),
        Field("start_date", "date", required=True),
        Field("end_date", "date", required=True),
    ),
    ascending=("start_date", "end_date"),
)

FACULTY = Table(
    "faculty",
    (
        Field("faculty_id", chars=10),
        Field("first_name", chars=50, required=True),
        Field("last_name", chars=50, required=True),
        Field("dept_id", chars=5, required=True, parent="department"),
        Field("email", chars=100, required=True, loose=True),
        Field("phone", chars=15),
        Field("hire_date", "date"),
        Field("specialization", chars=100),
    ),
    unique={"email": ("email",)},
)

STUDENT = Table(
    "student",
    (
        Field("student_id", chars=10),
        Field("first_name", chars=50, required=True),
        Field("last_name", chars=50, required=True),
        Field("dept_id", chars=5, required=True, parent="department"),
        Field("email", chars=100, required=True, loose=True),
        Field("phone", chars=15),
        Field("dob", "date"),
        Field("address", octets=TEXT_BYTES),
        Field("enrollment_date", "date"),
    ),
    unique={"email": ("email",)},
)

COURSE = Table(
    "course",
    (
        Field("course_id", chars=10),
        Field("course_title", chars=100, required=True),
        Field("dept_id", chars=5, required=True, parent="department"),
        Field("credits", "int", required=True),
        Field("description", octets=TEXT_BYTES),
    ),
)

COURSE_OFFERING = Table(
    "course_offering",
    (
        Field("offering_id", chars=15),
        Field("course_id", chars=10, required=True, parent="course"),
        Field("semester_id", chars=10, required=True, parent="semester"),
        Field("faculty_id", chars=10, required=True, parent="faculty"),
        Field("classroom", chars=20),
        Field("schedule", chars=50),
        Field("max_capacity", "int"),
    ),
    unique={"unique_offering": ("course_id", "semester_id", "faculty_id")},
)

ENROLLMENT = Table(
    "enrollment",
    (
        Field("enrollment_id", chars=15),
        Field("student_id", chars=10, required=True, parent="student"),
        Field("offering_id", chars=15, required=True, parent="course_offering"),
        Field("enrollment_date", "date", required=True),
        Field("grade", chars=2),
        Field("status", chars=20, default=ACTIVE),
    ),
    unique={"unique_enrollment": ("student_id", "offering_id")},
)

ATTENDANCE = Table(
    "attendance",
    (
        Field("attendance_id", "bigint", generated=True),
        Field("enrollment_id", chars=15, required=True, parent="enrollment"),
        Field("attendance_date", "date", required=True),
        Field("status", required=True, labels=ATTENDANCE_STATUSES),
    ),
    unique={"unique_attendance": ("enrollment_id", "attendance_date")},
)

# The audit table has no foreign keys, so history is retained after a delete.
ENROLLMENT_AUDIT = Table(
    "enrollment_audit",
    (
        Field("audit_id", "bigint", generated=True),
        Field("enrollment_id", chars=15),
        Field("student_id", chars=10),
        Field("offering_id", chars=15),
        Field("action_type", chars=10),
        Field("action_date", "timestamp_ntz"),
        Field("changed_by", chars=50),
    ),
)


def _build_request_table(name: str, *payload_fields: Field) -> Table:
    """Define a request table with a sequence number, the payload fields and arrival metadata."""
    arrival_fields = (
        Field("requested_at", "timestamp_ntz"),
        Field("delivery_no", "int"),
    )
    return Table(
        name, (Field("request_seq", "bigint"), *payload_fields, *arrival_fields)
    )


ENROLL_REQUESTS = _build_request_table(
    "enroll_requests", Field("student_id"), Field("offering_id")
)
GRADE_REQUESTS = _build_request_table(
    "grade_requests", Field("enrollment_id"), Field("grade")
)
CHANGE_REQUESTS = _build_request_table(
    "change_requests",
    Field("statement_id", "bigint"),
    Field("table_name"),
    Field("action_type"),
    Field("row_key"),
    Field("assignments", "array<struct<column_name:string,raw_value:string>>"),
)

# In dependency order: parent tables come before the tables that reference them.
RECORD_TABLES = (
    DEPARTMENT,
    SEMESTER,
    FACULTY,
    STUDENT,
    COURSE,
    COURSE_OFFERING,
    ENROLLMENT,
    ATTENDANCE,
    ENROLLMENT_AUDIT,
)
REQUEST_TABLES = (ENROLL_REQUESTS, GRADE_REQUESTS, CHANGE_REQUESTS)
TABLES = {table.name: table for table in RECORD_TABLES + REQUEST_TABLES}


def get_referencing_fields(parent: Table) -> list[tuple[Table, Field]]:
    """Return the table and field of every foreign key that references ``parent``."""
    return [
        (table, column)
        for table in RECORD_TABLES
        for column in table.references
        if column.parent == parent.name
    ]
