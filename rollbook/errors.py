"""User-facing exceptions. The CLI reports them without a traceback."""


class RollbookError(Exception):
    """Base class for job failures that an operator can act on."""


class UsageError(RollbookError, ValueError):
    """An argument or session setting is invalid for the job."""


class MissingTableError(RollbookError, KeyError):
    """A table that the job reads is missing from the database."""


class SchemaMismatchError(RollbookError):
    """A file is missing a declared column or stores it with a different type."""


class LoadAbortedError(RollbookError):
    """A load configured to abort on errors rejected some rows. The rows are quarantined."""


class BrokenRules(RollbookError):
    """A strict check found rows that violate a declared rule."""


class DuplicateIdError(RollbookError):
    """A reused request number would create an enrollment with an id that already exists."""
