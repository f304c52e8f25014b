"""Default values for job parameters.

When called as functions, jobs default to fixed timestamps and a fixed account so that reruns are
deterministic. The CLI and ``process_deliveries`` use the current time and user instead.
"""

import getpass
from datetime import date, datetime

# The as-of date for reports.
AS_OF = date(2025, 1, 15)

# The audit timestamp for bulk loads, whose rows have no timestamp of their own.
LOADED_AT = datetime(2025, 1, 15, 12)

# The account recorded in the audit trail.
ACCOUNT = "registrar"


def now() -> datetime:
    """Return the current local time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)


def current_account() -> str:
    """Return the login name of the user running the job."""
    return getpass.getuser()
