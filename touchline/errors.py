"""Exception types that callers can handle individually."""

from __future__ import annotations


class TouchlineError(Exception):
    """Base class for all library exceptions."""


class MissingColumnsError(TouchlineError):
    """An input table is missing required columns."""


class KeyConstraintError(TouchlineError):
    """A key violates a not-null or uniqueness constraint."""


class DataQualityError(TouchlineError):
    """A table failed data tests that it must pass before it is published."""


class RowLossError(TouchlineError):
    """Rows were dropped by a step that must preserve them all."""


class AlreadyRunningError(TouchlineError):
    """Another writer holds the lease on a table or a run."""


class FileOverwrittenError(TouchlineError):
    """A file already ingested by a stream was overwritten, so its new content would be skipped."""


class SchemaMismatchError(TouchlineError):
    """The columns or types of an incremental load do not match the stored table's schema."""

    def __init__(self, column: str, stored_type: str | None, incoming_type: str | None):
        super().__init__(
            f"column {column} is {stored_type or 'absent'} in the stored table but "
            f"{incoming_type or 'absent'} in the load; run a full refresh to accept the change"
        )
        self.column = column
