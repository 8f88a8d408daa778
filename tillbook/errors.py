"""Exceptions raised when a job rejects its input or fails a check."""


class TillbookError(Exception):
    """Base class for all errors raised explicitly by the library."""


class SchemaMismatch(TillbookError):
    """A declared column is missing from the stored data or has a different type."""


class ConcurrentPublish(TillbookError):
    """Another job published to the table first. Nothing was changed; retry the job."""


class CountMismatch(TillbookError):
    """The row count read back after a write is not the expected count. Nothing was published."""


class LoadRejectedError(TillbookError):
    """A data quality rule rejected a load. `status` is the code shown in load reports."""

    status: str


class GateFailed(LoadRejectedError):
    """The batch is empty, or has a null dimension key or a duplicate sale key."""

    status = "GATE_FAILED"


class KeyViolation(LoadRejectedError):
    """A unique key is null, is duplicated or already exists."""

    status = "KEY_VIOLATION"


class AuditFailed(LoadRejectedError):
    """Production failed the quality gate after a load. The load is not rolled back."""

    status = "AUDIT_FAILED"
