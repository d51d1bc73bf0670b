"""Exceptions raised by jobs. Messages include table names, column names and counts, never data values."""


class SaltveilError(Exception):
    """Base class for all errors that the library raises explicitly."""


class PolicyError(SaltveilError):
    """A masking policy is unsafe or inconsistent."""


class SchemaDriftError(SaltveilError):
    """A table is missing columns required by its spec or policy."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks the columns: {', '.join(columns)}")
        self.table = table
        self.columns = columns


class ConstraintViolationError(SaltveilError):
    """Rows violate a NOT NULL, primary key or foreign key constraint."""


class AuditFailedError(SaltveilError):
    """Masked tables did not pass their audit."""


class StorageError(SaltveilError):
    """A storage location cannot be used for the requested operation."""


class WriteConflictError(StorageError):
    """A concurrent job modified the same table first. Nothing was committed, so the job can be retried."""


class StatementNotAllowedError(SaltveilError):
    """An analyst's SQL statement accesses data outside the curated tables."""
