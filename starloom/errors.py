"""Exceptions and warnings raised by warehouse jobs."""

from pyspark.errors import PySparkException


class WarehouseError(Exception):
    """Raised when a job cannot continue. ``code`` is a stable error identifier for logs and alerts."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


class DataRejectedError(WarehouseError):
    """Raised when a table's input has more invalid rows than the load allows."""

    def __init__(self, code: str, message: str, rows_rejected: int):
        super().__init__(code, message)
        self.rows_rejected = rows_rejected


class LoadFailed(WarehouseError):
    """Raised when a load fails at ``table``. That table and all subsequent tables are left unchanged."""

    def __init__(self, load_id: str, table: str, cause: Exception):
        super().__init__(error_code(cause), f"Loading {table} failed: {cause}")
        self.load_id = load_id
        self.table = table
        self.is_due_to_data = isinstance(cause, DataRejectedError)


class OutdatedStarWarning(UserWarning):
    """The star schema is consistent but predates changes to the silver tables. Run a gold load to refresh it."""


def error_code(error: Exception) -> str:
    """Return the warehouse error code or Spark error condition, falling back to the exception class name."""
    if isinstance(error, WarehouseError):
        return error.code
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__
