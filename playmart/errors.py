"""Exceptions that abort a job."""


class DataQualityError(RuntimeError):
    """Raised when a strict data quality check fails and the load must stop."""
