"""Exceptions that a calling job is expected to handle or report."""


class DataQualityError(RuntimeError):
    """Raised when a data quality check finds violations and blocks publication."""


class FitError(RuntimeError):
    """Raised when a model has no unique, finite fit for the data."""
