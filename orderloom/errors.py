"""Custom exceptions raised by the jobs."""


class OrderloomError(Exception):
    """Base class for all errors raised by this package."""


class ConfigurationError(OrderloomError, ValueError):
    """Raised when the session configuration or job arguments are invalid."""


class MissingInputError(OrderloomError):
    """Raised when an input path is not configured or has no data."""


class DataCheckError(OrderloomError):
    """Raised when a data quality check fails."""
