"""Exceptions that callers are expected to handle."""


class WorkgaugeError(Exception):
    """Base class for all exceptions explicitly raised by the library."""


class InvalidInput(WorkgaugeError, ValueError):
    """An argument, record, report or SQL file is invalid."""


class NotFound(WorkgaugeError, KeyError):
    """A required file or table does not exist."""

    __str__ = Exception.__str__


class ChecksFailed(WorkgaugeError):
    """A blocking data quality check failed."""


class NotConverged(WorkgaugeError):
    """An iterative estimate did not converge to the required tolerance."""


class PublishConflict(WorkgaugeError):
    """A concurrent job published the same table first. Nothing was changed, so the job is safe to retry."""
