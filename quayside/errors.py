"""Exceptions raised when a job cannot continue."""


class QuaysideError(Exception):
    """Base class for all errors the library raises intentionally."""


class SourceError(QuaysideError):
    """An input or a storage location is missing or cannot be used."""


class EmptyResultError(QuaysideError):
    """A write would overwrite existing output with an empty result."""


class DataCheckError(QuaysideError):
    """Data violates a constraint, or a written copy does not match its source."""
