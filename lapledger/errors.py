"""Exceptions that abort a job before it publishes any output."""


class IntegrityError(Exception):
    """Raised when a change would violate a warehouse constraint."""


class ConcurrentLoadError(Exception):
    """Raised when another job has published to the same directory first."""
