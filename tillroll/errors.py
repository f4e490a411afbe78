"""Exceptions that abort a job before it writes any output."""


class InputError(ValueError):
    """Raised when an input table, directory, column or parameter is missing or invalid."""


class SetupError(RuntimeError):
    """Raised when the Spark session is missing a required configuration setting."""
