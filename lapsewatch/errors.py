"""Exceptions that callers can catch and handle."""


class InputError(ValueError):
    """A table, file or setting is missing or invalid for the job."""


class ModelError(ValueError):
    """A model is missing, incomplete or inconsistent, or its fit did not converge."""


class TooLargeError(RuntimeError):
    """Data that a job requires to be small, such as a list of run dates, exceeds its size limit."""
