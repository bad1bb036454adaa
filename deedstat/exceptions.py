"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when an input directory, file or stored table is invalid for the job."""
