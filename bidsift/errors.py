"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """Raised when an input violates a constraint that a job depends on, such as a unique key or a declared type."""
