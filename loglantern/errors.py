"""Exception raised by jobs for invalid input."""


class InputError(ValueError):
    """Raised when job input is missing, unreadable, empty or otherwise invalid."""
