"""Exceptions raised for invalid or missing job input."""


class InputError(ValueError):
    """A source or saved result is missing, malformed or lacks required columns."""


class MissingTableError(InputError, KeyError):
    """The requested source table does not exist."""
