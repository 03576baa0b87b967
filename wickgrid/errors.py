"""Exceptions that callers may want to handle separately from Spark errors."""


class BadInputError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be quarantined."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit before converging to the requested tolerance."""


def require_positive(**settings: int) -> None:
    """Raise ``ValueError`` if any of the given settings is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
