"""Parameter validation, so that a misconfigured job fails before it starts rather than mid-run."""


def require_positive_int(value: int, name: str) -> int:
    """Return ``value`` if it is a positive integer, otherwise raise ``ValueError``."""
    if not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1: {value!r}")
    return value
