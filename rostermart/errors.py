"""Custom exceptions raised by the library."""


class LoadError(RuntimeError):
    """Raised when a load is rejected or fails its audit. The target table is left unchanged."""
