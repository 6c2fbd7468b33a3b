"""Exceptions raised by the library."""


class StockpotError(Exception):
    """Base class for all library errors."""


class DefinitionError(StockpotError, ValueError):
    """Raised when a recipe, flow, dataset or connection definition is invalid."""


class VerificationError(StockpotError):
    """Raised when a job's post-write verification fails."""


class ConcurrentWriteError(StockpotError):
    """Raised when a concurrent writer has already modified a stored table."""
