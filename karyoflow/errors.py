"""Errors that the jobs raise for problems a caller can fix."""


class InvalidLociError(ValueError):
    """Raised in strict mode when loci are malformed or fall outside the sequence dictionary."""


class DamagedFileError(ValueError):
    """Raised when an alignment file cannot be fully decoded."""


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a sample sheet, exceeds its row limit."""
