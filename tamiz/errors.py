"""Exceptions raised by jobs."""


class TamizError(Exception):
    """Base class of every error raised by this package."""


class FeedError(TamizError):
    """The input is missing, empty or does not match the sales feed schema."""


class LimitError(TamizError):
    """Strict mode found rows that violate the sales table's constraints."""


class VerificationError(TamizError):
    """The data read back from storage does not match what was written."""
