"""Exceptions raised for invalid job input. Each message says what to change."""


class SalesloomError(ValueError):
    """Base class for all input validation errors."""


class SourceError(SalesloomError):
    """A path is missing, has an unsupported format or cannot be read or overwritten."""


class ColumnError(SalesloomError):
    """A column is missing, ambiguous or of the wrong type."""


class MergeError(SalesloomError):
    """Two tables cannot be joined as requested."""


class ReportError(SalesloomError):
    """The requested report cannot be built from the data."""


class PivotTooWideError(ReportError):
    """A pivot would have more columns than the session allows."""
