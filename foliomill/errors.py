"""Exceptions that abort a job before it overwrites valid output."""


class InputError(ValueError):
    """The input to a job is invalid."""


class PageParseError(InputError):
    """A strict audit found a page whose OCR metrics cannot be parsed."""


class UnreadableCatalogueError(InputError):
    """The book catalogue is missing, empty, malformed JSON or not a list of records."""


class UndecodableVolumeError(InputError):
    """A strict book load found a volume file that is not a list of pages."""
