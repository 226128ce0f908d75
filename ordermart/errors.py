"""Errors that tell the person running a job what is wrong with its input or setup."""


class OrderMartError(Exception):
    """Base of the errors below; the command line shows these without a traceback."""


class MissingColumnsError(OrderMartError):
    """An input lacks columns that the job needs."""


class NoMatchingFilesError(OrderMartError):
    """No file of a download folder matches the job's keyword."""


class MalformedValuesError(OrderMartError):
    """A strict job met cells that it cannot read as their column's kind."""


class SetupError(OrderMartError):
    """The session lacks a setting that the job needs on a cluster."""
