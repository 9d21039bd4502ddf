"""Exceptions raised by jobs. Input errors are raised before any output is modified."""

from collections.abc import Mapping, Sequence


class InputError(ValueError):
    """The input is invalid, so retrying will not help."""


class MissingInputError(InputError):
    """The expected input is missing or empty."""


class SchemaError(InputError):
    """A column is missing or contains a value that does not match its declared type."""


class UnreadableArchiveError(InputError):
    """One or more input archives are corrupt or are not ZIP files."""

    def __init__(self, paths: Sequence[str], total: int):
        self.paths = list(paths)
        self.total = total
        suffix = f" and {total - len(paths)} more" if total > len(paths) else ""
        super().__init__(f"Unreadable archives: {', '.join(paths)}{suffix}")


class ReconciliationError(RuntimeError):
    """Counts do not match between the steps of a run, so nothing was published."""

    def __init__(self, differences: Mapping[str, Mapping[str, int]]):
        self.differences = differences
        super().__init__(
            f"Nothing was published, because the counts disagree: {differences}"
        )
