"""Exceptions raised to abort a job."""


class SchemaError(ValueError):
    """A table is missing a column, or its schema is incompatible with the table it is combined with."""


class DataQualityError(RuntimeError):
    """A strict data quality check found rows that would produce incorrect results."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer committed to the same table first."""
