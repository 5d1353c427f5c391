"""Row hashing to detect duplicate wide rows without shuffling or sorting every column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.names import quote_identifiers

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fingerprint(column_names: Sequence[str]) -> Column:
    """Hash the given columns into a null-safe 16-byte fingerprint that is identical for equal rows.

    The fingerprint is the first half of the SHA-256 of the row's JSON, which distinguishes nulls and preserves
    column boundaries. The probability of any collision among a trillion distinct rows is about 1 in 10**15.
    """
    digest = F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*quote_identifiers(column_names)), _FULL_PRECISION_OPTIONS
            ),
            256,
        )
    )
    return F.substring(digest, 1, 16).alias("fingerprint")
