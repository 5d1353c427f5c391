"""Column expression helpers for per-document arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A named column does not guarantee this: the optimizer may inline it into a lambda, where it is
    recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the running totals of an array using a Hillis-Steele scan (offsets of 1, 2, 4 and so on).

    A fold that appended each total would copy the accumulator at every step.
    """

    def add_shifted(totals: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - offset), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
        numbers,
        add_shifted,
    )
