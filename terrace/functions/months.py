"""Helpers for month labels (``YYYY-MM``), the granularity of file deliveries and table overwrites."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month label: four ASCII digits, a hyphen, and 01 to 12.
MONTH_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"


class MalformedMonthError(ValueError):
    """Raised when a month is not in ``YYYY-MM`` format."""


def is_month(label: object) -> bool:
    """Check whether ``label`` fully matches ``YYYY-MM``. Whitespace is not trimmed."""
    return isinstance(label, str) and re.fullmatch(MONTH_PATTERN, label) is not None


def require_month(label: str) -> str:
    """Return ``label``, or raise :class:`MalformedMonthError` if it is not a valid month."""
    if not is_month(label):
        raise MalformedMonthError(f"{label!r} is not a month of the form YYYY-MM")
    return label


def require_months(labels: Iterable[str]) -> list[str]:
    """Return ``labels`` deduplicated and sorted, or raise :class:`MalformedMonthError` if any is invalid."""
    return sorted({require_month(label) for label in labels})


def month_range(first: str, last: str) -> list[str]:
    """List the calendar months from ``first`` to ``last``, inclusive."""
    start, stop = (
        int(m[:4]) * 12 + int(m[5:]) - 1 for m in map(require_month, (first, last))
    )
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(start, stop + 1)
    ]


def well_formed(label: Column) -> Column:
    """Return true if ``label`` is a valid month, and false if it is malformed or null."""
    return label.isNotNull() & label.rlike(rf"\A{MONTH_PATTERN}\z")


def month_number(label: Column) -> Column:
    """Convert a label to a sequential month index, or null if it is malformed."""
    year = F.substring(label, 1, 4).try_cast("int")
    month = F.substring(label, 6, 2).try_cast("int")
    return F.when(well_formed(label), year * 12 + month - 1)


def month_number_of(timestamp: Column) -> Column:
    """Return the :func:`month_number` index of a date or timestamp."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` index as ``YYYY-MM``."""
    year = F.floor(month_index / 12).cast("string")
    month = (month_index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))
