"""Strict number parsing and printing for the tab-separated text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only; leading zeros are allowed. The end is
# \z because $ also matches before a final line break.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """The text as a signed 64-bit integer, or null.

    Only an optional ``+``/``-`` and ASCII digits are accepted, so ``' 7'``,
    ``'3.0'`` and ``'12x'`` give null; values outside the 64-bit range give
    null as well. Spark's own cast would trim spaces, so the pattern comes first.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def jvm_double(text: Column | str) -> Column:
    """The text read as a double in JVM notation (``1``, ``0.0375``, ``1.2E-4``).

    Null if the text is not a finite number: one ``NaN`` or infinity among the ranks
    would spread through every later step.
    """
    value = _col(text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def double_text(value: Column | str) -> Column:
    """A double printed so that ``jvm_double`` reads back the same value."""
    return _col(value).cast("string")


def long_text(value: Column | str) -> Column:
    """A count printed in decimal without sign or leading zeros."""
    return _col(value).cast("long").cast("string")
