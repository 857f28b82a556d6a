"""Numeric rules for stored measurements."""

from __future__ import annotations

from pyspark.sql import Column


def measurement_decimal(value: Column) -> Column:
    """A reading stored at two decimals, rounded half-up.

    The cast raises under ANSI mode when the value does not fit ``decimal(7,2)``
    (absolute value above 99999.99), as the stored column would reject it.
    """
    return value.cast("decimal(7,2)")
