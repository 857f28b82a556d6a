"""Text rules: catalogue id parts, city names, ids compared as decimal text, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_code(place_id: Column) -> Column:
    """Characters 6-7 of a catalogue id: ``FIPS:SZ`` gives ``SZ``, ``CITY:SZ000001`` gives ``SZ``."""
    return F.substring(place_id, 6, 2)


def city_name_prefix(name: Column) -> Column:
    """The catalogue city name before its first ``', '``; the empty string when there is none."""
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(F.instr(name, ", ") > 0, F.substring_index(name, ", ", 1))
        .otherwise(F.lit(""))
    )


def exact_id_key(text: Column) -> Column:
    """The integer whose decimal text equals ``text`` exactly, else null.

    ``'1'`` gives 1; ``'01'``, ``' 1'``, ``'+1'``, ``'abc'`` and null give null, so a join on
    this key behaves like comparing the integer id cast to text with ``text``, while hashing
    a long instead of a string.
    """
    as_long = text.try_cast("bigint")
    return F.when(as_long.cast("string") == text, as_long)


def decimal_integer(text: Column) -> Column:
    """``text`` read as a decimal integer (optional sign, digits only), else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def non_empty(text: Column) -> Column:
    """True when ``text`` is neither null nor the empty string (no trimming)."""
    return F.coalesce(text != F.lit(""), F.lit(False))


def prefer_non_empty(first: Column, second: Column) -> Column:
    """``first`` when it is non-null and non-empty, else ``second``."""
    return F.when(non_empty(first), first).otherwise(second)


def is_blank(text: Column) -> Column:
    """True for the empty string and for text made only of white space (null gives null)."""
    return F.regexp_like(text, F.lit(r"^\s*$"))
