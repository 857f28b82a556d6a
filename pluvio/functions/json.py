"""JSON access on geocoder results.

A geocoder result is a JSON array of candidate addresses; only the first
candidate is used, and within it the ordered list of address components.
Paths that do not exist, JSON null, an empty array or unparsable text all give
null, never an error.
"""

from __future__ import annotations

import decimal
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parts of a geocoder result that the place matching reads.
GEOCODE_SCHEMA = (
    "array<struct<address_components: array<struct<long_name: string, "
    "short_name: string, types: array<string>>>>>"
)


def first_components(data: Column) -> Column:
    """address_components of the first result, as an array of structs (null when absent)."""
    parsed = F.from_json(data, GEOCODE_SCHEMA)
    return F.get(parsed, 0).getField("address_components")


def first_components_json(data: Column) -> Column:
    """address_components of the first result as JSON text, every key kept."""
    return F.get_json_object(data, "$[0].address_components")


def first_short_name(components: Column) -> Column:
    """Decoded short_name of the first component; JSON null and absent paths give null."""
    return F.get(components, 0).getField("short_name")


def component_has_type(components: Column, type_name: str) -> Column:
    """True when some component lists ``type_name``; a component without types has none.

    A null component list gives false, so the result can be used as a filter.
    """
    return F.coalesce(
        F.exists(
            components,
            lambda c: F.coalesce(F.array_contains(c.getField("types"), F.lit(type_name)), F.lit(False)),
        ),
        F.lit(False),
    )


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


@F.pandas_udf(T.BooleanType())
def is_json(texts: pd.Series) -> pd.Series:
    """Whether a text is exactly one JSON value, with nothing but white space around it; false for null.

    Spark's own parsers stop after the first value, so they accept anything behind it.  A text
    nested too deeply to read counts as none.
    """

    def holds(text: str | None) -> bool:
        try:  # numbers stay text, so none is too long to convert
            json.loads(text or "", parse_constant=_refuse, parse_int=str, parse_float=str)
        except (ValueError, RecursionError):
            return False
        return True

    return texts.map(holds).astype("bool")


class _Number(str):
    """A JSON number in the one way of writing its value: digits without zeros at the end, and an exponent."""

    def __new__(cls, text: str):
        sign, digits, exponent = decimal.Decimal(text).as_tuple()
        written = "".join(map(str, digits)).lstrip("0")
        kept = written.rstrip("0")
        exponent += len(written) - len(kept)
        return super().__new__(cls, f"{'-' * sign}{kept}{f'e{exponent}' if exponent else ''}" if kept else "0")


def _written(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{_written(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


@F.pandas_udf(T.StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """JSON text that is the same for equal values and differs for others.

    The order of keys and white space do not matter, numbers compare by their exact value, and
    of a repeated key the last value counts.  A text that is no JSON value, or is nested too
    deeply to read, stays as it is; null stays null.
    """

    def canonical(text: str | None) -> str | None:
        try:
            return text and _written(json.loads(text, parse_constant=_refuse, parse_int=_Number, parse_float=_Number))
        except (ValueError, ArithmeticError, RecursionError):
            return text

    return texts.map(canonical)
