"""Column expressions shared by the operators: JSON paths, text rules, time and numeric rules."""

from pluvio.functions.json import (
    GEOCODE_SCHEMA,
    component_has_type,
    first_components,
    first_components_json,
    first_short_name,
)
from pluvio.functions.numeric import measurement_decimal
from pluvio.functions.text import (
    city_name_prefix,
    country_code,
    decimal_integer,
    exact_id_key,
    is_blank,
    non_empty,
    prefer_non_empty,
)
from pluvio.functions.time import day_end, day_start, format_day, parse_wallclock, weekday_sunday0

__all__ = [
    "GEOCODE_SCHEMA",
    "city_name_prefix",
    "component_has_type",
    "country_code",
    "day_end",
    "day_start",
    "decimal_integer",
    "exact_id_key",
    "first_components",
    "first_components_json",
    "first_short_name",
    "format_day",
    "is_blank",
    "measurement_decimal",
    "non_empty",
    "parse_wallclock",
    "prefer_non_empty",
    "weekday_sunday0",
]
