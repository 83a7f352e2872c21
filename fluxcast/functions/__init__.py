"""Column expressions used across the package."""

from fluxcast.functions.flux import (
    CLASS_BOUNDS,
    CLASS_ORDER,
    LOG_FLOOR,
    class_index,
    flare_class,
    is_finite,
    linear_flux,
    log_flux,
    nan_to_null,
)
from fluxcast.functions.text import (
    day_label,
    floor_hour,
    floor_minute,
    format_time,
    hour_label,
    parse_decimal,
    parse_iso_utc,
    parse_request_date,
)

__all__ = [
    "CLASS_BOUNDS",
    "CLASS_ORDER",
    "LOG_FLOOR",
    "class_index",
    "day_label",
    "flare_class",
    "floor_hour",
    "floor_minute",
    "format_time",
    "hour_label",
    "is_finite",
    "linear_flux",
    "log_flux",
    "nan_to_null",
    "parse_decimal",
    "parse_iso_utc",
    "parse_request_date",
]
