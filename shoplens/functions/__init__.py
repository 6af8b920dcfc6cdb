"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from shoplens.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    as_utc,
    epoch_decimal_to_timestamp,
    epoch_micros,
    instant,
    minute_floor,
    parse_log_timestamp,
    time_labels,
    timestamp_to_epoch_decimal,
    utc_date,
    utc_hour,
    utc_midnight,
)
from shoplens.functions.parsing import split_fields, strict_bigint
from shoplens.functions.jsonfields import (
    as_type,
    has_json_key,
    is_json_integer,
    is_json_null,
    is_json_number,
    json_fields,
    json_type,
)

__all__ = [
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "as_utc",
    "epoch_decimal_to_timestamp",
    "epoch_micros",
    "instant",
    "utc_midnight",
    "minute_floor",
    "parse_log_timestamp",
    "time_labels",
    "timestamp_to_epoch_decimal",
    "utc_date",
    "utc_hour",
    "split_fields",
    "strict_bigint",
    "as_type",
    "has_json_key",
    "is_json_integer",
    "is_json_null",
    "is_json_number",
    "json_fields",
    "json_type",
]
