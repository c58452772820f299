"""Column expressions shared by the jobs; each is a native Spark expression."""

from tripflow.functions.columns import (
    NULL_KEY_MARKER,
    digits_to_long,
    duration_minutes,
    duration_seconds,
    fingerprint_binary,
    fingerprint_hex,
    number_text,
    payment_code,
    payment_description,
    quarter_label,
    relabel_service_zone,
    surrogate_key,
    timestamp_text,
    to_decimal,
    year_bucket,
)

__all__ = [
    "NULL_KEY_MARKER", "digits_to_long", "duration_minutes", "duration_seconds",
    "fingerprint_binary", "fingerprint_hex", "number_text", "payment_code",
    "payment_description", "quarter_label", "relabel_service_zone", "surrogate_key",
    "timestamp_text", "to_decimal", "year_bucket",
]
