"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from aqspark.functions.expressions import (
    category,
    coordinates_label,
    date_and_hour,
    display_name,
    exceedance_ratio,
    exceeds_threshold,
    great_circle_m,
    hours_between,
    is_pollutant,
    measurement_id,
    normalize_code,
    parse_instant,
    risk_label,
    risk_label_for_score,
    risk_score,
    round_half_up,
    timestamp_key_text,
    utc_date,
    utc_hour,
    who_threshold,
)

__all__ = [
    "category", "coordinates_label", "date_and_hour", "display_name",
    "exceedance_ratio", "exceeds_threshold", "great_circle_m",
    "hours_between", "is_pollutant", "measurement_id", "normalize_code",
    "parse_instant", "risk_label", "risk_label_for_score", "risk_score",
    "round_half_up", "timestamp_key_text", "utc_date", "utc_hour",
    "who_threshold",
]
