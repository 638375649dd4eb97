"""Scalar column functions: dates, ages, bands, display formats, ordering keys."""

from tidewater.functions.dates import (
    AGE_BANDS,
    age_at_event,
    age_band,
    birth_date,
    completed_years,
    format_event_time,
    fractional_age,
    parse_instant,
)
from tidewater.functions.ordering import sequence_order

__all__ = [
    "AGE_BANDS", "age_at_event", "age_band", "birth_date", "completed_years",
    "format_event_time", "fractional_age", "parse_instant", "sequence_order",
]
