"""Column expressions shared by batch and streaming jobs.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation and works unchanged on streaming DataFrames.
"""

from cardsentry.functions.dates import (
    age_years,
    birth_date,
    date_part,
    event_time,
    message_event_time,
    utc_timestamp,
)
from cardsentry.functions.geo import distance_km, haversine_km
from cardsentry.functions.text import double_text, number_text

__all__ = [
    "age_years", "birth_date", "date_part", "event_time", "message_event_time",
    "utc_timestamp", "distance_km", "haversine_km", "double_text", "number_text",
]
