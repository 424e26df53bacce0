"""Column expressions shared by the operators: time-of-day slots and CSV field checks."""

from faregrid.functions.slots import (
    DEFAULT_SLOT_CUTS,
    add_minutes,
    format_hhmm,
    minute_bucket,
    minute_of_hour,
    pickup_slot,
    slot_start,
    trunc_hour,
)

__all__ = [
    "DEFAULT_SLOT_CUTS",
    "add_minutes",
    "format_hhmm",
    "minute_bucket",
    "minute_of_hour",
    "pickup_slot",
    "slot_start",
    "trunc_hour",
]
