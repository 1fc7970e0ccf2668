"""Native column expressions. Their arguments are column names or SQL expressions."""

from flockplan.functions.cost import (
    meeting_bounds,
    rental_surcharge,
    total_fare,
    total_wait,
)
from flockplan.functions.fields import clock_minutes, price_value
from flockplan.functions.genes import genes_text, mutated, spliced

__all__ = [
    "clock_minutes",
    "genes_text",
    "meeting_bounds",
    "mutated",
    "price_value",
    "rental_surcharge",
    "spliced",
    "total_fare",
    "total_wait",
]
