"""Schedule cost components. The aggregate expressions expect one row per traveller."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_fare(
    out_price: str = "out_price", return_price: str = "return_price"
) -> Column:
    """Sum all outbound and return prices as ``fare``."""
    return F.expr(f"sum({out_price} + {return_price}) AS fare")


def meeting_bounds(
    arrival: str = "out_arrive_min", departure: str = "return_depart_min"
) -> list[Column]:
    """Return the ``latest_arrival`` and ``earliest_departure`` aggregates that bound the group's meeting window."""
    return [
        F.expr(f"max({arrival}) AS latest_arrival"),
        F.expr(f"min({departure}) AS earliest_departure"),
    ]


def total_wait(
    arrival: str = "out_arrive_min", departure: str = "return_depart_min"
) -> Column:
    """Sum the minutes spent waiting before the last arrival and after the first departure as ``wait``.

    The bounds are factored out of the sum, so a single pass over the travellers is enough.
    """
    return F.expr(
        f"count(*) * (max({arrival}) - min({departure})) + sum({departure} - {arrival}) AS wait"
    )


def rental_surcharge(
    latest_arrival: str, earliest_departure: str, amount: int
) -> Column:
    """Return ``amount`` if the car is picked up later in the day than it is returned, else 0."""
    return F.expr(f"IF({latest_arrival} > {earliest_departure}, {amount:d}L, 0L)")
