"""Optimal schedules for a given price per minute of waiting."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

import numpy as np

from flockplan.kernels.exact import find_optimal_genes
from flockplan.kernels.slots import UNAVAILABLE, Slots
from flockplan.settings import MINUTES_PER_DAY, TripRules


def find_tradeoff_genes(
    slots: Slots,
    fares: np.ndarray,
    n_travellers: int,
    rules: TripRules,
    minute_price: Fraction | float,
) -> np.ndarray:
    """Return the used genes that minimise ``fare + surcharge + minute_price * wait``, using integer arithmetic.

    A price of 0 minimises monetary cost and breaks ties by waiting time; infinity does the reverse.

    Args:
        slots: The options of each gene.
        fares: The fare component of ``slots.value``.
        n_travellers: The number of travellers per group.
        rules: Provides the surcharge.
        minute_price: The price per minute of waiting: a fraction, 0 or infinity.
    """
    max_wait = 2 * MINUTES_PER_DAY * n_travellers
    # Clamp the price: below the minimum no wait outweighs one currency unit; above the maximum int64 would overflow.
    price = Fraction(
        min(max(minute_price, Fraction(1, max_wait)), UNAVAILABLE // 8 // max_wait)
    )
    wait_weight, fare_weight = price.as_integer_ratio()

    exists = slots.value < UNAVAILABLE
    premium = fares - np.where(exists, fares, UNAVAILABLE).min(axis=2, keepdims=True)
    premium_cap = int(price * max_wait) + rules.surcharge + 1
    value = fare_weight * np.minimum(premium, premium_cap) + wait_weight * (
        slots.value - fares
    )
    scaled = slots._replace(value=np.where(exists, value, UNAVAILABLE))
    return find_optimal_genes(
        scaled,
        wait_weight * n_travellers,
        replace(rules, surcharge=fare_weight * rules.surcharge),
    )
