"""Per-gene decomposition of the travel cost, which allows exact solving and cheap local search.

With ``L`` the latest arrival and ``E`` the earliest departure of ``n`` travellers, the cost is::

    sum(out_price - arrival) + sum(return_price + departure) + n * (L - E) + surcharge * (L > E)

The two sums have one term per gene. The genes are coupled only through ``L`` and ``E``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flockplan.settings import MINUTES_PER_DAY, TripRules

UNAVAILABLE = 1 << 61
_PACKED_DTYPE = np.dtype([("value", "<i8"), ("late", "<i2"), ("early", "<i2")])


class Slots(NamedTuple):
    """Cost terms for each option of each used gene, as arrays of shape (problems, slots, options).

    Attributes:
        value: The option's term in the two sums, or ``UNAVAILABLE`` if it doesn't exist.
        late: The arrival minute. ``L`` is the maximum of these.
        early: The negated departure minute. ``-E`` is the maximum of these.
    """

    value: np.ndarray
    late: np.ndarray
    early: np.ndarray

    def at(self, problems: np.ndarray) -> Slots:
        return Slots(*(table[problems] for table in self))


def build_slot_tables(
    hi, rules: TripRules, out_price, out_arrive_min, return_price, return_depart_min
) -> Slots:
    """Group the travellers' flights by the gene that selects them."""
    n_problems, n_travellers, _ = out_price.shape
    stride = rules.layout.stride
    shape = (
        n_problems,
        stride * (n_travellers - 1) + 2,
        max(out_price.shape[2], return_price.shape[2]),
    )
    out_idx = np.s_[:, 0 : stride * n_travellers : stride, : out_price.shape[2]]
    return_idx = np.s_[
        :, 1 : stride * n_travellers + 1 : stride, : return_price.shape[2]
    ]

    value, late, early = (
        np.zeros(shape, np.int64),
        np.zeros(shape, np.int64),
        np.full(shape, -MINUTES_PER_DAY),
    )
    value[out_idx] += out_price - out_arrive_min
    value[return_idx] += return_price + return_depart_min
    late[out_idx], early[return_idx] = out_arrive_min, -return_depart_min
    # Fill missing options with the times of option 0, so they introduce no new time values.
    exists = np.arange(shape[2]) <= hi[:, : shape[1], None]
    late, early = (np.where(exists, times, times[..., :1]) for times in (late, early))
    return Slots(np.where(exists, value, UNAVAILABLE), late, early)


def pack_slots(slots: Slots, rules: TripRules) -> np.ndarray:
    """Serialise each problem's slots to a byte string, padded to ``max_options`` options per gene."""
    records = np.zeros((*slots.value.shape[:2], rules.max_options), _PACKED_DTYPE)
    records["value"] = UNAVAILABLE
    for name, table in slots._asdict().items():
        records[name][:, :, : table.shape[2]] = table
    return np.array([problem.tobytes() for problem in records], object)


def unpack_slots(packed: np.ndarray, rules: TripRules) -> Slots:
    """Deserialise the output of :func:`pack_slots`. All problems must have the same number of travellers."""
    records = np.frombuffer(b"".join(packed), _PACKED_DTYPE).reshape(
        len(packed), -1, rules.max_options
    )
    slots = Slots(*(records[name].astype(np.int64) for name in Slots._fields))
    return restrict_options(slots, slots.value < UNAVAILABLE)


def group_by_slot(
    rules: TripRules, out: np.ndarray, back: np.ndarray, fill: int
) -> np.ndarray:
    """Group any pair of per-traveller outbound and return option tables by the gene that selects the options.

    The result has shape (2, problems, slots, options) and holds ``fill`` where a gene selects no such flight.
    """
    n_problems, n_travellers, _ = out.shape
    stride = rules.layout.stride
    tables = np.full(
        (
            2,
            n_problems,
            stride * (n_travellers - 1) + 2,
            max(out.shape[2], back.shape[2]),
        ),
        fill,
        out.dtype,
    )
    for leg, table in enumerate((out, back)):
        tables[leg, :, leg : stride * n_travellers + leg : stride, : table.shape[2]] = (
            table
        )
    return tables


def restrict_options(slots: Slots, allowed: np.ndarray) -> Slots:
    """Mark options that are not ``allowed`` as unavailable, filling their times from the first allowed option."""
    first = allowed.argmax(axis=2, keepdims=True)
    late, early = (
        np.where(allowed, times, np.take_along_axis(times, first, 2))
        for times in (slots.late, slots.early)
    )
    return Slots(np.where(allowed, slots.value, UNAVAILABLE), late, early)


def meeting_cost(
    late: np.ndarray, early: np.ndarray, n_travellers: int, rules: TripRules
) -> np.ndarray:
    """Return the part of the cost that depends only on ``L`` (``late``) and ``-E`` (``early``)."""
    cost = n_travellers * late + n_travellers * early
    return np.add(cost, rules.surcharge, out=cost, where=cost > 0)
