"""Configuration shared by all jobs: trip rules and genetic search settings."""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import StrEnum

MINUTES_PER_DAY = 24 * 60


class Layout(StrEnum):
    """How a candidate's genes map to the flights of the traveller at position ``d``.

    ``CHAINED`` reads genes ``d`` and ``d + 1``, so adjacent travellers share an option number and the last
    ``n - 1`` genes of a group of ``n`` are unused. ``PAIRED`` reads genes ``2d`` and ``2d + 1``, so
    every flight is chosen independently.
    """

    CHAINED = "chained"
    PAIRED = "paired"

    @property
    def stride(self) -> int:
        """The index offset between the outbound genes of adjacent travellers."""
        return 1 if self is Layout.CHAINED else 2


@dataclass(frozen=True)
class TripRules:
    """Constraints and cost parameters for a schedule.

    Attributes:
        destination: Airport where the groups meet.
        layout: Mapping from genes to flights.
        max_options: Maximum number of flights considered per route, in timetable order.
        surcharge: Price of the extra car rental day, charged when the last arrival is later in
            the day than the first return departure.
    """

    destination: str = "HUB"
    layout: Layout = Layout.CHAINED
    max_options: int = 10
    surcharge: int = 50

    def __post_init__(self) -> None:
        object.__setattr__(self, "layout", Layout(self.layout))
        if self.max_options < 1:
            raise ValueError("max_options must be at least 1")
        if self.surcharge < 0:
            raise ValueError("surcharge must not be negative")


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for the genetic search.

    Attributes:
        population: Number of candidates per generation.
        step: Amount by which a mutation changes a gene.
        mutation_rate: Fraction of offspring produced by mutation; the rest are produced by crossover.
        elite: Fraction of each generation carried over unchanged.
        generations: Number of generations to score, including the random initial population.
        seed: Random seed. Together with the group key, it makes the search deterministic.
        patience: If set, stop early after this many generations without a cost improvement.
        skip_settled: Skip generations that provably cannot change the population. Does not affect
            results; disable it only to benchmark the full search.
    """

    population: int = 50
    step: int = 1
    mutation_rate: float = 0.2
    elite: float = 0.2
    generations: int = 2000
    seed: int = 0
    patience: int | None = None
    skip_settled: bool = field(default=True, repr=False)

    def __post_init__(self) -> None:
        if self.generations < 1:
            raise ValueError("a search needs at least one generation")
        if self.population < 1:
            raise ValueError("population must be at least 1")
        if self.step < 1:
            raise ValueError("step must be at least 1")
        if not 0 <= self.mutation_rate <= 1:
            raise ValueError("mutation_rate must be from 0 to 1")
        if not 0 <= self.elite < 1:
            raise ValueError("elite must be at least 0 and below 1")
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be at least 1")

    @property
    def survivors(self) -> int:
        """The number of elite candidates carried over unchanged to the next generation."""
        return int(self.elite * self.population)

    @property
    def parents(self) -> int:
        """The size of the parent pool: the elite candidates plus the next best one."""
        return self.survivors + 1


DEFAULT_RULES = TripRules()
DEFAULT_SEARCH = SearchSettings()
