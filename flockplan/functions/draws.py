"""Repeatable random draws as SQL.

``rand()`` depends on how rows are partitioned, so a retried task could draw differently. Here a draw
is a hash of a *stream* (the seed and the key of a search) and a *counter* (generation, candidate and
purpose), after Salmon et al., "Parallel Random Numbers: As Easy as 1, 2, 3" (SC 2011).
:mod:`flockplan.kernels.draws` computes the same numbers in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

from flockplan.kernels.draws import (
    CANDIDATE_STRIDE,
    DRAW_BITS,
    GENERATION_STRIDE,
    probability_threshold,
)


def stream_id_sql(seed: int, *keys: str) -> str:
    """SQL for the id of the stream of draws that belongs to ``keys``."""
    return f"xxhash64({seed:d}L, {', '.join(keys)})"


@dataclass(frozen=True)
class RandomDraws:
    """The draws of one candidate. Every field, and every argument but a probability, may be SQL."""

    stream: str
    generation: int | str = 0
    candidate_no: int | str = 0

    def below(self, limit: int | str, lane: int | str) -> str:
        """A whole number drawn uniformly from 0 to ``limit - 1``."""
        return f"shiftright({self._bits(lane)} * ({limit}), {DRAW_BITS})"

    def chance(self, probability: float, lane: int) -> str:
        """True with the given probability."""
        return f"({self._bits(lane)} < {probability_threshold(probability)}L)"

    def _bits(self, lane: int | str) -> str:
        counter = f"{GENERATION_STRIDE}L * {self.generation} + {CANDIDATE_STRIDE}L * {self.candidate_no} + {lane}"
        return (
            f"shiftrightunsigned(xxhash64({self.stream}, {counter}), {64 - DRAW_BITS})"
        )
