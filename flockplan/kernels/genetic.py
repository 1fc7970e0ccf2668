"""The generation loop of the genetic search.

A shuffle per generation is too expensive for thousands of generations, so the loop runs inside the task
that holds a group. The breeding rules and random draws match :mod:`flockplan.operators.breeding`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

import numpy as np

from flockplan.kernels.draws import (
    KIND,
    PARENT,
    PARTNER,
    POSITION,
    below,
    probability_threshold,
    draw,
    hash_stream_ids,
)
from flockplan.kernels.packing import GenePacker
from flockplan.settings import SearchSettings

# Number of generations between termination checks. Their random draws are generated in one batch.
_STRETCH = 8
_DRAW_LANES = np.array([KIND, PARENT, PARTNER, POSITION])[:, None, None]


class GeneBounds(NamedTuple):
    """Inclusive gene bounds. Both are 0 beyond a problem's ``gene_count``."""

    lo: np.ndarray
    hi: np.ndarray
    gene_count: np.ndarray


class CostTable(Protocol):
    """Precomputed cost lookup for scoring individual candidates of a block's problems.

    Attributes:
        used_genes: The number of leading genes that affect each problem's cost.
    """

    used_genes: np.ndarray

    def costs(self, problem_idx: np.ndarray, genes: np.ndarray) -> np.ndarray:
        """Return one candidate's cost per entry of ``problem_idx``. ``genes`` has shape (used genes, candidates)."""


class GeneticSearch:
    """Runs the genetic searches of one block in lockstep.

    Call :meth:`start` or :meth:`resume` first. Each search stores only its *pool*: the candidates selected as
    parents, best first. A pool is not full if its generation had too few valid candidates.
    With a cost table, a child whose used genes all match a parent's reuses that parent's cost.

    Attributes:
        last_improved: The first generation that reached each search's best cost.
    """

    last_improved: np.ndarray
    _generation: int
    _live: np.ndarray
    _pool: np.ndarray
    _costs: np.ndarray
    _pool_size: np.ndarray

    def __init__(
        self,
        stream_ids: np.ndarray,
        bounds: GeneBounds,
        cost_fn: Callable[..., np.ndarray],
        data: Mapping[str, np.ndarray],
        settings: SearchSettings,
        tabulate: Callable[..., CostTable] | None = None,
    ) -> None:
        if (bounds.lo > bounds.hi).any():
            raise ValueError("a gene's lo is above its hi")
        self.settings = settings
        self._streams = hash_stream_ids(stream_ids)
        self._evaluate = cost_fn
        self._data = data
        self._lo, self._hi, self._gene_count = (
            values.astype(np.int64) for values in bounds
        )
        self._slots = np.arange(bounds.lo.shape[1])
        self._packing = GenePacker(
            len(self._slots), int(bounds.lo.min()), int(bounds.hi.max())
        )
        self._table = tabulate(**data) if tabulate else None
        if self._table is not None:
            self._used_bits = ~self._packing.beyond(self._table.used_genes[:, None])
            self._most_used = int(self._table.used_genes.max())

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the genes and cost of each search's best candidate."""
        return (
            self._packing.unpack(self._pool[:, :, :1])[:, 0],
            self._costs[:, 0].copy(),
        )

    def next_population(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the genes, costs and invalid-candidate mask of the entire next generation."""
        rows = np.arange(len(self._streams))
        candidate_ids = np.arange(self.settings.population)
        random_bits = draw(
            self._streams[:, None], self._generation + 1, candidate_ids, _DRAW_LANES
        )
        words, invalid, _ = self._breed(
            rows, self._pool, self._pool_size[:, None], candidate_ids, random_bits
        )
        return self._packing.unpack(words), self._score(rows, words), invalid

    def start(self) -> None:
        """Initialise the searches with a uniformly sampled first generation."""
        candidate_ids = np.arange(self.settings.population)[:, None]
        random_bits = draw(self._streams[:, None, None], 1, candidate_ids, self._slots)
        genes = self._lo[:, None] + below(
            random_bits, (self._hi - self._lo + 1)[:, None]
        )
        self._begin(genes, np.zeros(genes.shape[:2], bool), generation=1)

    def resume(
        self, parents: np.ndarray, parent_counts: np.ndarray, generation: int
    ) -> None:
        """Initialise the searches from the best candidates of a generation computed elsewhere."""
        invalid = np.arange(self.settings.parents) >= parent_counts[:, None]
        padded = np.pad(
            parents, ((0, 0), (0, self.settings.parents - parents.shape[1]), (0, 0))
        )
        genes = np.where(invalid[..., None], parents[:, :1], padded)
        if ((genes < self._lo[:, None]) | (genes > self._hi[:, None])).any():
            raise ValueError("a parent lies outside the bounds of its problem")
        self._begin(genes, invalid, generation)

    def advance(self, until: int) -> None:
        """Breed and score up to generation ``until``. Finished searches keep their state."""
        while self._generation < until and len(self._live):
            generations = np.arange(
                self._generation + 1, min(until, self._generation + _STRETCH) + 1
            )
            self._run(self._live, generations)
            self._generation = int(generations[-1])
            self._live = self._live[self._is_patient(self._live, self._generation + 1)]
            if self.settings.skip_settled:
                self._live = np.setdiff1d(
                    self._live, self._settled(self._live), assume_unique=True
                )
        self._generation = max(self._generation, until)

    def _begin(self, genes: np.ndarray, invalid: np.ndarray, generation: int) -> None:
        self._generation, self._live = generation, np.arange(len(genes))
        self.last_improved = np.full(len(genes), generation)
        words = self._packing.pack(genes)
        self._pool, self._costs, self._pool_size = self._select(
            words, self._score(self._live, words), invalid
        )

    def _run(self, rows: np.ndarray, generations: np.ndarray) -> None:
        """Run consecutive ``generations`` for the searches in ``rows``."""
        data = self._data_of(rows) if self._table is None else None
        pool = self._pool[:, rows]
        costs = self._costs[rows]
        pool_size = self._pool_size[rows]
        # Positions that hold a survivor in every search are neither bred nor scored again.
        n_survivors = min(self.settings.survivors, pool_size.min())
        child_ids = np.arange(n_survivors, self.settings.population)
        draws = draw(
            self._streams[rows, None],
            generations[:, None, None, None],
            child_ids,
            _DRAW_LANES,
        )
        invalid = np.zeros((len(rows), self.settings.population), bool)
        for generation, bits in zip(generations, draws):
            children, invalid[:, n_survivors:], parents = self._breed(
                rows, pool, pool_size[:, None], child_ids, bits
            )
            if self._table is None:
                child_costs = self._evaluated(children, data)
            else:
                child_costs = self._inherited(rows, children, parents, costs)
            previous_best = costs[:, 0]
            pool, costs, pool_size = self._select(
                np.concatenate([pool[:, :, :n_survivors], children], axis=2),
                np.concatenate([costs[:, :n_survivors], child_costs], axis=1),
                invalid,
            )
            # An early-stopped search still runs to the end of this batch, but its results are discarded.
            active = self._is_patient(rows, generation)
            self.last_improved[rows[active & (costs[:, 0] < previous_best)]] = (
                generation
            )
            if self.settings.patience or generation == generations[-1]:
                self._pool[:, rows[active]] = pool[:, active]
                self._costs[rows[active]], self._pool_size[rows[active]] = (
                    costs[active],
                    pool_size[active],
                )

    def _is_patient(self, rows: np.ndarray, generation: int) -> np.ndarray:
        return generation - self.last_improved[rows] <= (
            self.settings.patience or generation
        )

    def _data_of(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[rows] for name, values in self._data.items()}

    def _score(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        if self._table is None:
            return self._evaluated(words, self._data_of(rows))
        return self._looked_up(
            rows.repeat(words.shape[2]), words.reshape(len(words), -1)
        ).reshape(words.shape[1:])

    def _looked_up(self, problem_idx: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._table.costs(
            problem_idx, self._packing.leading(words, self._most_used)
        )

    def _inherited(
        self,
        rows: np.ndarray,
        children: np.ndarray,
        parents: tuple,
        pool_costs: np.ndarray,
    ) -> np.ndarray:
        """Return the costs of ``children``, scoring only those that differ from both ``parents`` in a used gene."""
        (parent, head), (mate, tail) = parents
        used_mask = self._used_bits.take(rows, axis=1)
        parent_differs, mate_differs = (
            ((children ^ words) & used_mask).any(axis=0) for words in (head, tail)
        )
        costs = pool_costs.take(np.where(parent_differs, mate, parent))
        unscored_idx = np.flatnonzero(parent_differs & mate_differs)
        unscored_words = children.reshape(len(children), -1).take(unscored_idx, axis=1)
        costs.put(
            unscored_idx,
            self._looked_up(rows.take(unscored_idx // costs.shape[1]), unscored_words),
        )
        return costs

    def _evaluated(
        self, words: np.ndarray, data: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        costs = np.asarray(self._evaluate(self._packing.unpack(words), **data))
        if costs.shape != words.shape[1:]:
            raise ValueError(
                f"the cost function returned shape {costs.shape} instead of {words.shape[1:]}"
            )
        return costs

    def _select(self, words: np.ndarray, costs: np.ndarray, invalid: np.ndarray):
        """Rank candidates by cost, then genes, and return the parent pools with their costs and sizes."""
        n_problems, n_candidates = costs.shape
        best_idx = np.lexsort((*words[::-1], costs, invalid))[
            :, : self.settings.parents
        ]
        best_idx = best_idx + n_candidates * np.arange(n_problems)[:, None]
        pool_size = np.maximum(
            1, best_idx.shape[1] - invalid.take(best_idx).sum(axis=1)
        )
        return (
            words.reshape(len(words), -1).take(best_idx, axis=1),
            costs.take(best_idx),
            pool_size,
        )

    def _breed(
        self,
        rows: np.ndarray,
        pool: np.ndarray,
        size: np.ndarray,
        child_ids: np.ndarray,
        bits: np.ndarray,
    ):
        """Return the next generation's candidates for ``child_ids``, and a mask of the invalid ones.

        Also returns both parents, each as its index into the flattened pools and its packed words.
        """
        settings = self.settings
        gene_count = self._gene_count[rows, None]
        is_mutant = bits[KIND] < probability_threshold(settings.mutation_rate)
        parent = below(bits[PARENT], size)
        mate = below(bits[PARTNER], size)
        # Survivors and mutants use their parent as the mate, so crossover just copies the parent.
        if child_ids[0] < settings.survivors:
            is_survivor = child_ids < np.minimum(settings.survivors, size)
            is_mutant &= ~is_survivor
            parent = np.where(is_survivor, child_ids, parent)
            mate = np.where(is_survivor, child_ids, mate)
        mutant_idx = np.flatnonzero(is_mutant)
        mate.put(mutant_idx, parent.take(mutant_idx))
        pool_offset = settings.parents * np.arange(len(rows))[:, None]
        parent += pool_offset
        mate += pool_offset
        flat_pool = pool.reshape(len(pool), -1)
        head = flat_pool.take(parent, axis=1)
        tail = flat_pool.take(mate, axis=1)
        children = self._packing.splice(
            head, tail, 1 + below(bits[POSITION], np.maximum(1, gene_count - 2))
        )

        row = rows.take(mutant_idx // len(child_ids))
        slot = below(bits[POSITION].take(mutant_idx), self._gene_count.take(row))
        gene = self._packing.gene(children, mutant_idx, slot)
        bound_idx = row * len(self._slots) + slot
        prefer_down = bits[PARTNER].take(mutant_idx) < probability_threshold(0.5)
        step_down = (
            np.minimum(gene - self._lo.take(bound_idx), settings.step) * prefer_down
        )
        delta = (
            np.minimum(self._hi.take(bound_idx) - gene, settings.step)
            * (step_down == 0)
            - step_down
        )
        self._packing.add(children, mutant_idx, slot, delta)
        invalid = np.zeros(is_mutant.shape, bool)
        invalid.put(mutant_idx[delta == 0], True)
        return children, invalid, ((parent, head), (mate, tail))

    def _settled(self, rows: np.ndarray) -> np.ndarray:
        """Return the converged searches, whose pool provably cannot change in the remaining generations.

        If the pool holds copies of one candidate, a crossover produces another copy and a mutation produces
        a neighbour. If no neighbour ranks higher, and every generation has a crossover to fill the pool's
        last position, the pool stays the same. Skipping these generations does not affect the result.
        """
        is_full = self._pool_size[rows] == self.settings.parents
        rows = rows[
            is_full & (self._pool[:, rows, 0] == self._pool[:, rows, -1]).all(axis=0)
        ]
        moves = np.arange(2 * self._gene_count[rows].max(initial=0))
        for start in range(0, len(moves), self.settings.population):
            if len(rows):
                rows = rows[
                    ~self._outranked(
                        rows, moves[start : start + self.settings.population]
                    )
                ]
        return (
            np.setdiff1d(rows, self._lacking_a_crossover(rows)) if len(rows) else rows
        )

    def _outranked(self, rows: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Check whether any of ``moves`` (``2 * slot``, plus 1 for a step up) improves on the best candidate."""
        slot = moves // 2
        step = np.where(moves % 2, self.settings.step, -self.settings.step)
        neighbours = self._pool[:, rows, :1].repeat(len(moves), axis=2)
        neighbour_idx = np.arange(neighbours[0].size).reshape(len(rows), -1)
        bound_idx = np.ix_(rows, slot)
        gene = self._packing.gene(neighbours, neighbour_idx, slot)
        delta = np.clip(gene + step, self._lo[bound_idx], self._hi[bound_idx]) - gene
        self._packing.add(neighbours, neighbour_idx, slot, delta)
        costs = self._score(rows, neighbours)
        best_cost = self._costs[rows, :1]
        return ~((costs > best_cost) | ((costs == best_cost) & (delta >= 0))).all(
            axis=1
        )

    def _lacking_a_crossover(self, rows: np.ndarray) -> np.ndarray:
        """Return the ``rows`` that have a remaining generation in which every child is a mutation."""
        remaining = np.arange(self._generation + 1, self.settings.generations + 1)
        rows, generations = np.repeat(rows, len(remaining)), np.tile(
            remaining, len(rows)
        )
        threshold = probability_threshold(self.settings.mutation_rate)
        for child_id in range(self.settings.survivors, self.settings.population):
            if len(rows):
                is_mutant = (
                    draw(self._streams[rows], generations, child_id, KIND) < threshold
                )
                rows = rows[is_mutant]
                generations = generations[is_mutant]
        return rows
