"""Joint planning of all groups under per-flight seat capacity constraints.

Seats are allocated in rounds. Each pending group requests its cheapest schedule on the flights that still have
capacity for it. All flights rank requests in the same priority order, and an allocation is final once a group gets
all its seats. Rejected groups retry against the updated inventory. Groups with the least contention on their routes
have priority. This wastes few seats on groups that are rejected on another leg, which halves the number of rounds.

Remaining capacity never increases, so a schedule that was optimal when requested stays optimal, and an infeasible
group stays infeasible. The highest-priority group always gets its seats, which guarantees termination. Each round
reads only the pending groups.

Demand for a route can far exceed its capacity, and solving every group in every round would be wasteful. Large inputs
are therefore processed in waves of a few rounds: for each route, a lottery samples about as many travellers as there
are free seats, and the multiplier doubles with every wave. Groups whose route sells out before they are sampled are
never solved. A route that can cover all remaining demand can never be oversubscribed, so later lotteries skip it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockplan.kernels.exact import find_optimal_genes
from flockplan.kernels.slots import (
    UNAVAILABLE,
    group_by_slot,
    meeting_cost,
    pack_slots,
    restrict_options,
    build_slot_tables,
    unpack_slots,
)
from flockplan.operators.blockwise import Arrays, map_blocks
from flockplan.operators.bookings import match_legs, parse_bookings
from flockplan.operators.ordering import ROW_NUMBER, with_running_totals
from flockplan.operators.problems import COST_COLUMNS
from flockplan.operators.skew import estimate_size_bytes, broadcast_or_salted_join
from flockplan.operators.solving import exact_optimum, solver_cells_sql
from flockplan.session import materialize, task_count, new_work_dir
from flockplan.settings import DEFAULT_RULES, TripRules
from flockplan.sources.tables import write_table

DEFAULT_SEATS = 20

# A group's legs are its outbound legs followed by its return legs. A route is identified by its first line number.
_LINES = ("out_line_no", "return_line_no")
_ROUTES = (
    "transform(concat(out_line_no, return_line_no), lines -> lines[0]) AS routes",
    "transform(concat(out_line_no, return_line_no), lines -> size(lines)) AS offered",
)
_WAITING = ("group_id", "group_size", "slots", "routes", "sold", "pressure")
_LEGS_PER_TASK = 4000
# Up to this many groups, fixed overhead dominates a round, so they are all processed in one batch.
_GROUPS_AT_ONCE = 10_000
_ROUNDS_PER_WAVE = 4
# Extra legs sampled beyond a route's free seats, so that its last seats are filled too.
_STANDBY_LEGS = 20
_LOTS = 1 << 40
_EARLY_CUT_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def allocate_seats(
    problems: DataFrame,
    seats: int = DEFAULT_SEATS,
    rules: TripRules = DEFAULT_RULES,
    seed: int = 0,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Allocate seats to each group on an all-or-nothing basis, without overbooking any flight.

    A flight is available to a group if the seats left by all other groups cover all the group's legs on that route.
    In the result, no seated group has a cheaper schedule on available flights, and no unseated group has a feasible one.

    Args:
        problems: One problem per group, or the output of :func:`presolve_problems` under the same ``rules``.
        seats: Default capacity per flight. Each duplicate listing of a flight has its own capacity.
        rules: The rules that determine a schedule's cost.
        seed: Hashed with the group ids to sample and break ties between groups competing for oversubscribed routes.
        capacities: ``line_no, seats`` overrides, above or below the default. Duplicate rows for a flight resolve to
            the minimum, and negative values are clamped to 0. Rows with a null are ignored.

    Returns:
        ``group_id, genes, cost``, the last two null for an unseated group, and the ``round_no`` that decided it.
    """
    if seats < 0:
        raise ValueError("seats must not be negative")
    if _is_presolved(problems):
        groups = problems
    else:
        keep = [
            "group_id",
            "group_size",
            "routes",
            "offered",
            *(() if capacities is None else _LINES),
        ]
        groups = _materialize_groups(
            _with_slots(problems.selectExpr("*", *_ROUTES), keep, rules)
        )
        groups = groups.selectExpr("*", "array_repeat(-1, 2 * group_size) AS favourite")
    if capacities is None:
        initial_sold_sql = (
            f"array_repeat(array_repeat(0L, {rules.max_options:d}), 2 * group_size)"
        )
        groups = groups.withColumn("sold", F.expr(initial_sold_sql))
    else:
        groups, seats = _with_capacities(groups, capacities, seats, rules)
    groups = groups.withColumn("pressure", F.expr("double(group_size)"))
    allocator = _SeatAllocator(problems.sparkSession, seats, rules, seed)
    allocator.hold_rounds(
        groups if groups.count() <= _GROUPS_AT_ONCE else allocator.hold_waves(groups)
    )
    return allocator.outcome()


def presolve_problems(
    problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize ``problems`` in a compact form, with the unconstrained optimal genes in ``favourite``.

    :func:`allocate_seats` and :func:`seat_shortages` accept the result in place of the problems, so these only need
    to be built and solved once.
    """
    solved = exact_optimum(
        problems, rules, keep=["group_size", *_LINES], with_slots=True
    )
    return _materialize_groups(
        solved.selectExpr(
            "group_id", "group_size", "slots", "genes AS favourite", *_LINES, *_ROUTES
        )
    )


class _SeatAllocator:
    """Runs the rounds of one allocation, writing their requests and results under ``folder``."""

    def __init__(
        self, spark: SparkSession, seats: int, rules: TripRules, seed: int
    ) -> None:
        self.folder = new_work_dir(spark, "seat-rounds")
        self._spark = spark
        self._seats = seats
        self._rules = rules
        self._seed = seed
        self._round_no = 0
        self._schemas: dict[str, str] = {}

    def hold_rounds(self, pending: DataFrame, max_rounds: float = math.inf) -> None:
        """Run allocation rounds until all ``pending`` groups are decided or ``max_rounds`` is reached."""
        num_partitions = task_count(self._spark)
        last_round = self._round_no + max_rounds
        while True:
            self._round_no += 1
            pending = pending.select(*_WAITING, "favourite").repartition(
                num_partitions, "group_id"
            )
            requests = _build_seat_requests(pending, self._seats, self._rules)
            feasible = self._write("wishes", requests, self._round_no).filter(
                "has_room"
            )
            accepted = self._write(
                "served",
                _select_accepted_groups(feasible, self._seats, self._seed),
                self._round_no,
            )
            if self._round_no == last_round:
                return
            route_sales = self._write(
                "tally",
                _aggregate_route_sales(feasible, accepted, self._rules),
                self._round_no,
            )
            [(leg_count, route_count)] = route_sales.selectExpr(
                "sum(demand)", "count_if(is_news)"
            ).collect()
            if not leg_count:
                return
            pending = _build_retry_groups(
                feasible,
                accepted,
                route_sales,
                route_count * _estimate_route_bytes(self._rules),
                self._seats,
            )
            num_partitions = min(num_partitions, math.ceil(leg_count / _LEGS_PER_TASK))

    def hold_waves(self, groups: DataFrame) -> DataFrame:
        """Process the materialized ``groups`` in sampled waves, and return the remainder once it fits in one batch."""
        pool = groups.select("group_id", "routes")
        inventory = _build_initial_inventory(groups, self._rules)
        for wave in itertools.count():
            first_round = self._round_no + 1
            demand = (
                pool.selectExpr("explode(routes) AS route")
                .groupBy("route")
                .agg(F.expr("count(*) AS demand"))
            )
            inventory = self._write(
                "stock", _with_demand(inventory, demand, self._seats), first_round
            )
            [(route_count, oversubscribed_count)] = inventory.selectExpr(
                "count(*)", "count_if(is_short)"
            ).collect()
            lottery = _draw_wave_lottery(
                pool,
                inventory.filter("is_short"),
                oversubscribed_count,
                self._seed,
                wave,
            )
            lottery = self._write("drawn", lottery, first_round)
            [(eligible_count, sampled_count)] = lottery.selectExpr(
                "count_if(NOT sold_out)", "count_if(called)"
            ).collect()
            is_last = eligible_count <= max(sampled_count, _GROUPS_AT_ONCE)
            selected = lottery.filter("NOT sold_out" if is_last else "called")
            pending = _semi_join_groups(groups, selected)
            if wave:
                sold = _join_sold_seats(
                    pending,
                    inventory.select("route", "sold"),
                    route_count * _estimate_route_bytes(self._rules),
                )
                pending = pending.drop("sold").join(sold, "group_id")
            if is_last:
                return pending
            self.hold_rounds(pending, _ROUNDS_PER_WAVE)

            seated, infeasible = (
                df.filter(f"round_no >= {first_round}") for df in self._decided()
            )
            decided = seated.select("group_id").union(infeasible.select("group_id"))
            pool = (
                lottery.filter("NOT sold_out")
                .select("group_id", "routes")
                .join(decided, "group_id", "left_anti")
            )
            pool = self._write("pool", pool, self._round_no)
            inventory = _update_inventory(inventory, seated, self._rules)

    def outcome(self) -> DataFrame:
        """Return ``group_id, genes, cost, round_no`` for all decided groups."""
        seated, unseated = self._decided()
        if "drawn" in self._schemas:
            unseated = unseated.union(
                self._read("drawn").filter("sold_out").select("group_id", "round_no")
            )
        return seated.select("group_id", "genes", "cost", "round_no").unionByName(
            unseated, allowMissingColumns=True
        )

    def _decided(self) -> tuple[DataFrame, DataFrame]:
        """Return the accepted requests, and ``group_id, round_no`` for requests with no feasible schedule."""
        requests = self._read("wishes")
        seated = requests.join(
            self._read("served"), ["group_id", "round_no"], "left_semi"
        )
        return seated, requests.filter("NOT has_room").select("group_id", "round_no")

    def _write(self, name: str, rows: DataFrame, round_no: int) -> DataFrame:
        stored = write_table(rows, f"{self.folder}/{name}/round_no={round_no}")
        self._schemas[name] = f"{stored.schema.toDDL()}, round_no int"
        return stored

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._schemas[name]).parquet(
            f"{self.folder}/{name}"
        )


def count_remaining_seats(
    bookings: DataFrame,
    lines: DataFrame,
    seats: int = DEFAULT_SEATS,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the remaining capacity of each booked flight as ``line_no, seats``; negative if overbooked.

    A booked leg takes a seat on the first flight matching its route and times, regardless of price. Duplicates
    count once.
    """
    booked_legs = match_legs(parse_bookings(bookings), lines, rules).filter(
        "line_no IS NOT NULL"
    )
    return booked_legs.groupBy("line_no").agg(F.expr(f"{seats:d} - count(*) AS seats"))


def seat_shortages(
    allocation: DataFrame,
    problems: DataFrame,
    seats: int = DEFAULT_SEATS,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare an ``allocation`` with unconstrained demand for each requested or allocated flight.

    ``problems`` is as in :func:`allocate_seats`.

    Returns:
        ``line_no``; ``wanted``, the seats needed by the groups' cheapest schedules; ``taken``, the seats
        allocated; and ``missing``, the demand in excess of ``seats``.
    """
    if not _is_presolved(problems):
        problems = exact_optimum(problems, rules, keep=_LINES).withColumnRenamed(
            "genes", "favourite"
        )
    schedules = problems.selectExpr("group_id", "favourite AS genes", *_LINES).join(
        allocation.selectExpr("group_id", "genes AS allocated"), "group_id", "left"
    )
    stride = rules.layout.stride
    leg_exprs = [
        f"""transform({column}, (lines, pos) -> struct(
                lines[genes[{stride} * pos + {slot}]] AS wanted, lines[allocated[{stride} * pos + {slot}]] AS taken))"""
        for slot, column in enumerate(_LINES)
    ]
    return (
        schedules.selectExpr(f"inline(concat({', '.join(leg_exprs)}))")
        .selectExpr("stack(2, true, wanted, false, taken) AS (is_wish, line_no)")
        .filter("line_no IS NOT NULL")
        .groupBy("line_no")
        .agg(
            F.expr("count_if(is_wish) AS wanted"),
            F.expr("count_if(NOT is_wish) AS taken"),
        )
        .selectExpr("*", f"greatest(wanted - {seats:d}, 0) AS missing")
    )


def _is_presolved(problems: DataFrame) -> bool:
    return {"slots", "favourite"} <= set(problems.columns)


def _materialize_groups(groups: DataFrame) -> DataFrame:
    return write_table(groups, new_work_dir(groups.sparkSession, "seat-groups"))


def _with_capacities(
    pending: DataFrame, capacities: DataFrame, seats: int, rules: TripRules
) -> tuple[DataFrame, int]:
    """Return the groups and the maximum capacity, modelling smaller flights as having the difference ``sold``."""
    overrides = capacities.filter("line_no IS NOT NULL AND seats IS NOT NULL")
    overrides = materialize(
        overrides.groupBy("line_no").agg(
            F.expr("greatest(min(bigint(seats)), 0) AS seats")
        )
    )
    [(max_seats,)] = overrides.selectExpr(f"greatest(max(seats), {seats:d})").collect()

    flights = pending.selectExpr(
        "explode(concat(out_line_no, return_line_no)) AS lines"
    )
    flights = flights.selectExpr(
        "lines[0] AS route", "posexplode(lines) AS (option, line_no)"
    ).distinct()
    sold_sql = f"sort_array(collect_list(struct(option, {max_seats:d} - coalesce(seats, {seats:d}) AS sold))).sold AS sold"
    padded_sql = f"concat(sold, array_repeat({max_seats - seats:d}L, {rules.max_options:d} - size(sold))) AS sold"
    routes = (
        flights.join(overrides, "line_no", "left")
        .groupBy("route")
        .agg(F.expr(sold_sql))
    )
    routes = materialize(routes.selectExpr("route", padded_sql))
    return (
        _materialize_groups(
            pending.drop(*_LINES).join(
                _join_sold_seats(pending, routes, estimate_size_bytes(routes)),
                "group_id",
            )
        ),
        max_seats,
    )


def _with_slots(
    problems: DataFrame, keep: Sequence[str], rules: TripRules
) -> DataFrame:
    """Add each group's packed ``slots``, which Spark stores and shuffles far faster than large nested arrays."""

    def pack(block: Arrays) -> Arrays:
        return {"slots": pack_slots(build_slot_tables(rules=rules, **block), rules)}

    return map_blocks(
        problems,
        pack,
        reads=["hi", *COST_COLUMNS],
        adds="slots binary",
        keep=keep,
        alike=["group_size"],
        cells_per_row=f"{len(COST_COLUMNS) * rules.max_options}L * group_size",
    )


def _semi_join_groups(groups: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter ``groups`` to those present in the materialized table ``selected``."""
    ids = selected.select("group_id")
    return broadcast_or_salted_join(
        groups, ids, estimate_size_bytes(ids), ["group_id"], ["group_id"]
    )


def _join_sold_seats(groups: DataFrame, routes: DataFrame, size: int) -> DataFrame:
    """Return ``group_id, sold`` by joining ``groups`` to a ``route, sold`` lookup table of about ``size`` bytes."""
    legs = groups.selectExpr("group_id", "posexplode(routes) AS (leg, route)")
    joined = broadcast_or_salted_join(
        legs, routes, size, ["route"], ["group_id", "leg"]
    )
    return joined.groupBy("group_id").agg(
        F.expr("sort_array(collect_list(struct(leg, sold))).sold AS sold")
    )


def _estimate_route_bytes(rules: TripRules) -> int:
    return 40 + 8 * rules.max_options


def _build_initial_inventory(groups: DataFrame, rules: TripRules) -> DataFrame:
    """Return each ``route`` the groups use, with its number of flights ``offered`` and their initial ``sold`` counts."""
    legs = groups.selectExpr(
        "inline(arrays_zip(routes, offered, sold)) AS (route, offered, sold)"
    )
    sold_sql = ", ".join(f"max(sold[{option}])" for option in range(rules.max_options))
    return legs.groupBy("route", "offered").agg(F.expr(f"array({sold_sql}) AS sold"))


def _update_inventory(
    inventory: DataFrame, seated: DataFrame, rules: TripRules
) -> DataFrame:
    """Add the seats of the newly ``seated`` groups to the ``sold`` counts in ``inventory``."""
    legs = seated.selectExpr("inline(arrays_zip(routes, options)) AS (route, option)")
    sales_sql = ", ".join(
        f"count_if(option = {option})" for option in range(rules.max_options)
    )
    route_sales = legs.groupBy("route").agg(F.expr(f"array({sales_sql}) AS sales"))
    sold_sql = "coalesce(zip_with(sold, sales, (a, b) -> a + b), sold) AS sold"
    return inventory.join(route_sales, "route", "left").selectExpr(
        "route", "offered", sold_sql
    )


def _with_demand(inventory: DataFrame, demand: DataFrame, seats: int) -> DataFrame:
    """Add each route's ``demand``, its ``free`` seats, and an ``is_short`` flag for oversubscribed routes."""
    free_sql = f"aggregate(slice(sold, 1, offered), 0D, (total, taken) -> total + ({seats:d} - taken)) AS free"
    return (
        inventory.join(demand, "route", "left")
        .selectExpr("*", free_sql)
        .selectExpr("*", "free < demand AS is_short")
    )


def _draw_wave_lottery(
    pool: DataFrame, oversubscribed: DataFrame, route_count: int, seed: int, wave: int
) -> DataFrame:
    """Sample groups for a wave, each at the sampling rate of its most constrained route.

    ``called`` flags sampled groups, and ``sold_out`` flags those with a sold-out route. Each group's ``routes`` are
    filtered to those in ``oversubscribed``.
    """
    rate_sql = (
        f"IF(free = 0, 0, (free + {_STANDBY_LEGS}) * pow(2, {wave}) / demand) AS chance"
    )
    legs = pool.selectExpr("group_id", "posexplode_outer(routes) AS (leg, route)")
    legs = broadcast_or_salted_join(
        legs,
        oversubscribed.selectExpr("route", rate_sql),
        48 * route_count,
        ["route"],
        ["group_id"],
        "left",
    )
    # Keep each group's first row so that it stays in the pool even if none of its routes is oversubscribed.
    contested = legs.filter("chance IS NOT NULL OR coalesce(leg, 0) = 0")
    group_rates = contested.groupBy("group_id").agg(
        F.expr("min(chance) AS chance"),
        F.expr("collect_list(IF(chance IS NULL, NULL, route)) AS routes"),
    )
    random_sql = f"pmod(xxhash64({seed:d}L, group_id, {wave}), {_LOTS}) / {_LOTS}"
    return group_rates.selectExpr(
        "group_id",
        "routes",
        "chance <=> 0 AS sold_out",
        f"{random_sql} < coalesce(chance, 1) AS called",
    )


def _build_seat_requests(pending: DataFrame, seats: int, rules: TripRules) -> DataFrame:
    """Flag feasible groups with ``has_room`` and find their cheapest schedules and per-leg ``options``.

    ``favourite`` holds a group's optimal genes from when more seats were free, or -1 if there are none. As long as
    they remain feasible they are still optimal, so the solver is skipped for that group.
    """
    stride = rules.layout.stride

    def solve(block: Arrays) -> Arrays:
        group_size = block["routes"].shape[1] // 2
        slots = unpack_slots(block["slots"], rules)
        has_capacity = (
            block["sold"] + _count_legs_on_same_route(block["routes"])[:, :, None]
            <= seats
        )
        available = group_by_slot(
            rules, has_capacity[:, :group_size], has_capacity[:, group_size:], fill=True
        ).all(axis=0)
        available &= slots.value < UNAVAILABLE
        is_feasible = available.any(axis=2).all(axis=1)
        previous_genes = block["favourite"][:, : available.shape[1]]
        can_reuse = (previous_genes[:, 0] >= 0) & np.take_along_axis(
            available, previous_genes[:, :, None], axis=2
        ).all(axis=(1, 2))
        genes, unsolved = (
            np.where(can_reuse[:, None], previous_genes, 0),
            is_feasible & ~can_reuse,
        )
        if unsolved.any():
            genes[unsolved] = find_optimal_genes(
                restrict_options(slots.at(unsolved), available[unsolved]),
                group_size,
                rules,
            )
        options = np.hstack([genes[:, slot::stride][:, :group_size] for slot in (0, 1)])
        value, late, early = (
            np.take_along_axis(table, genes[:, :, None], axis=2)[:, :, 0]
            for table in slots
        )
        cost = value.sum(axis=1) + meeting_cost(
            late.max(axis=1), early.max(axis=1), group_size, rules
        )
        genes = np.pad(genes, ((0, 0), (0, 2 * group_size - genes.shape[1])))
        return {
            "has_room": is_feasible,
            "genes": genes,
            "options": options,
            "cost": cost,
        }

    return map_blocks(
        pending,
        solve,
        reads=["slots", "favourite", "routes", "sold"],
        adds="has_room boolean, genes array<int>, options array<int>, cost bigint",
        keep=_WAITING,
        alike=["group_size"],
        cells_per_row=solver_cells_sql(rules),
    )


def _count_legs_on_same_route(routes: np.ndarray) -> np.ndarray:
    """For each leg of each group, count the group's legs on the same route."""
    unique_routes, route_indices = np.unique(routes, return_inverse=True)
    keys = (
        route_indices.reshape(routes.shape)
        + len(unique_routes) * np.arange(len(routes))[:, None]
    )
    _, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[key_indices].reshape(routes.shape)


def _select_accepted_groups(requests: DataFrame, seats: int, seed: int) -> DataFrame:
    """Return ``group_id, group_size`` for the groups that get a seat on every leg.

    No single task receives all requests for a hot flight. Spark's window group limit truncates them to the seat count
    before the shuffle, by default for up to 1,000 seats. Above that, they are ranked across range partitions. Both
    paths produce the same ranks.
    """
    leg_requests = requests.selectExpr(
        "group_id",
        "group_size",
        "pressure",
        f"xxhash64({seed:d}L, group_id) AS lot",
        "inline(transform(options, (option, leg) -> struct(routes[leg] AS route, option, sold[leg][option] AS sold)))",
    )
    flight_keys = ["route", "option"]
    sort_keys = ["pressure", "lot", "group_id"]
    if seats <= int(requests.sparkSession.conf.get(_EARLY_CUT_LIMIT)):
        ranked = leg_requests.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(flight_keys).orderBy(sort_keys)),
        )
    else:
        ranked = with_running_totals(
            leg_requests, flight_keys, sort_keys, {"ahead": ROW_NUMBER}
        ).selectExpr("*", "ahead + 1 AS place")
    granted = ranked.filter(f"place <= {seats:d} AND sold + place <= {seats:d}")
    return (
        granted.groupBy("group_id", "group_size")
        .count()
        .filter("count = 2 * group_size")
        .drop("count")
    )


def _aggregate_route_sales(
    requests: DataFrame, accepted: DataFrame, rules: TripRules
) -> DataFrame:
    """Aggregate a round's ``sales`` for each ``route`` with unmet ``demand``.

    ``is_news`` flags routes that rejected groups need an update for: those with sales or more than one pending leg.
    """
    flagged = requests.join(
        accepted.selectExpr("group_id", "true AS served"), "group_id", "left"
    )
    legs = flagged.selectExpr(
        "served", "inline(arrays_zip(routes, options)) AS (route, option)"
    )
    sales_sql = ", ".join(
        f"count_if(served AND option = {option})" for option in range(rules.max_options)
    )
    route_sales = legs.groupBy("route").agg(
        F.expr(f"IF(count(served) > 0, array({sales_sql}), NULL) AS sales"),
        F.expr("count_if(served IS NULL) AS demand"),
    )
    return route_sales.filter("demand > 0").selectExpr(
        "*", "sales IS NOT NULL OR demand > 1 AS is_news"
    )


def _build_retry_groups(
    requests: DataFrame,
    accepted: DataFrame,
    route_sales: DataFrame,
    update_bytes: int,
    seats: int,
) -> DataFrame:
    """Return the rejected groups with updated ``sold`` counts and ``pressure`` for the next round.

    ``pressure`` estimates the negative log probability of a group getting all its seats if requests were ranked randomly.
    """
    rejected = requests.join(accepted, "group_id", "left_anti").withColumnRenamed(
        "genes", "favourite"
    )
    legs = rejected.selectExpr("group_id", "posexplode(routes) AS (leg, route)")
    joined = broadcast_or_salted_join(
        legs,
        route_sales.filter("is_news"),
        update_bytes,
        ["route"],
        ["group_id", "leg"],
        "left",
    )
    updates = joined.groupBy("group_id").agg(
        F.expr("sort_array(collect_list(struct(leg, sales, demand))) AS news")
    )

    sold_sql = "zip_with(sold, news.sales, (before, since) -> coalesce(zip_with(before, since, (a, b) -> a + b), before))"
    demand_ratios_sql = f"zip_with(sold, news.demand, (taken, demand) -> demand / greatest({seats:d} - array_min(taken), 1))"
    pressure_sql = f"aggregate({demand_ratios_sql}, 0D, (total, against) -> total + ln(greatest(against, 1)))"
    return (
        rejected.join(updates, "group_id")
        .withColumn("sold", F.expr(sold_sql))
        .withColumn("pressure", F.expr(pressure_sql))
    )
