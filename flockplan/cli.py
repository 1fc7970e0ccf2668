"""Plan group travel from the command line. Tables are Parquet; the timetable is text."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flockplan import streaming
from flockplan.operators.backtest import backtest_plan_costs
from flockplan.operators.batches import DEFAULT_BATCHES
from flockplan.operators.budget import DEFAULT_ALLOWANCE
from flockplan.operators.disruptions import (
    cancellation_fallbacks,
    critical_flights,
    repair_bookings,
)
from flockplan.operators.problems import UnplannableError, build_planning_problems
from flockplan.operators.roster import flatten_groups
from flockplan.operators.seats import DEFAULT_SEATS
from flockplan.operators.timetable import (
    TimetableError,
    build_airport_menus,
    apply_changes,
    is_relevant_line,
)
from flockplan.plans.batches import plan_batches
from flockplan.plans.travel import (
    PlanOptions,
    plan_groups,
    plan_requests,
    plan_roster,
    plan_with_seats,
    plan_within_budget,
)
from flockplan.queries.catalog import all_queries
from flockplan.schemas import FLIGHT_CAPACITIES
from flockplan.session import build_session
from flockplan.settings import (
    DEFAULT_RULES,
    DEFAULT_SEARCH,
    Layout,
    SearchSettings,
    TripRules,
)
from flockplan.sources.itinerary_files import write_itineraries
from flockplan.sources.tables import read_table, create_single_request_df, write_table
from flockplan.sources.timetable_text import parse_and_validate_flights, read_lines

_PATH_FLAGS = {
    "timetable": "timetable text: a file, or a folder of them in name order; or a .parquet table of numbered lines",
    "groups": "table of nested groups",
    "roster": "table of sign-ups",
    "bookings": "table of bookings",
    "changes": "table of edits to the timetable",
    "data": "folder with the tables as NAME.parquet",
    "inbox": "folder in which Parquet files arrive",
    "output": "folder for the results",
}
_RULE_FLAGS = {
    "destination": (str, "where the groups meet"),
    "layout": (Layout, "chained or paired"),
    "max_options": (int, "flights per route to choose from"),
    "surcharge": (int, "price of the extra rental day"),
}
_SEARCH_FLAGS = {
    "seed": (int, "fixes every random draw"),
    "population": (int, "candidates per generation"),
    "generations": (int, "generations to score"),
    "step": (int, "how far a mutation moves a gene"),
    "mutation_rate": (float, "share of children made by mutation"),
    "elite": (float, "share of a generation that survives"),
    "patience": (int, "stop after this many generations without a lower cost"),
}
# Maps each streaming job name to its class and static inputs.
_STREAM_JOBS = {
    "timetable": (streaming.TimetableIngest, ()),
    "fares": (streaming.DailyFares, ()),
    "alerts": (streaming.DisruptionAlerts, ("timetable", "bookings")),
    "rosters": (streaming.RosterPlans, ("timetable",)),
    "requests": (streaming.RequestLedger, ("timetable", "groups")),
    "candidates": (streaming.BestCandidates, ("timetable", "groups")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid settings and strict validation failures exit with a one-line error message."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.options = _build_plan_options(arguments)
    except ValueError as error:
        parser.error(str(error))
    try:
        arguments.run(build_session(f"flockplan {arguments.command}"), arguments)
    except (TimetableError, UnplannableError) as error:
        parser.exit(1, f"flockplan: {error}\n")


def _run_plan(spark: SparkSession, arguments: Namespace) -> None:
    """Plan all nested groups, or only the requested ones."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = _lines(spark, arguments)
    if arguments.requests is not None:
        requests = read_table(spark, "plan_requests", arguments.requests)
    elif arguments.group_ids is not None:
        requests = create_single_request_df(spark, arguments.group_ids)
    else:
        _publish_itineraries(
            plan_groups(groups, lines, arguments.output, arguments.options), arguments
        )
        return
    _publish_itineraries(
        plan_requests(requests, groups, lines, arguments.output, arguments.options),
        arguments,
    )


def _run_plan_roster(spark: SparkSession, arguments: Namespace) -> None:
    """Plan the groups in a flat table of sign-ups."""
    entries = read_table(spark, "roster_entries", arguments.roster)
    lines = _lines(spark, arguments)
    _publish_itineraries(
        plan_roster(entries, lines, arguments.output, arguments.options), arguments
    )


def _run_plan_batches(spark: SparkSession, arguments: Namespace) -> None:
    """Plan nested groups in batches; rerun with the same output path to resume."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = _lines(spark, arguments)
    output = plan_batches(
        groups,
        lines,
        arguments.output,
        arguments.batches,
        arguments.only,
        arguments.options,
        arguments.at_once,
    )
    _publish_itineraries(output.itineraries(), arguments)


def _run_plan_seats(spark: SparkSession, arguments: Namespace) -> None:
    """Plan nested groups subject to each flight's seat capacity."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = _lines(spark, arguments)
    capacities = (
        spark.read.schema(FLIGHT_CAPACITIES).parquet(arguments.capacities)
        if arguments.capacities
        else None
    )
    itineraries = plan_with_seats(
        groups,
        lines,
        arguments.output,
        arguments.seats,
        arguments.seed,
        arguments.options,
        capacities,
    )
    _publish_itineraries(itineraries, arguments)


def _run_plan_budget(spark: SparkSession, arguments: Namespace) -> None:
    """Plan nested groups to minimise wait time within a shared budget."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = _lines(spark, arguments)
    _publish_itineraries(
        plan_within_budget(
            groups, lines, arguments.output, arguments.allowance, arguments.options
        ),
        arguments,
    )


def _run_repair(spark: SparkSession, arguments: Namespace) -> None:
    """Keep booked flights that are still valid after timetable changes, and rebook other legs at the lowest cost."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = apply_changes(
        _lines(spark, arguments),
        read_table(spark, "timetable_changes", arguments.changes),
    )
    legs = repair_bookings(
        read_table(spark, "bookings", arguments.bookings),
        groups,
        lines,
        arguments.options.rules,
    )
    _save_table(legs, arguments, "legs")


def _run_fallbacks(spark: SparkSession, arguments: Namespace) -> None:
    """Find each group's best fallback schedule per planned flight, and the total cost of each cancellation."""
    roster = flatten_groups(read_table(spark, "travel_groups", arguments.groups))
    rules = arguments.options.rules
    problems = build_planning_problems(
        roster, build_airport_menus(_lines(spark, arguments), rules), rules
    )
    fallbacks = _save_table(
        cancellation_fallbacks(problems, rules), arguments, "fallbacks"
    )
    _save_table(critical_flights(fallbacks), arguments, "critical_flights")


def _run_backtest(spark: SparkSession, arguments: Namespace) -> None:
    """Replay timetable changes and track each group's minimum cost by day."""
    groups = read_table(spark, "travel_groups", arguments.groups)
    lines = _lines(spark, arguments)
    changes = read_table(spark, "timetable_changes", arguments.changes)
    _save_table(
        backtest_plan_costs(groups, lines, changes, arguments.options.rules),
        arguments,
        "cost_history",
    )


def _run_load_timetable(spark: SparkSession, arguments: Namespace) -> None:
    """Parse timetable text into a table of numbered flights and a table of rejected lines."""
    rejects_path = None if arguments.strict else f"{arguments.output}/rejected_lines"
    parse_and_validate_flights(_lines(spark, arguments), rejects_path).write.parquet(
        f"{arguments.output}/flights"
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Merge incoming files into a streaming job's tables; rerun with the same output path to resume."""
    job = _build_stream_job(spark, arguments)
    if arguments.every:
        job.start(
            job.watch(arguments.inbox), processingTime=arguments.every
        ).awaitTermination()
    else:
        job.catch_up(arguments.inbox)
        job.result().show(truncate=40)


def _build_stream_job(spark: SparkSession, arguments: Namespace) -> streaming.StreamJob:
    output_dir = arguments.output
    rules = arguments.options.rules
    if arguments.job == "timetable":
        return streaming.TimetableIngest(spark, output_dir, rules)
    if arguments.job == "fares":
        return streaming.DailyFares(spark, output_dir)
    lines = _lines(spark, arguments)
    if arguments.job == "alerts":
        return streaming.DisruptionAlerts(
            output_dir, read_table(spark, "bookings", arguments.bookings), lines, rules
        )
    menus = build_airport_menus(lines, rules)
    if arguments.job == "rosters":
        return streaming.RosterPlans(output_dir, menus, rules)
    groups = read_table(spark, "travel_groups", arguments.groups)
    if arguments.job == "requests":
        return streaming.RequestLedger(
            output_dir, groups, menus, rules, arguments.options.search
        )
    return streaming.BestCandidates(
        output_dir, build_planning_problems(flatten_groups(groups), menus, rules), rules
    )


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _lines(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.timetable.rstrip("/").endswith(".parquet"):
        return read_table(spark, "timetable_lines", arguments.timetable)
    line_filter = (
        is_relevant_line(arguments.destination) if "destination" in arguments else None
    )
    return read_lines(spark, arguments.timetable, only=line_filter)


def _save_table(df: DataFrame, arguments: Namespace, name: str) -> DataFrame:
    saved_df = write_table(df, f"{arguments.output}/{name}")
    print(f"{saved_df.count()} rows are in {arguments.output}/{name}")
    return saved_df


def _publish_itineraries(itineraries: DataFrame, arguments: Namespace) -> None:
    print(f"{itineraries.count()} itinerary rows are in {arguments.output}/itineraries")
    if arguments.csv:
        print(f"published as {write_itineraries(itineraries, arguments.csv)}")


def _build_plan_options(arguments: Namespace) -> PlanOptions:
    """Build plan options from the parsed arguments, using defaults for options the command doesn't expose."""
    arg_values = vars(arguments)
    rules = TripRules(
        **{name: arg_values[name] for name in _RULE_FLAGS if name in arg_values}
    )
    search = SearchSettings(
        **{name: arg_values[name] for name in _SEARCH_FLAGS if name in arg_values}
    )
    return PlanOptions(
        rules,
        search if arg_values.get("method") == "genetic" else None,
        arg_values.get("strict", False),
    )


def _parse_amount(text: str) -> int:
    if not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not a whole number of at least 0")
    return int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flockplan", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    selection_group = _add_planning_args(
        add_command("plan", _run_plan), "groups"
    ).add_mutually_exclusive_group()
    selection_group.add_argument(
        "--group-ids", help="plan only these comma-separated ids"
    )
    selection_group.add_argument(
        "--requests",
        metavar="PATH",
        help="plan only the groups that this table of requests names",
    )

    _add_planning_args(add_command("plan-roster", _run_plan_roster), "roster")

    batches_parser = _add_planning_args(
        add_command("plan-batches", _run_plan_batches), "groups"
    )
    batches_parser.add_argument(
        "--batches",
        type=int,
        default=DEFAULT_BATCHES,
        help="number of batches (%(default)s)",
    )
    batches_parser.add_argument(
        "--only", type=int, nargs="+", metavar="BATCH", help="plan only these batches"
    )
    batches_parser.add_argument(
        "--at-once",
        type=int,
        default=DEFAULT_BATCHES,
        help="batches per Spark job (%(default)s)",
    )

    seats_parser = _add_itinerary_args(
        add_command("plan-seats", _run_plan_seats), "groups"
    )
    seats_parser.add_argument(
        "--seats",
        type=_parse_amount,
        default=DEFAULT_SEATS,
        help="seats on every flight (%(default)s)",
    )
    seats_parser.add_argument(
        "--capacities",
        metavar="PATH",
        help="table of line_no, seats for flights of another size",
    )
    seats_parser.add_argument(
        "--seed",
        type=int,
        default=0,
        help="draws the lottery for contested seats (%(default)s)",
    )

    _add_itinerary_args(
        add_command("plan-budget", _run_plan_budget), "groups"
    ).add_argument(
        "--allowance",
        type=_parse_amount,
        default=DEFAULT_ALLOWANCE,
        help="money per member above the least (%(default)s)",
    )

    for name, handler, tables in (
        ("repair", _run_repair, ["changes", "bookings"]),
        ("fallbacks", _run_fallbacks, []),
        ("backtest", _run_backtest, ["changes"]),
    ):
        subparser = add_command(name, handler)
        _add_path_args(subparser, "timetable", "groups", *tables, "output")
        _add_settings_group(subparser, "rules of the trip", _RULE_FLAGS, DEFAULT_RULES)

    _add_validated_path_args(
        add_command("load-timetable", _run_load_timetable), "timetable", "output"
    )

    job_subparsers = add_command("stream", _stream).add_subparsers(
        dest="job", required=True
    )
    for name, (job_class, static_inputs) in _STREAM_JOBS.items():
        subparser = job_subparsers.add_parser(
            name, help=job_class.__doc__.splitlines()[0]
        )
        _add_path_args(subparser, "inbox", "output", *static_inputs)
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look this often, such as '1 minute'",
        )
        _add_settings_group(subparser, "rules of the trip", _RULE_FLAGS, DEFAULT_RULES)
        if job_class is streaming.RequestLedger:
            _add_method_args(subparser)

    query_subparsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        _add_path_args(subparser, "data")
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the result here instead of showing its first rows",
        )
    return parser


def _add_planning_args(parser: ArgumentParser, travellers_arg: str) -> ArgumentParser:
    _add_method_args(_add_itinerary_args(parser, travellers_arg))
    return parser


def _add_itinerary_args(parser: ArgumentParser, travellers_arg: str) -> ArgumentParser:
    _add_validated_path_args(parser, "timetable", travellers_arg, "output")
    parser.add_argument(
        "--csv",
        metavar="PATH",
        help="also publish the itineraries as comma-separated files",
    )
    _add_settings_group(parser, "rules of the trip", _RULE_FLAGS, DEFAULT_RULES)
    return parser


def _add_method_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--method",
        choices=["exact", "genetic"],
        default="exact",
        help="how to solve (%(default)s)",
    )
    _add_settings_group(
        parser, "settings of --method genetic", _SEARCH_FLAGS, DEFAULT_SEARCH
    )


def _add_validated_path_args(parser: ArgumentParser, *names: str) -> None:
    _add_path_args(parser, *names)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of reporting it",
    )


def _add_path_args(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_PATH_FLAGS[name]
        )


def _add_settings_group(
    parser: ArgumentParser, title: str, flag_specs: dict, defaults: object
) -> None:
    group = parser.add_argument_group(title)
    for name, (arg_type, help_text) in flag_specs.items():
        default = getattr(defaults, name)
        group.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=f"{help_text} (%(default)s)",
        )
