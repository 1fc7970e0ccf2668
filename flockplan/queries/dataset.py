"""Access to the input tables and the derived DataFrames that most queries share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flockplan.functions.genes import genes_text
from flockplan.operators.itinerary import build_itineraries
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.ranking import best_candidate
from flockplan.operators.roster import flatten_groups
from flockplan.operators.scoring import (
    resolve_legs,
    schedule_cost,
    filter_valid_candidates,
)
from flockplan.operators.timetable import build_airport_menus, parse_flights
from flockplan.sources.tables import read_table


class Dataset:
    """The tables stored at ``<data_dir>/<name>.parquet``. Every property is a lazy DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read the input table ``name``."""
        return read_table(self._spark, name, f"{self._data_dir}/{name}.parquet")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("timetable_lines")

    @cached_property
    def groups(self) -> DataFrame:
        return self.table("travel_groups")

    @cached_property
    def candidates(self) -> DataFrame:
        return self.table("candidates")

    @cached_property
    def flights(self) -> DataFrame:
        return parse_flights(self.lines)

    @cached_property
    def menus(self) -> DataFrame:
        return build_airport_menus(self.lines)

    @cached_property
    def roster(self) -> DataFrame:
        return flatten_groups(self.groups)

    @cached_property
    def problems(self) -> DataFrame:
        return build_planning_problems(self.roster, self.menus)

    @cached_property
    def legs(self) -> DataFrame:
        return resolve_legs(filter_valid_candidates(self.candidates, self.problems))

    @cached_property
    def scored(self) -> DataFrame:
        return schedule_cost(self.candidates, self.problems)

    @cached_property
    def best(self) -> DataFrame:
        return best_candidate(self.scored)

    @cached_property
    def best_itineraries(self) -> DataFrame:
        return build_itineraries(self.best, self.roster, self.menus)


def select_with_gene_strings(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, formatting those whose name ends in ``genes`` as comma-separated strings."""
    return df.select(
        *(
            genes_text(name).alias(name) if name.endswith("genes") else name
            for name in columns
        )
    )
