"""Queries over the flights that travellers booked themselves."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators import bookings
from flockplan.operators.itinerary import build_itineraries
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.ranking import best_candidate
from flockplan.operators.requests import select_groups
from flockplan.operators.roster import flatten_groups
from flockplan.operators.scoring import schedule_cost
from flockplan.operators.skew import KeySet
from flockplan.plans.updates import ItineraryStore
from flockplan.queries.dataset import Dataset
from flockplan.session import materialize, new_work_dir


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking's flight times into minutes after midnight, or null if malformed."""
    return bookings.parse_bookings(Dataset(spark, data_dir).table("bookings")).select(
        "group_id",
        "pos",
        "out_depart_min",
        "out_arrive_min",
        "return_depart_min",
        "return_arrive_min",
    )


def audit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each booked leg for malformed values, an unknown flight or a price mismatch."""
    dataset = Dataset(spark, data_dir)
    return bookings.audit_bookings(dataset.table("bookings"), dataset.lines).drop(
        "booked_at"
    )


def booking_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fully booked groups and report how much the optimal plan would have saved."""
    dataset = Dataset(spark, data_dir)
    return bookings.booking_savings(dataset.table("bookings"), dataset.problems)


def upsert_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bookings into a store, then upsert the itinerary of each requested group's best candidate."""
    dataset = Dataset(spark, data_dir)
    store = ItineraryStore(spark, new_work_dir(spark, "stored-itineraries"))
    store.load(dataset.table("bookings"))
    roster = materialize(
        flatten_groups(select_groups(dataset.groups, dataset.table("plan_requests")))
    )
    candidates = KeySet(roster, ["group_id"]).narrow(dataset.candidates)
    best_candidates = best_candidate(
        schedule_cost(candidates, build_planning_problems(roster, dataset.menus))
    )
    store.merge(build_itineraries(best_candidates, roster, dataset.menus))
    return store.read()
