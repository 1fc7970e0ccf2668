"""Reports on candidate populations and on the flight demand from the best candidates."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators import demand, populations, scoring
from flockplan.operators.batches import assign_batches
from flockplan.queries.dataset import Dataset


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's population: candidates with null genes, schedule diversity and cost distribution."""
    dataset = Dataset(spark, data_dir)
    return populations.population_stats(dataset.candidates, dataset.scored)


def fare_wait_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's candidates on the Pareto frontier of monetary cost versus wait time."""
    return populations.fare_wait_frontier(Dataset(spark, data_dir).scored)


def cost_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's best candidate across a range of wait time weights."""
    return populations.cost_weight_sweep(Dataset(spark, data_dir).scored)


def best_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of improvements to each group's best known cost."""
    dataset = Dataset(spark, data_dir)
    scored = scoring.schedule_cost(
        dataset.candidates, dataset.problems, keep_shard=True
    )
    return populations.best_cost_history(scored, dataset.candidates, complete=True)


def cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cost quantiles for each group size."""
    return populations.cost_quantiles(Dataset(spark, data_dir).scored)


def explored_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of evaluated schedules, per day and overall."""
    return populations.explored_schedules(Dataset(spark, data_dir).scored)


def frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights that account for at least 0.1% of all candidate legs."""
    return demand.frequent_flights(Dataset(spark, data_dir).legs)


def flight_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seats to book on each flight if every group uses its best candidate."""
    return demand.flight_loads(Dataset(spark, data_dir).best_itineraries)


def wait_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute group wait time to the origin airports of the last arrivals and first departures."""
    return demand.wait_bottlenecks(Dataset(spark, data_dir).best_itineraries)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the best candidates' traveller counts, fares and wait time by batch and origin airport."""
    dataset = Dataset(spark, data_dir)
    return demand.spend_rollup(dataset.best_itineraries, assign_batches(dataset.groups))
