"""Shared test utilities."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb

from flockplan import schemas
from flockplan.session import create_literal_df
from flockplan.sources.tables import SCHEMAS

# Two travellers' routes with two options each, small enough to score by hand.
TINY_TIMETABLE = [
    "AAA,HUB,6:00,8:00,100",
    "HUB,AAA,9:00,11:00,120",
    "BBB,HUB,7:00,9:00,200",
    "HUB,BBB,8:30,10:30,90",
    "AAA,HUB,10:00,12:00,260",
    "HUB,AAA,17:00,19:00,80",
    "BBB,HUB,11:00,12:30,150",
    "HUB,BBB,18:00,20:00,110",
]


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 3) + timedelta(hours=hours)


def create_lines_df(spark, texts):
    return create_literal_df(spark, enumerate(texts, start=1), schemas.TIMETABLE_LINES)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def parse_genes(text: str | None) -> list[int] | None:
    return None if text is None else [int(gene) for gene in text.split(",")]


def get_file_mtimes(directory) -> dict[str, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_plausible(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations of its expected value."""
    assert (
        abs(count - trials * probability)
        <= 5 * (trials * probability * (1 - probability)) ** 0.5
    )


def assert_uniform(values, choices) -> None:
    counts = Counter(values)
    assert counts and set(counts) <= set(choices)
    for choice in choices:
        assert_plausible(counts[choice], counts.total(), 1 / len(choices))


def get_shuffle_schemas(df) -> list[str]:
    """Return the schema of each shuffle exchange in the physical plan of ``df``."""

    def find_exchange_schemas(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for i in range(node.children().size()):
            yield from find_exchange_schemas(node.children().apply(i))

    return list(
        find_exchange_schemas(df._jdf.queryExecution().executedPlan().initialPlan())
    )
