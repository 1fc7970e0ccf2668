"""Check exact built-in queries against their reference SQL on ordinary, edge-case and skewed datasets.

Reports are also compared with a pure Python reference, and every query is tested on empty input.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from flockplan.queries.catalog import all_queries
from tests import sample_tables
from tests.by_hand import ReferenceQueries
from tests.helpers import to_multiset, run_sql

QUERIES = all_queries()
SKEW_SENSITIVE = [
    "audit_bookings",
    "best_cost_history",
    "connecting_flights",
    "merge_timetable_changes",
    "number_options",
    "plan_flat_roster",
    "plan_requested_groups",
    "rank_candidates",
    "repair_bookings",
    "route_coverage",
    "shared_problems",
    "traveller_waits",
    "upsert_itineraries",
]


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
COMPARISONS = [
    *(("skewed", name) for name in SKEW_SENSITIVE),
    *(
        (tables, name)
        for name in QUERIES_WITH_SQL
        for tables in ("awkward", "ordinary")
    ),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, data_root, awkward_dir):
    return {
        "ordinary": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "skewed": sample_tables.write_tables(
            sample_tables.skewed(), tmp_path_factory.mktemp("skewed")
        ),
        "empty": sample_tables.write_tables({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def by_hand(folders):
    return {
        tables: ReferenceQueries(folders[tables]) for tables in ("awkward", "ordinary")
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since each small query barely saturates one core."""

    def run_query(tables, name):
        df = QUERIES[name](spark, folders[tables])
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(
            (params["tables"], params["name"]) for params in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), COMPARISONS)
def test_query_matches_sql_reference(results, folders, tables, name):
    expected_columns, expected_rows = run_sql(folders[tables], get_reference_sql(name))
    columns, rows = results[tables, name].result()
    assert expected_rows
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize("tables", ["awkward", "ordinary"])
@pytest.mark.parametrize(
    "name", [name for name in vars(ReferenceQueries) if not name.startswith("_")]
)
def test_query_matches_python_reference(results, by_hand, tables, name):
    expected = to_multiset(getattr(by_hand[tables], name)())
    assert expected and to_multiset(results[tables, name].result()[1]) == expected


@pytest.mark.parametrize(("tables", "name"), [("empty", name) for name in QUERIES])
def test_query_returns_no_rows_for_empty_input(results, tables, name):
    columns, rows = results[tables, name].result()
    assert columns
    assert rows == []
