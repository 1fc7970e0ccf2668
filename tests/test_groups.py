import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from flockplan.operators.batches import assign_batches, batch_manifest
from flockplan.operators.per_group import _conform_to_schema, apply_per_group
from flockplan.operators.roster import collect_rosters, flatten_groups
from flockplan.session import create_literal_df
from flockplan.sources.tables import create_groups_df
from tests.helpers import to_multiset


@pytest.fixture
def readings(spark):
    rows = [("a", 3, 30), ("b", 1, 5), ("a", 1, 10), (None, 1, 7), ("a", 2, 20)]
    return create_literal_df(spark, rows, "sensor string, tick int, value bigint")


@pytest.mark.parametrize("page_size", [2, 10_000])
def test_flatten_and_collect_round_trip(awkward, page_size):
    groups = awkward.groups.where(
        "size(members) > 0 AND NOT exists(members, member -> member IS NULL)"
    )
    collected = collect_rosters(flatten_groups(groups).repartition(5), page_size)
    assert to_multiset(collected) == to_multiset(groups.select("group_id", "members"))


def test_batches_are_assigned_round_robin_in_input_order(spark):
    groups = create_groups_df(
        spark, {name: [("Ana", "AAA")] * size for size, name in enumerate("hgfedcba")}
    )
    manifest = batch_manifest(assign_batches(groups, num_batches=3), page_size=6)
    assert sorted(
        manifest.select("batch_id", "page_no", "group_ids", "traveller_count").collect()
    ) == [
        (0, 0, "h,e", 3),
        (0, 1, "b", 6),
        (1, 0, "g,d", 5),
        (1, 1, "a", 7),
        (2, 0, "f,c", 7),
    ]


def test_apply_per_group_passes_complete_sorted_groups(readings):
    def compute_running_total(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"total": group.value.cumsum(), "sensor": group.sensor})[
            group.sensor != "b"
        ]

    totals = apply_per_group(
        readings,
        compute_running_total,
        ["sensor"],
        ["tick"],
        "sensor string, total int",
    )
    assert to_multiset(totals) == to_multiset(
        [("a", 10), ("a", 30), ("a", 60), (None, 7)]
    )


@pytest.mark.parametrize(
    "function",
    [
        lambda group: group,
        lambda group: pd.DataFrame({"total": ["many"]}),
        lambda group: pd.DataFrame({"total": [1.5]}),
        lambda group: [1],
    ],
    ids=["other columns", "text for a number", "fraction", "no table"],
)
def test_output_schema_mismatch_raises_descriptive_error(readings, function):
    with pytest.raises(
        PythonException,
        match=r"output for group \{'sensor': .*does not fit the declared schema",
    ):
        apply_per_group(readings, function, ["sensor"], ["tick"], "total int").collect()


@pytest.mark.parametrize(
    ("value", "kind"), [(7, "string"), ("007", "int"), (0.25, "boolean")]
)
def test_type_mismatch_error_includes_column_name(readings, value, kind):
    def make_constant_output(_):
        return pd.DataFrame({"fine": [1], "odd": [value]})

    with pytest.raises(PythonException, match="column 'odd': expected"):
        apply_per_group(
            readings, make_constant_output, ["sensor"], [], f"fine int, odd {kind}"
        ).collect()


@pytest.mark.parametrize(
    ("values", "kind", "fits"),
    [
        (pa.array([1, None]), pa.int8(), True),
        (pa.array([0.5, None]), pa.float32(), True),
        (pa.array([None], pa.float64()), pa.list_(pa.string()), True),
        (pa.array(["a"]).dictionary_encode(), pa.string(), True),
        (pa.array([{"n": [1]}]), pa.struct({"n": pa.list_(pa.int32())}), True),
        (pa.array([300]), pa.int8(), False),
        (pa.array([0.1]), pa.float32(), False),
        (pa.array([2.0]), pa.int64(), False),
        (pa.array([True]), pa.int64(), False),
        (pa.array([{"n": ["1"]}]), pa.struct({"n": pa.list_(pa.int32())}), False),
        (pa.array([{"n": 1, "lost": 2}]), pa.struct({"n": pa.int64()}), False),
    ],
)
def test_conform_to_schema_allows_only_lossless_casts(values, kind, fits):
    output = pa.table({"value": values})
    schema = pa.schema({"value": kind})
    if fits:
        assert _conform_to_schema(output, schema) == pa.table(
            {"value": values.to_pylist()}, schema
        )
    else:
        with pytest.raises(ValueError, match="column 'value'"):
            _conform_to_schema(output, schema)


def test_nullable_bigints_keep_precision_through_pandas(spark):
    large_int = 2**53 + 1
    schema = (
        "key int, id bigint, flag boolean, ids array<bigint>, inner struct<id: bigint>"
    )
    rows = [
        (0, large_int, True, [large_int, None], {"id": large_int}),
        (0, None, None, None, {"id": None}),
    ]
    df = create_literal_df(spark, rows, schema)
    assert to_multiset(
        apply_per_group(df, lambda group: group, ["key"], [], schema)
    ) == to_multiset(df)
