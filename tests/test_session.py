from unittest.mock import MagicMock

import pytest

from flockplan.session import (
    ROCKSDB_STATE_STORE_PROVIDER,
    get_shared_dir,
    stream_defaults,
    task_count,
    run_concurrently,
    new_work_dir,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_mock_session(master: str, conf: dict[str, str]) -> MagicMock:
    spark = MagicMock()
    spark.conf.get, spark.conf.set, spark.conf.unset = (
        conf.get,
        conf.__setitem__,
        conf.pop,
    )
    spark.sparkContext.master, spark.sparkContext.defaultParallelism = master, 4
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dirs_are_unique_and_under_shared_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    spark.sparkContext.applicationId = "app-7"
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/flockplan/app-7/job-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_only_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(make_mock_session("local[4]", {})).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", {}))


@pytest.mark.parametrize(
    ("master", "configured", "tasks"),
    [("local[4]", None, 4), ("yarn", None, 200), ("yarn", "900", 900)],
)
def test_task_count_and_stream_defaults_respect_and_restore_config(
    master, configured, tasks
):
    conf = {"spark.sql.shuffle.partitions": configured} if configured else {}
    spark = make_mock_session(master, conf)
    assert task_count(spark) == tasks
    original_conf = dict(conf)
    with stream_defaults(spark):
        assert conf == {
            "spark.sql.shuffle.partitions": str(tasks),
            STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER,
        }
    assert conf == original_conf


def test_configured_state_store_is_not_overridden():
    conf = {STATE_STORE_PROVIDER_KEY: "chosen"}
    with stream_defaults(make_mock_session("yarn", conf)):
        assert conf[STATE_STORE_PROVIDER_KEY] == "chosen"
    assert conf == {STATE_STORE_PROVIDER_KEY: "chosen"}


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda: spark.range(3).count(), lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: "fine", lambda: 1 / 0)
