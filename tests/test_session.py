"""Intermediate results must be stored where every executor can read them."""

from types import SimpleNamespace

import pytest

from reelmill.reports import channels, tags
from reelmill.session import run_concurrently, get_shared_folder
from reelmill.sources.tables import read_fact


def make_stub_session(master, settings):
    """Return a stub session with only the attributes that ``get_shared_folder`` uses."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_falls_back_to_single_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert get_shared_folder(session).startswith(str(tmp_path))
    assert get_shared_folder(session) == get_shared_folder(session)


@pytest.mark.parametrize("report", [channels.channel_rank_by_views, tags.tag_themes])
def test_intermediate_results_are_materialized_only_in_shared_folder(
    spark, awkward_folder, report
):
    files = report(read_fact(spark, awkward_folder)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
