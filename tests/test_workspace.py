"""Tests that intermediate results are written to shared storage so that jobs tolerate executor loss."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from revscope import workspace
from revscope.graph.edges import EdgeList
from revscope.graph.queries import article_pagerank
from revscope.session import session_settings
from revscope.statements import statement
from tests.compare import assert_matches_sql


def fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_default_output_dir_is_unique_and_under_shared_dir():
    session = fake_cluster_session({workspace.SHARED_FOLDER_SETTING: "hdfs:///shared"})
    output_dirs = {workspace.output_folder(session, "report") for _ in range(2)}
    assert len(output_dirs) == 2 and all(
        path.startswith("hdfs:///shared/") for path in output_dirs
    )


def test_cluster_without_shared_dir_raises_error():
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(fake_cluster_session({}))


def test_intermediate_tables_are_written_to_shared_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(workspace.shared_folder(spark)).path in path for path in files
    )


def test_job_cleans_up_intermediate_tables_and_keeps_result(spark):
    with workspace.IntermediateTables(spark, "job") as tables:
        intermediate_df = tables.store(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = tables.keep(intermediate_df.groupBy().sum())
    assert files and not any(Path(urlparse(uri).path).exists() for uri in files)
    assert result_df.first()[0] == 3


def test_settings_are_restored_when_contexts_exit_out_of_order(spark):
    conf_key = "spark.revscope.example"
    first_override, second_override = (
        session_settings(spark, {conf_key: value}) for value in "ab"
    )
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(first_override)
        second_stack.enter_context(second_override)
        first_stack.close()
        assert spark.conf.get(conf_key) == "b"
    assert spark.conf.get(conf_key, None) is None


def test_pagerank_iterations_tolerate_cache_loss(spark, small_dir, monkeypatch):
    original_send = EdgeList.send

    def clear_cache_and_send(edges, values):
        spark.catalog.clearCache()
        return original_send(edges, values)

    monkeypatch.setattr(EdgeList, "send", clear_cache_and_send)
    assert_matches_sql(
        article_pagerank(spark, small_dir),
        statement("graph", "article_pagerank"),
        small_dir,
    )
