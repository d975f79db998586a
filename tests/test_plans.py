"""Tests for the physical plans and size checks that the jobs rely on at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from loglantern.catalog import get_all_queries
from loglantern.classifier.model import load_deployed_model
from loglantern.classifier.scoring import score_logs
from loglantern.errors import InputError
from loglantern.operators.graph import find_nearest_origins
from loglantern.operators.skew import hot_keys
from loglantern.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    get_scratch_root,
)
from loglantern.plans.sizing import (
    broadcast_if_small,
    collect_bounded,
    ensure_parallelism,
)
from loglantern.sources.tables import local_table, request_logs
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(get_all_queries()[name](spark, sample_dir))


def test_error_frequency_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("error_frequency")
    assert (
        "PushedFilters: [Or(StringStartsWith(status_code,4),StringStartsWith(status_code,5))]"
        in plan
    )
    assert "ReadSchema: struct<status_code:string>" in plan


def test_top_n_queries_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_ips")
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_flagged_addresses"))


@pytest.mark.parametrize("name", ["dashboard_report", "log_report"])
def test_dashboard_scans_once_and_applies_top_n_limit_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and plan.count("from_json") <= 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_scoring_evaluates_udf_once_without_shuffle(spark, sample_dir):
    flagged = score_logs(
        request_logs(spark, sample_dir), load_deployed_model(spark, sample_dir)
    ).filter("flagged")
    plan = physical_plan(flagged)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_only_small_input_gets_broadcast_hint(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_only_small_input_is_repartitioned(spark):
    large_df = spark.range(10**9)
    assert ensure_parallelism(large_df, "id") is large_df
    assert "Exchange" in physical_plan(
        ensure_parallelism(spark.range(10**5, numPartitions=1), "id")
    )


def test_medium_input_is_repartitioned_only_if_few_partitions_have_rows(spark):
    balanced_df, single_partition_df = (
        spark.range(10**7, numPartitions=partitions) for partitions in (4, 1)
    )
    assert ensure_parallelism(balanced_df, "id") is balanced_df
    assert "Exchange" in physical_plan(ensure_parallelism(single_partition_df, "id"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(InputError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_materialize_writes_to_checkpoint_dir(spark):
    (output_file,) = materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in output_file


def test_materialized_deletes_files_on_exit(spark):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with materialized(spark.range(3), "passing") as df:
        assert df.count() == 3 and list(scratch_dir.glob("passing-*"))
    assert not list(scratch_dir.glob("passing-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_if_unset():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert Path(
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_bfs_with_large_frontiers_computes_hot_keys_once(spark, as_if_huge):
    edges = local_table(spark, [(0, 1), (1, 2), (1, 3), (1, 4), (4, 5)], "a int, b int")
    with patch("loglantern.operators.skew.hot_keys", wraps=hot_keys) as hot_keys_spy:
        reached = find_nearest_origins(
            edges, local_table(spark, [(0, 0)], "node int, origin int")
        )
    assert dict(reached.select("node", "hops").collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 2,
        4: 2,
        5: 3,
    }
    assert hot_keys_spy.call_count == 1
