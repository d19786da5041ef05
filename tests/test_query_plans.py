"""Test physical plan properties that affect performance on large inputs."""

import re
from types import SimpleNamespace

import pytest

from millwatch.operators.classify import build_status_rows
from millwatch.operators.frames import build_report_grid
from millwatch.plans import (
    audits,
    classification,
    incidents,
    ingest,
    liveness,
    sensors,
    stages,
    summaries,
)
from millwatch.session import forced_settings
from millwatch.storage.scratch import get_checkpoint_dir, new_scratch_path
from tests.helpers import frame, reading


@pytest.fixture
def plan_of(spark, capture, capsys):
    def explain(query):
        result_df = query(spark, capture)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        classification.reading_validity_flags,
        stages.coerce_numeric,
        stages.format_alerts,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Pandas", plan_of(query))


def test_summary_prunes_columns_and_parses_timestamp_once(plan_of):
    plan = plan_of(summaries.worst_devices_per_hour)
    assert "PushedFilters: [IsNotNull(device_id)]" in plan
    assert "collected_at" not in plan and "seq" not in plan
    assert plan.count("RLIKE") == 1
    assert "partial_count" in plan and "WindowGroupLimit" in plan


def test_fleet_filter_is_pushed_down(plan_of):
    plan = plan_of(incidents.device_reliability)
    assert "GreaterThanOrEqual(device_id,1), LessThanOrEqual(device_id,100)" in plan
    assert (
        "ReadSchema: struct<time_text:string,device_id:bigint,is_fail:boolean>" in plan
    )


def test_hour_preview_pushes_down_date_range_filter(plan_of):
    plan = plan_of(summaries.status_hour_preview)
    assert (
        "GreaterThanOrEqual(time_text,2024-12-31), LessThan(time_text,2025-01-03)"
        in plan
    )


def test_counting_accepted_messages_avoids_from_json(plan_of):
    assert "from_json" not in plan_of(ingest.ingest_second_buckets)


@pytest.mark.parametrize(
    "query",
    [
        audits.time_reversal_audit,
        classification.rule_set_what_if,
        incidents.alert_episodes,
        liveness.feed_outages,
        sensors.measure_correlations,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(query))


@pytest.mark.parametrize(
    "query", [liveness.hourly_poll_coverage, liveness.topic_resume_backlog]
)
def test_grid_reports_have_no_single_partition_exchange(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


def test_report_grid_has_one_row_per_pair_and_is_spread_across_partitions(
    spark, many_tasks
):
    settings = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with forced_settings(spark, settings):
        grid_df = build_report_grid(
            spark.range(3).toDF("period"), spark.range(1000).toDF("device")
        )
        grid_rows = grid_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(grid_rows) == len({row[:2] for row in grid_rows}) == 3000
    assert len({row.task for row in grid_rows}) > 30


def test_duplicate_readings_are_spread_across_write_tasks(spark, warehouse):
    reading_df = frame(spark, "readings", [reading()])
    duplicates_df = reading_df.selectExpr("*", "explode(sequence(1, 600000))").select(
        reading_df.columns
    )
    with forced_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.status.append(build_status_rows(duplicates_df), "copies")
    status_df = warehouse.status.read()
    assert status_df.count() == 600_000 and len(status_df.inputFiles()) > 2


def _fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert new_scratch_path(_fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/millwatch-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_session("yarn", None))
