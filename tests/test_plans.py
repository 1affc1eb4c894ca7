"""Physical plans: pruning and pushdown reach the scans, no Cartesian products,
no row-at-a-time Python."""

import pytest

import compare
from paddock.plans import lap_analytics, quality, results_analytics


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return compare.data_dir("sf0.001")


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(lap_analytics.fastest_lap_per_race_job(spark, tables))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == ("struct<raceId:bigint,driverId:bigint,lap:int,time:string,milliseconds:int,"
                    "file_date:string>")


@pytest.mark.parametrize("job", [
    results_analytics.teammate_head_to_head_job, results_analytics.constructor_points_progression_job,
    results_analytics.win_streaks_job, lap_analytics.stint_summary_job,
    lap_analytics.pit_stop_position_effect_job, quality.duplicate_key_report_job,
    quality.column_profile_job, quality.orphan_key_report_job, quality.hot_key_report_job,
])
def test_no_cartesian_products_or_python_rows(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
