"""Every analytic job equals its reference SQL on the odd tables (NULLs, repeats,
repeated keys) and on the smallest regular tables."""

import pytest

import compare
from paddock.plans import cube, driver_graphs, features, history, pit_strategy, race_archive, search, standings_history
from paddock.plans import lap_analytics as laps
from paddock.plans import pipeline
from paddock.plans import quality
from paddock.plans import results_analytics as results
from paddock.plans.reference_sql import reference_names, reference_sql

JOBS = {
    "driver_standings": pipeline.driver_standings_job,
    "constructor_standings": pipeline.constructor_standings_job,
    "race_report": pipeline.race_report_job,
    "driver_standings_season": pipeline.driver_standings_season_job,
    "constructor_standings_season": pipeline.constructor_standings_season_job,
    "races_with_circuits": pipeline.races_with_circuits_job,
    "season_champions": pipeline.season_champions_job,
    "standings_reconciliation": pipeline.standings_reconciliation_job,
    "orphan_key_report": quality.orphan_key_report_job,
    "duplicate_key_report": quality.duplicate_key_report_job,
    "hot_key_report": quality.hot_key_report_job,
    "column_profile": quality.column_profile_job,
    "delivery_lateness_report": quality.delivery_lateness_report_job,
    "results_quarantine": quality.results_quarantine_job,
    "lap_times_validation": quality.lap_times_validation_job,
    "results_correction_audit": quality.results_correction_audit_job,
    "circuits_history_versions": history.circuits_history_versions_job,
    "driver_name_search": search.driver_name_search_job,
    "points_cube": cube.points_cube_job,
    "pit_lane_overlaps": pit_strategy.pit_lane_overlaps_job,
    "common_stop_patterns": pit_strategy.common_stop_patterns_job,
    "race_entry_features": features.race_entry_features_job,
    "standings_version_history": standings_history.standings_version_history_job,
    "teammate_components": driver_graphs.teammate_components_job,
    "race_archive_documents": race_archive.race_archive_documents_job,
}
for module in (results, laps):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS[attr[:-4]] = getattr(module, attr)

CHECKED = [n for n in reference_names() if n in JOBS]


def test_every_reference_has_a_job():
    missing = set(reference_names()) - set(JOBS)
    assert not missing


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference(spark, dataset, name):
    tables = compare.data_dir(dataset)
    problem = compare.diff(JOBS[name](spark, tables), compare.duck(tables), reference_sql(name))
    assert problem is None, problem
