"""Jobs compared row for row with their SQL equivalents run on a second engine."""

import pytest

from compare import assert_same_rows
from paddock.jobs import analysis, changes, exploration, history, presentation, racecraft, streams, tables
from paddock.plans import sql_equivalents as sql

PURE = [
    (presentation.season_results_slice, sql.SEASON_RESULTS_SLICE_SQL),
    (analysis.dominant_drivers, sql.DOMINANT_DRIVERS_SQL),
    (analysis.dominant_drivers_decade, sql.DOMINANT_DRIVERS_DECADE_SQL),
    (analysis.driver_team_counts, sql.DRIVER_TEAM_COUNTS_SQL),
    (analysis.ranked_drivers, sql.RANKED_DRIVERS_SQL),
    (analysis.ranked_teams, sql.RANKED_TEAMS_SQL),
    (analysis.top_driver_trend, sql.TOP_DRIVER_TREND_SQL),
    (analysis.top_team_trend, sql.TOP_TEAM_TREND_SQL),
    (analysis.lap_pace, sql.LAP_PACE_SQL),
    (analysis.pit_stop_pace, sql.PIT_STOP_PACE_SQL),
    (analysis.position_gains, sql.POSITION_GAINS_SQL),
    (exploration.duplicate_result_keys, sql.DUPLICATE_RESULT_KEYS_SQL),
    (exploration.rows_per_race, sql.ROWS_PER_RACE_SQL),
    (exploration.feed_race_profile, sql.FEED_RACE_PROFILE_SQL),
    (exploration.circuit_races_inner, sql.CIRCUIT_RACES_INNER_SQL),
    (exploration.circuit_races_left, sql.CIRCUIT_RACES_LEFT_SQL),
    (exploration.circuit_races_right, sql.CIRCUIT_RACES_RIGHT_SQL),
    (exploration.circuit_races_semi, sql.CIRCUIT_RACES_SEMI_SQL),
    (exploration.circuit_races_anti, sql.CIRCUIT_RACES_ANTI_SQL),
    (exploration.races_without_circuit, sql.RACES_WITHOUT_CIRCUIT_SQL),
    (exploration.circuit_races_cross, sql.CIRCUIT_RACES_CROSS_SQL),
    (exploration.circuit_statistics, sql.CIRCUIT_STATISTICS_SQL),
    (exploration.race_results_totals, sql.RACE_RESULTS_TOTALS_SQL),
    (exploration.driver_season_totals, sql.DRIVER_SEASON_TOTALS_SQL),
    (exploration.points_by_driver, sql.POINTS_BY_DRIVER_SQL),
    (exploration.points_races_by_year_driver, sql.POINTS_RACES_BY_YEAR_DRIVER_SQL),
    (exploration.season_driver_points_rank, sql.SEASON_DRIVER_POINTS_RANK_SQL),
    (exploration.first_circuits, sql.FIRST_CIRCUITS_SQL),
    (exploration.races_for_year, sql.RACES_FOR_YEAR_SQL),
    (streams.weekly_delivery_windows, sql.WEEKLY_DELIVERY_WINDOWS_SQL),
    (racecraft.lap_time_summary, sql.LAP_TIME_SUMMARY_SQL),
    (racecraft.race_stints, sql.RACE_STINTS_SQL),
    (racecraft.tyre_pace, sql.TYRE_PACE_SQL),
    (racecraft.comeback_drives, sql.COMEBACK_DRIVES_SQL),
    (racecraft.lap_record_progression, sql.LAP_RECORD_PROGRESSION_SQL),
    (racecraft.qualifying_vs_finish, sql.QUALIFYING_VS_FINISH_SQL),
    (racecraft.team_pit_stops, sql.TEAM_PIT_STOPS_SQL),
    (racecraft.teammate_duels, sql.TEAMMATE_DUELS_SQL),
    (racecraft.standings_after_round, sql.STANDINGS_AFTER_ROUND_SQL),
    (racecraft.orphan_references, sql.ORPHAN_REFERENCES_SQL),
    (racecraft.race_trace, sql.RACE_TRACE_SQL),
    (racecraft.lap_result_conflicts, sql.LAP_RESULT_CONFLICTS_SQL),
]

STORED = [
    (presentation.driver_standings, sql.DRIVER_STANDINGS_SQL),
    (presentation.constructor_standings, sql.CONSTRUCTOR_STANDINGS_SQL),
    (changes.scored_results_update, sql.RESULTS_AFTER_UPDATE_SQL),
    (changes.scored_results_delete, sql.RESULTS_AFTER_DELETE_SQL),
    (changes.results_insert_missing, sql.RESULTS_INSERT_MISSING_SQL),
    (changes.results_partition_overwrite, sql.RESULTS_PARTITION_OVERWRITE_SQL),
    (changes.results_partition_drop, sql.RESULTS_PARTITION_DROP_SQL),
    (history.drivers_history_versions, sql.DRIVERS_HISTORY_VERSIONS_SQL),
    (history.drivers_history_summary, sql.DRIVERS_HISTORY_SUMMARY_SQL),
    (history.drivers_as_of_version, sql.DRIVERS_AS_OF_VERSION_SQL),
    (history.drivers_as_of_time, sql.DRIVERS_AS_OF_TIME_SQL),
    (history.drivers_restore_deleted, sql.DRIVERS_RESTORE_DELETED_SQL),
    (history.drivers_history_purge, sql.DRIVERS_HISTORY_PURGE_SQL),
    (tables.partitioned_race_results_scan, sql.RACE_RESULTS_PER_SEASON_SQL),
    (tables.managed_race_results, sql.RACE_RESULTS_SEASON_SQL),
    (tables.external_race_results, sql.RACE_RESULTS_SEASON_SQL),
    (tables.race_results_ctas, sql.RACE_RESULTS_SEASON_SQL),
    (tables.race_results_append, sql.RACE_RESULTS_SEASON_TWICE_SQL),
    (tables.race_results_views, sql.RACE_RESULTS_VIEWS_SQL),
]


@pytest.mark.parametrize("job,query", PURE, ids=[j.__name__ for j, _ in PURE])
def test_pure_jobs_match_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), query, sf001)


@pytest.mark.parametrize("job,query", PURE, ids=[j.__name__ for j, _ in PURE])
def test_pure_jobs_match_sql_on_odd_rows(spark, odd, job, query):
    assert_same_rows(job(spark, odd), query, odd)


@pytest.mark.parametrize("job,query", STORED, ids=[j.__name__ for j, _ in STORED])
def test_stored_jobs_match_sql(spark, odd, job, query):
    assert_same_rows(job(spark, odd), query, odd)


def test_scored_table_matches_sql(spark, odd):
    df = presentation.calculated_race_results(spark, odd)
    cols = ["race_id", "driver_id", "race_year", "team_name", "driver_name", "position", "calculated_points"]
    assert_same_rows(df.select(*cols), sql.SCORED_RESULTS_SQL, odd)


def test_ordered_reports_keep_their_order(spark, sf001):
    assert_same_rows(analysis.dominant_drivers(spark, sf001), sql.DOMINANT_DRIVERS_SQL, sf001, ordered=True)
    df = exploration.rows_per_race(spark, sf001)
    assert_same_rows(df, sql.ROWS_PER_RACE_SQL, sf001, ordered=True)
