"""Every report and check against its plain-SQL statement, on odd rows and a small scale."""

import pytest

from compare import assert_same
from crease.plans import batting, bowling, lookups, quality, teams
from crease.plans import warehouse as wh

CASES = [
    (wh.run_dim_venues_fallback, wh.VENUES_FROM_MATCHES_SQL),
    (batting.run_top_run_scorers, batting.TOP_RUN_SCORERS_SQL),
    (batting.run_player_career_batting, batting.PLAYER_CAREER_BATTING_SQL),
    (batting.run_batter_scorecard, batting.BATTER_SCORECARD_SQL),
    (batting.run_boundary_share, batting.BOUNDARY_SHARE_SQL),
    (batting.run_batter_vs_bowler, batting.BATTER_VS_BOWLER_SQL),
    (batting.run_partnerships, batting.PARTNERSHIPS_SQL),
    (batting.run_player_rolling_form, batting.PLAYER_ROLLING_FORM_SQL),
    (batting.run_milestone_innings, batting.MILESTONE_INNINGS_SQL),
    (batting.run_duck_dismissals, batting.DUCK_DISMISSALS_SQL),
    (batting.run_highest_individual_scores, batting.HIGHEST_INDIVIDUAL_SCORES_SQL),
    (bowling.run_top_wicket_takers, bowling.TOP_WICKET_TAKERS_SQL),
    (bowling.run_player_career_bowling, bowling.PLAYER_CAREER_BOWLING_SQL),
    (bowling.run_dot_ball_share, bowling.DOT_BALL_SHARE_SQL),
    (bowling.run_dismissal_type_breakdown, bowling.DISMISSAL_TYPE_BREAKDOWN_SQL),
    (bowling.run_extras_by_bowling_team, bowling.EXTRAS_BY_BOWLING_TEAM_SQL),
    (bowling.run_bowler_best_figures, bowling.BOWLER_BEST_FIGURES_SQL),
    (teams.run_innings_totals, teams.INNINGS_TOTALS_SQL),
    (teams.run_over_by_over_runs, teams.OVER_BY_OVER_RUNS_SQL),
    (teams.run_phase_scoring, teams.PHASE_SCORING_SQL),
    (teams.run_team_results, teams.TEAM_RESULTS_SQL),
    (teams.run_head_to_head, teams.HEAD_TO_HEAD_SQL),
    (teams.run_toss_impact, teams.TOSS_IMPACT_SQL),
    (teams.run_venue_scoring, teams.VENUE_SCORING_SQL),
    (teams.run_standings_from_results, teams.STANDINGS_FROM_RESULTS_SQL),
    (teams.run_player_of_match_awards, teams.PLAYER_OF_MATCH_AWARDS_SQL),
    (teams.run_umpire_appearances, teams.UMPIRE_APPEARANCES_SQL),
    (teams.run_win_margin_summary, teams.WIN_MARGIN_SUMMARY_SQL),
    (teams.run_chasing_success_by_venue, teams.CHASING_SUCCESS_BY_VENUE_SQL),
    (teams.run_team_season_summary, teams.TEAM_SEASON_SUMMARY_SQL),
    (lookups.run_state_codes, lookups.STATE_CODES_SQL),
    (lookups.run_venue_key_map, lookups.VENUE_KEY_MAP_SQL),
    (lookups.run_match_key_map, lookups.MATCH_KEY_MAP_SQL),
    (lookups.run_player_appearances, lookups.PLAYER_APPEARANCES_SQL),
    (lookups.run_batting_stats, lookups.BATTING_STATS_SQL),
    (lookups.run_bowling_stats, lookups.BOWLING_STATS_SQL),
    (lookups.run_player_match_roles, lookups.PLAYER_MATCH_ROLES_SQL),
    (quality.run_duplicate_match_numbers, quality.DUPLICATE_MATCH_NUMBERS_SQL),
    (quality.run_namesake_players, quality.NAMESAKE_PLAYERS_SQL),
    (quality.run_duplicate_delivery_rows, quality.DUPLICATE_DELIVERY_ROWS_SQL),
    (quality.run_dedupe_deliveries, quality.DEDUPE_DELIVERIES_SQL),
    (quality.run_late_deliveries, quality.LATE_DELIVERIES_SQL),
    (quality.run_standings_reconciliation, quality.STANDINGS_RECONCILIATION_SQL),
    (quality.run_run_totals_check, quality.RUN_TOTALS_CHECK_SQL),
    (quality.run_venue_code_collisions, quality.VENUE_CODE_COLLISIONS_SQL),
    (quality.run_blank_value_profile, quality.BLANK_VALUE_PROFILE_SQL),
    (quality.run_match_result_consistency, quality.MATCH_RESULT_CONSISTENCY_SQL),
    (quality.run_orphan_deliveries, quality.ORPHAN_DELIVERIES_SQL),
    (quality.run_unknown_venue_matches, quality.UNKNOWN_VENUE_MATCHES_SQL),
    (quality.run_unranked_team1_matches, quality.UNRANKED_TEAM1_MATCHES_SQL),
    (quality.run_quarantine_bad_deliveries, quality.QUARANTINE_BAD_DELIVERIES_SQL),
    (quality.run_table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (quality.run_quality_report, quality.QUALITY_REPORT_SQL),
]
IDS = [run.__name__.removeprefix("run_") for run, _ in CASES]


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd_root, run, sql):
    assert_same(run(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("run,sql", CASES, ids=IDS)
def test_report_matches_sql_on_small_scale(spark, small_root, run, sql):
    assert_same(run(spark, small_root), small_root, sql)
