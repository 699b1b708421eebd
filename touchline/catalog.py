"""Registry of jobs by name. Each takes a SparkSession and an input path and returns a DataFrame."""

from __future__ import annotations

from touchline.analytics import (
    champions,
    exports,
    identity,
    match_flow,
    networks,
    players,
    ratings,
    regulations,
    results,
    sketches,
    tables,
)
from touchline.forecasts import in_play, player_models, pre_match, seasons
from touchline.gold import jobs, maintenance
from touchline.layers import bronze, silver
from touchline.plans import end_to_end, gold_runs, operations
from touchline.quality import consistency, keys, lineage, profiles
from touchline.streaming import live_tables, loads, monitor, pairing

JOBS = {
    job.__name__: job
    for job in (
        bronze.bronze_load_all_feeds,
        bronze.bronze_load_matches_csv,
        bronze.bronze_load_players_json,
        bronze.bronze_load_events_json,
        silver.silver_build_matches,
        silver.silver_build_events,
        silver.silver_build_players,
        silver.silver_build_teams,
        silver.silver_build_stadiums,
        silver.silver_build_tournaments,
        jobs.dim_teams,
        jobs.dim_stadiums,
        jobs.dim_tournaments,
        jobs.dim_teams_renamed_key,
        jobs.dim_players,
        jobs.dim_players_history,
        jobs.fact_matches,
        jobs.fact_matches_merge,
        jobs.fact_events,
        jobs.fact_events_incremental,
        jobs.fact_events_context_repair,
        jobs.league_table,
        maintenance.fact_matches_version_diff,
        maintenance.watermark_skipped_events,
        maintenance.tournament_key_migration,
        maintenance.league_table_incremental_refresh,
        maintenance.matches_clustered_rewrite,
        gold_runs.gold_full_refresh,
        gold_runs.gold_daily_run,
        gold_runs.gold_build_gate,
        gold_runs.dq_report,
        end_to_end.files_to_star_schema,
        end_to_end.files_to_league_table,
        end_to_end.files_incremental_run,
        operations.gold_single_table_tasks,
        operations.gold_catalog_publish,
        operations.fact_layout_upkeep,
        keys.dq_duplicate_keys,
        keys.dq_null_violations,
        keys.dq_orphan_keys,
        keys.dq_unaccepted_seasons,
        keys.unregistered_players,
        consistency.dq_goal_reconciliation,
        consistency.dq_fixture_completeness,
        consistency.dq_suspect_matches,
        lineage.source_freshness,
        lineage.silver_record_lineage,
        profiles.landing_encoding_audit,
        profiles.landing_schema_drift,
        profiles.silver_events_profile,
        tables.league_table_all_time,
        tables.league_table_home_away,
        tables.league_table_by_round,
        champions.season_champions,
        champions.titles_per_team,
        champions.league_table_profile,
        champions.season_turnover,
        regulations.league_table_full_tiebreaks,
        regulations.player_suspensions,
        results.team_match_form,
        results.team_streaks,
        results.head_to_head,
        results.results_rollup,
        results.stadium_home_advantage,
        match_flow.match_score_timeline,
        match_flow.events_by_period,
        match_flow.referee_discipline,
        match_flow.red_card_impact,
        match_flow.substitute_goals,
        players.top_scorers,
        players.player_season_stats,
        players.player_club_spells,
        players.events_player_as_of,
        identity.player_duplicate_resolution,
        ratings.team_elo_ratings,
        ratings.team_strength_ratings,
        networks.assist_network_rank,
        networks.club_transfer_components,
        sketches.approx_distinct_players,
        sketches.approx_hot_keys,
        sketches.approx_ingestion_lag,
        exports.events_wide_export,
        exports.dashboard_extract,
        exports.ci_match_sample,
        pre_match.match_goals_forecast,
        pre_match.match_outcome_forecast,
        in_play.in_play_win_probability,
        seasons.season_title_odds,
        player_models.player_profile_clusters,
        player_models.player_weight_imputation,
        loads.stream_landing_to_bronze,
        loads.stream_fact_events_upsert,
        live_tables.stream_league_table,
        live_tables.stream_live_scores,
        monitor.stream_load_monitor,
        pairing.stream_event_match_join,
    )
}
