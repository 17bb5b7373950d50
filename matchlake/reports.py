"""Registry of the reports that can be run by name.

A report takes a SparkSession and a folder of input tables and returns a DataFrame. Reports never
write to the input folder; those that run a job use a scratch lake.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import (
    champions,
    kills,
    leads,
    loadouts,
    network,
    objectives,
    players,
    tier_history,
    vision,
)
from matchlake.bronze import backlog, landing, work_list
from matchlake.gold import labels, matchups, snapshots
from matchlake.models import lane_strength, playstyles, positions, win_probability
from matchlake.monitoring import rate_limits, requests, run_logs
from matchlake.plans import (
    build,
    build_trials,
    extraction,
    gold_build,
    replay,
    silver_trials,
)
from matchlake.quality import (
    audits,
    drift,
    keys,
    profile,
    refetches,
    required_fields,
    validation,
)
from matchlake.serving import csv_export, database, lookup
from matchlake.silver import challenges, current_ladder
from matchlake.streaming import matches, monitors, responses

Report = Callable[[SparkSession, str], DataFrame]

_ALL_REPORTS: tuple[Report, ...] = (
    backlog.bronze_stored_keys,
    backlog.bronze_fetch_backlog,
    backlog.listed_match_ids,
    landing.bronze_ingest_league_pages,
    landing.bronze_ingest_players,
    landing.bronze_ingest_matches,
    work_list.bronze_request_plan,
    work_list.ladder_page_progress,
    work_list.bronze_unusable_keys,
    challenges.challenge_column_catalog,
    challenges.participant_challenges,
    current_ladder.league_entries_upsert,
    labels.match_patch_tier,
    matchups.matchup_aggregates_without_timelines,
    matchups.matchup_min_sample,
    snapshots.nearest_frame_snapshots,
    build.materialize_all_layers,
    build_trials.refresh_all_from_responses,
    build_trials.publish_open_tables,
    build_trials.killed_run_post_mortem,
    extraction.bronze_extraction_run,
    extraction.bronze_configured_run,
    gold_build.gold_matchup_detail,
    gold_build.gold_matchup_intervals,
    gold_build.gold_matchup_aggregates,
    gold_build.gold_run_metrics,
    replay.replay_team_feats,
    silver_trials.silver_matches,
    silver_trials.silver_match_participants,
    silver_trials.silver_match_teams,
    silver_trials.silver_match_teams_bans,
    silver_trials.silver_match_teams_objectives,
    silver_trials.silver_timeline_frames,
    silver_trials.silver_timeline_participant_frames,
    silver_trials.silver_timeline_events,
    silver_trials.silver_league_entries,
    silver_trials.silver_summoners,
    silver_trials.silver_accounts,
    silver_trials.materialize_silver_matches,
    silver_trials.materialize_silver_timelines,
    silver_trials.materialize_silver_league,
    silver_trials.merge_insert_only,
    csv_export.gold_export_csv,
    csv_export.gold_export_round_trip,
    database.gold_export_database,
    lookup.gold_serving_lookup,
    audits.bronze_table_audit,
    audits.match_coverage_audit,
    drift.schema_drift_report,
    drift.silver_null_rates,
    keys.gold_key_violations,
    profile.json_field_profile,
    profile.event_field_catalog,
    refetches.silver_refetch_audit,
    required_fields.required_field_report,
    validation.gold_validation,
    validation.gold_staleness_report,
    rate_limits.rate_header_usage,
    rate_limits.rate_throttle_waits,
    rate_limits.rate_app_sliding_usage,
    rate_limits.rate_method_sliding_usage,
    requests.request_retry_outcomes,
    requests.approx_endpoint_latency,
    run_logs.run_log_incidents,
    run_logs.run_log_summary,
    champions.champion_top_picks,
    champions.champion_patch_rates,
    champions.patch_win_rate_shift,
    champions.champion_counters,
    champions.champion_synergy,
    kills.kill_gold_context,
    kills.team_fights,
    kills.kill_heatmap,
    kills.timeline_kill_reconcile,
    leads.lane_lead_win_rates,
    leads.approx_gold_lead_quantiles,
    leads.team_gold_swings,
    leads.first_objective_win_rates,
    loadouts.keystone_win_rates,
    loadouts.opening_item_builds,
    network.player_components,
    network.player_crawl_depth,
    objectives.objective_timings,
    players.player_profiles,
    players.ladder_standings,
    players.approx_distinct_players,
    tier_history.ladder_tier_history,
    vision.ward_activity,
    lane_strength.champion_lane_strength,
    playstyles.playstyle_clusters,
    positions.missing_position_model,
    win_probability.win_probability_model,
    matches.stream_silver_merge,
    matches.stream_matchup_totals,
    matches.stream_match_readiness,
    monitors.stream_rate_windows,
    monitors.stream_log_alerts,
    responses.stream_bronze_landing,
)

REPORTS = {report.__name__: report for report in _ALL_REPORTS}
