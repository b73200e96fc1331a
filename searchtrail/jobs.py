"""Registry of the jobs that can be run by name from the CLI."""

from searchtrail.analytics import (
    audience,
    dashboards,
    documents,
    estimates,
    keywords,
    profile_history,
    relevance,
    rewrites,
    traffic,
    visits,
)
from searchtrail.incremental import marts
from searchtrail.insights import click_rates, leaders
from searchtrail.insights.visits import (
    insight_visit_timeline,
    insight_visits_with_click,
)
from searchtrail.learning import (
    forecast,
    position_bias,
    predictions,
    ranking,
    segments,
    vocabulary,
)
from searchtrail.plans.check_report import check_report, failing_rows
from searchtrail.plans.documentation import model_documentation
from searchtrail.quality import audits, consistency, profiles
from searchtrail.streaming import events, summaries


def _index_by_name(*jobs, without: str = "") -> dict:
    return {job.__name__.removeprefix(without): job for job in jobs}


REPORTS = _index_by_name(
    insight_visits_with_click,
    click_rates.insight_click_rate_flag,
    click_rates.insight_click_rate_join,
    leaders.insight_top_confluence_users,
    leaders.insight_top_items,
    insight_visit_timeline,
    check_report,
    failing_rows,
    audits.staging_rejects,
    audits.check_unique_keys,
    audits.check_accepted_values,
    audits.check_foreign_keys,
    consistency.source_freshness,
    consistency.check_click_context,
    profiles.json_member_profile,
    profiles.mart_column_profile,
    model_documentation,
    dashboards.auto_dashboards,
    traffic.click_flag_reconciliation,
    traffic.rolling_click_rate,
    traffic.hourly_traffic_anomalies,
    traffic.response_time_percentiles,
    traffic.traffic_cube,
    relevance.query_performance,
    relevance.search_quality_daily,
    relevance.split_test_results,
    rewrites.query_reformulations,
    rewrites.query_rescue_paths,
    keywords.keyword_trends,
    keywords.spelling_suggestions,
    keywords.frequent_keyword_sets,
    visits.visit_summary,
    visits.visit_funnel,
    visits.event_path_counts,
    visits.custom_event_attribution,
    visits.goal_probability_by_state,
    visits.sample_visits,
    documents.document_dwell_time,
    documents.co_clicked_documents,
    documents.document_pagerank,
    audience.rolling_active_users,
    audience.retention_cohorts,
    audience.group_engagement,
    audience.robot_visitors,
    audience.identity_clusters,
    profile_history.user_profile_history,
    estimates.approx_daily_traffic,
    estimates.approx_visitor_rollups,
    estimates.approx_response_percentiles,
    estimates.approx_heavy_keywords,
    estimates.approx_source_overlap,
    estimates.approx_similar_queries,
    predictions.predict_search_click,
    predictions.predict_user_return,
    ranking.recommend_documents,
    ranking.rank_documents_for_query,
    segments.segment_users,
    forecast.forecast_hourly_searches,
    vocabulary.keyword_topics,
    vocabulary.learn_keyword_synonyms,
    position_bias.click_position_bias,
)

INCREMENTAL_MARTS = _index_by_name(
    marts.update_daily_traffic,
    marts.update_search_activity,
    marts.update_visit_timeline,
    without="update_",
)

STREAMS = _index_by_name(
    events.keep_distinct_events,
    events.keep_search_click_matches,
    events.keep_visitor_sessions,
    summaries.keep_hourly_searches,
    summaries.keep_keywords_summary,
    summaries.keep_sliding_keywords,
    summaries.keep_top_items,
    summaries.keep_user_profiles,
    without="keep_",
)
