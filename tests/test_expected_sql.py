"""Every query with expected-rows SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, duck, scale_dir
from runlens.jobs import export
from runlens.plans import audit, reports, runs, structure, tasks
from runlens.streaming import jobs as streams

CASES = {
    "most_active_user_per_day": (reports.most_active_user_per_day, reports.MOST_ACTIVE_USER_PER_DAY_SQL),
    "tasks_metrics": (reports.tasks_metrics, reports.TASKS_METRICS_SQL),
    "tasks_metrics_unfilled": (reports.tasks_metrics_unfilled, reports.TASKS_METRICS_UNFILLED_SQL),
    "sort_daily_activity": (reports.sort_daily_activity, reports.SORT_DAILY_ACTIVITY_SQL),
    "daily_event_counts": (audit.daily_event_counts, audit.DAILY_EVENT_COUNTS_SQL),
    "hourly_activity_heatmap": (audit.hourly_activity_heatmap, audit.HOURLY_ACTIVITY_HEATMAP_SQL),
    "activity_rollup": (audit.activity_rollup, audit.ACTIVITY_ROLLUP_SQL),
    "top_owners_per_day": (audit.top_owners_per_day, audit.TOP_OWNERS_PER_DAY_SQL),
    "most_active_user_per_month": (audit.most_active_user_per_month, audit.MOST_ACTIVE_USER_PER_MONTH_SQL),
    "most_active_user_per_day_normalized": (
        audit.most_active_user_per_day_normalized,
        audit.MOST_ACTIVE_USER_PER_DAY_NORMALIZED_SQL,
    ),
    "owner_sessions": (audit.owner_sessions, audit.OWNER_SESSIONS_SQL),
    "dag_ui_attention": (audit.dag_ui_attention, audit.DAG_UI_ATTENTION_SQL),
    "cli_command_usage": (audit.cli_command_usage, audit.CLI_COMMAND_USAGE_SQL),
    "duplicate_audit_rows": (audit.duplicate_audit_rows, audit.DUPLICATE_AUDIT_ROWS_SQL),
    "late_audit_rows": (audit.late_audit_rows, audit.LATE_AUDIT_ROWS_SQL),
    "log_search": (audit.log_search, audit.LOG_SEARCH_SQL),
    "dag_run_summary": (runs.dag_run_summary, runs.DAG_RUN_SUMMARY_SQL),
    "scheduling_delay": (runs.scheduling_delay, runs.SCHEDULING_DELAY_SQL),
    "missing_scheduled_runs": (runs.missing_scheduled_runs, runs.MISSING_SCHEDULED_RUNS_SQL),
    "failure_streaks": (runs.failure_streaks, runs.FAILURE_STREAKS_SQL),
    "time_to_recover": (runs.time_to_recover, runs.TIME_TO_RECOVER_SQL),
    "run_states_by_month": (runs.run_states_by_month, runs.RUN_STATES_BY_MONTH_SQL),
    "manual_run_share": (runs.manual_run_share, runs.MANUAL_RUN_SHARE_SQL),
    "cumulative_runs_per_dag": (runs.cumulative_runs_per_dag, runs.CUMULATIVE_RUNS_PER_DAG_SQL),
    "run_duration_trend": (runs.run_duration_trend, runs.RUN_DURATION_TREND_SQL),
    "sla_misses": (runs.sla_misses, runs.SLA_MISSES_SQL),
    "paused_dags_with_recent_runs": (runs.paused_dags_with_recent_runs, runs.PAUSED_DAGS_WITH_RECENT_RUNS_SQL),
    "dag_owner_summary": (runs.dag_owner_summary, runs.DAG_OWNER_SUMMARY_SQL),
    "dag_tag_usage": (runs.dag_tag_usage, runs.DAG_TAG_USAGE_SQL),
    "task_duration_stats": (tasks.task_duration_stats, tasks.TASK_DURATION_STATS_SQL),
    "task_duration_percentiles": (tasks.task_duration_percentiles, tasks.TASK_DURATION_PERCENTILES_SQL),
    "task_failure_rates": (tasks.task_failure_rates, tasks.TASK_FAILURE_RATES_SQL),
    "retry_distribution": (tasks.retry_distribution, tasks.RETRY_DISTRIBUTION_SQL),
    "flaky_tasks": (tasks.flaky_tasks, tasks.FLAKY_TASKS_SQL),
    "queue_wait_by_pool": (tasks.queue_wait_by_pool, tasks.QUEUE_WAIT_BY_POOL_SQL),
    "host_busy_hours": (tasks.host_busy_hours, tasks.HOST_BUSY_HOURS_SQL),
    "operator_usage": (tasks.operator_usage, tasks.OPERATOR_USAGE_SQL),
    "duration_anomalies": (tasks.duration_anomalies, tasks.DURATION_ANOMALIES_SQL),
    "slowest_instances_per_task": (tasks.slowest_instances_per_task, tasks.SLOWEST_INSTANCES_PER_TASK_SQL),
    "cross_dag_task_collisions": (tasks.cross_dag_task_collisions, tasks.CROSS_DAG_TASK_COLLISIONS_SQL),
    "unmatched_task_ids": (tasks.unmatched_task_ids, tasks.UNMATCHED_TASK_IDS_SQL),
    "pool_slot_usage": (tasks.pool_slot_usage, tasks.POOL_SLOT_USAGE_SQL),
    "failure_response_time": (tasks.failure_response_time, tasks.FAILURE_RESPONSE_TIME_SQL),
    "run_concurrency_per_dag": (runs.run_concurrency_per_dag, runs.RUN_CONCURRENCY_PER_DAG_SQL),
    "task_attempt_history": (tasks.task_attempt_history, tasks.TASK_ATTEMPT_HISTORY_SQL),
    "task_retry_delay": (tasks.task_retry_delay, tasks.TASK_RETRY_DELAY_SQL),
    "worker_time_per_owner": (tasks.worker_time_per_owner, tasks.WORKER_TIME_PER_OWNER_SQL),
    "run_idle_time": (runs.run_idle_time, runs.RUN_IDLE_TIME_SQL),
    "stale_serialized_dags": (structure.stale_serialized_dags, structure.STALE_SERIALIZED_DAGS_SQL),
    "run_completion_forecast": (structure.run_completion_forecast, structure.RUN_COMPLETION_FORECAST_SQL),
    "dag_task_edges": (structure.dag_task_edges, structure.DAG_TASK_EDGES_SQL),
    "stream_event_counts_per_minute": (
        streams.stream_event_counts_per_minute,
        streams.STREAM_EVENT_COUNTS_PER_MINUTE_SQL,
    ),
    "stream_sliding_dag_activity": (streams.stream_sliding_dag_activity, streams.STREAM_SLIDING_DAG_ACTIVITY_SQL),
    "stream_failure_alerts": (streams.stream_failure_alerts, streams.STREAM_FAILURE_ALERTS_SQL),
    "stream_dedup_audit_log": (streams.stream_dedup_audit_log, streams.STREAM_DEDUP_AUDIT_LOG_SQL),
    "stream_latest_task_state": (streams.stream_latest_task_state, streams.STREAM_LATEST_TASK_STATE_SQL),
    "stream_owner_sessions": (streams.stream_owner_sessions, audit.OWNER_SESSIONS_SQL),
    "stream_logs_to_warehouse": (streams.stream_logs_to_warehouse, streams.STREAM_LOGS_TO_WAREHOUSE_SQL),
    "export_reports": (export.export_reports, export.EXPORT_REPORTS_SQL),
}

# The odd snapshot has NULL owners and events, repeated rows and repeated keys.
ODD_CASES = [
    "most_active_user_per_day",
    "tasks_metrics",
    "tasks_metrics_unfilled",
    "daily_event_counts",
    "activity_rollup",
    "top_owners_per_day",
    "most_active_user_per_day_normalized",
    "owner_sessions",
    "dag_ui_attention",
    "cli_command_usage",
    "duplicate_audit_rows",
    "late_audit_rows",
    "task_duration_percentiles",
    "slowest_instances_per_task",
    "unmatched_task_ids",
    "pool_slot_usage",
    "failure_response_time",
    "run_idle_time",
    "run_concurrency_per_dag",
    "task_attempt_history",
    "task_retry_delay",
    "worker_time_per_owner",
    "stale_serialized_dags",
    "run_completion_forecast",
    "stream_dedup_audit_log",
    "stream_latest_task_state",
    "export_reports",
]


@pytest.fixture(scope="module")
def duck_sf01():
    return duck(scale_dir("sf0.01"))


@pytest.fixture(scope="module")
def duck_odd():
    return duck(scale_dir("odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, duck_sf01, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, scale_dir("sf0.01")), duck_sf01, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_expected_sql_on_odd_rows(spark, duck_odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, scale_dir("odd")), duck_odd, sql)


def test_duplicate_rows_fingerprints_agree_with_full_comparison(spark, duck_odd):
    found = audit.duplicate_audit_rows(spark, scale_dir("odd"))
    assert_same_rows(found, duck_odd, audit.DUPLICATE_AUDIT_ROWS_SQL)
