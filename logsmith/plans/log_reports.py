"""Report jobs over the stored log table ``access_log`` of a tables folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsmith.operators import approx, clients, dedupe, goals, graph, limits, models, probes, quality, reports, sessions, stats, traffic, visitors
from logsmith.sources.tables import read_logs


def over_logs(operator: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that reads the log table and applies ``operator``."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return operator(read_logs(spark, tables_dir))

    job.__name__, job.__doc__ = operator.__name__, operator.__doc__
    return job


success_requests = over_logs(reports.successes)
error_requests = over_logs(reports.errors)
daily_success_counts = over_logs(reports.daily_success_counts)
daily_error_rate = over_logs(reports.daily_error_rate)
status_counts = over_logs(reports.status_counts)
top_error_urls = over_logs(reports.top_error_urls)
error_path_share = over_logs(reports.error_path_share)
path_share = over_logs(reports.path_share)
hourly_request_counts = over_logs(reports.hourly_request_counts)
traffic_volume = over_logs(reports.traffic_volume)
hourly_avg_response_size = over_logs(reports.hourly_avg_response_size)
top_urls = over_logs(reports.top_urls)
top_param_sets = over_logs(reports.top_param_sets)
top_param_pairs = over_logs(reports.top_param_pairs)
explode_params = over_logs(reports.explode_params)
top_error_paths_per_day = over_logs(reports.top_error_paths_per_day)
top_params_per_path = over_logs(reports.top_params_per_path)
daily_summary = over_logs(traffic.daily_summary)
daily_traffic_volume = over_logs(traffic.daily_traffic_volume)
traffic_per_minute = over_logs(traffic.traffic_per_minute)
busiest_seconds = over_logs(traffic.busiest_seconds)
status_class_by_day = over_logs(traffic.status_class_by_day)
hourly_error_rate = over_logs(traffic.hourly_error_rate)
method_counts = over_logs(traffic.method_counts)
error_rate_by_method = over_logs(traffic.error_rate_by_method)
status_by_hour = over_logs(traffic.status_by_hour)
day_hour_heatmap = over_logs(traffic.day_hour_heatmap)
error_rate_anomalies = over_logs(traffic.error_rate_anomalies)
response_size_histogram = over_logs(traffic.response_size_histogram)
response_size_percentiles = over_logs(stats.response_size_percentiles)
client_activity = over_logs(clients.client_activity)
top_client_addresses = over_logs(clients.top_client_addresses)
distinct_clients_per_day = over_logs(clients.distinct_clients_per_day)
new_vs_returning_clients = over_logs(clients.new_vs_returning_clients)
subnet_traffic = over_logs(clients.subnet_traffic)
dominant_clients_per_day = over_logs(clients.dominant_clients_per_day)
invalid_address_report = over_logs(clients.invalid_address_report)
dedupe_logs = over_logs(dedupe.dedupe_logs)
duplicate_row_report = over_logs(dedupe.duplicate_row_report)
preview_rows = over_logs(dedupe.preview_rows)
null_field_report = over_logs(quality.null_field_report)
width_violations = over_logs(quality.width_violations)
params_consistency_check = over_logs(quality.params_consistency_check)
client_sessions = over_logs(sessions.client_sessions)
session_daily_summary = over_logs(sessions.session_daily_summary)
path_transitions = over_logs(sessions.path_transitions)
session_entry_exit_paths = over_logs(sessions.session_entry_exit_paths)
missing_path_probes = over_logs(probes.missing_path_probes)
bounce_paths = over_logs(sessions.bounce_paths)
path_rank = over_logs(lambda logs: graph.path_rank(sessions.path_transitions(logs)))
param_key_stats = over_logs(reports.param_key_stats)
approx_distinct_clients_per_day = over_logs(approx.approx_distinct_clients_per_day)
approx_size_quantiles = over_logs(approx.approx_size_quantiles)
approx_heavy_urls = over_logs(approx.approx_heavy_urls)
approx_param_value_cardinality = over_logs(approx.approx_param_value_cardinality)
client_behavior_clusters = over_logs(models.client_behavior_clusters)
traffic_forecast = over_logs(models.traffic_forecast)
path_error_rates = over_logs(traffic.path_error_rates)
hourly_status_class_bytes = over_logs(traffic.hourly_status_class_bytes)
goal_funnel = over_logs(goals.goal_funnel)
conversions_by_source = over_logs(goals.conversions_by_source)
visitor_identities = over_logs(visitors.visitor_identities)
rate_limit_preview = over_logs(limits.rate_limit_preview)
