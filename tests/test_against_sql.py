"""Every job with a SQL statement of its result agrees with DuckDB on the shared tables."""

import os

import pytest

from floodsense.plans import alert_store, file_reports, stream_audit, topic_reports
from tests.compare import assert_same, data_dir

CHECKED = {
    "flood_alerts": (topic_reports.flood_alerts, topic_reports.FLOOD_ALERTS_SQL),
    "requests_per_window": (topic_reports.requests_per_window, topic_reports.REQUESTS_PER_WINDOW_SQL),
    "tumbling_window": (topic_reports.tumbling_window, topic_reports.TUMBLING_WINDOW_SQL),
    "distinct_clients_per_minute": (topic_reports.distinct_clients_per_minute,
                                    topic_reports.DISTINCT_CLIENTS_PER_MINUTE_SQL),
    "top_clients_per_minute": (topic_reports.top_clients_per_minute,
                               topic_reports.TOP_CLIENTS_PER_MINUTE_SQL),
    "top_clients_overall": (topic_reports.top_clients_overall, topic_reports.TOP_CLIENTS_OVERALL_SQL),
    "client_minute_profile": (topic_reports.client_minute_profile,
                              topic_reports.CLIENT_MINUTE_PROFILE_SQL),
    "rate_anomalies": (topic_reports.rate_anomalies, topic_reports.RATE_ANOMALIES_SQL),
    "alert_episodes": (topic_reports.alert_episodes, topic_reports.ALERT_EPISODES_SQL),
    "daily_attack_summary": (topic_reports.daily_attack_summary, topic_reports.DAILY_ATTACK_SUMMARY_SQL),
    "subnet_floods": (topic_reports.subnet_floods, topic_reports.SUBNET_FLOODS_SQL),
    "alert_request_mix": (topic_reports.alert_request_mix, topic_reports.ALERT_REQUEST_MIX_SQL),
    "repeat_offenders": (topic_reports.repeat_offenders, topic_reports.REPEAT_OFFENDERS_SQL),
    "first_time_attackers": (topic_reports.first_time_attackers, topic_reports.FIRST_TIME_ATTACKERS_SQL),
    "client_kind_counts": (topic_reports.client_kind_counts, topic_reports.CLIENT_KIND_COUNTS_SQL),
    "flood_alerts_threshold_sweep": (topic_reports.flood_alerts_threshold_sweep,
                                     topic_reports.FLOOD_ALERTS_THRESHOLD_SWEEP_SQL),
    "multi_scale_alerts": (topic_reports.multi_scale_alerts, topic_reports.MULTI_SCALE_ALERTS_SQL),
    "sliding_window_alerts": (topic_reports.sliding_window_alerts,
                              topic_reports.SLIDING_WINDOW_ALERTS_SQL),
    "clock_skew_report": (topic_reports.clock_skew_report, topic_reports.CLOCK_SKEW_REPORT_SQL),
    "dedup_flood_alerts": (topic_reports.dedup_flood_alerts, topic_reports.DEDUP_FLOOD_ALERTS_SQL),
    "client_sessions": (topic_reports.client_sessions, topic_reports.CLIENT_SESSIONS_SQL),
    "alert_review_queue": (topic_reports.alert_review_queue, topic_reports.ALERT_REVIEW_QUEUE_SQL),
    "access_log_table": (file_reports.access_log_table, file_reports.ACCESS_LOG_TABLE_SQL),
    "page_surges": (topic_reports.page_surges, topic_reports.PAGE_SURGES_SQL),
    "page_traffic_report": (file_reports.page_traffic_report, file_reports.PAGE_TRAFFIC_REPORT_SQL),
    "flood_impact": (file_reports.flood_impact, file_reports.FLOOD_IMPACT_SQL),
    "event_time": (file_reports.event_time, file_reports.EVENT_TIME_SQL),
    "event_time_full_month_only": (file_reports.event_time_full_month_only,
                                   file_reports.EVENT_TIME_FULL_MONTH_ONLY_SQL),
    "event_time_with_offset": (file_reports.event_time_with_offset,
                               file_reports.EVENT_TIME_WITH_OFFSET_SQL),
    "key_by_client": (file_reports.key_by_client, file_reports.KEY_BY_CLIENT_SQL),
    "strict_ipv4_filter": (file_reports.strict_ipv4_filter, file_reports.STRICT_IPV4_FILTER_SQL),
    "parse_file_requests": (file_reports.parse_file_requests, file_reports.PARSE_FILE_REQUESTS_SQL),
    "backfill_file_alerts": (file_reports.backfill_file_alerts, file_reports.BACKFILL_FILE_ALERTS_SQL),
    "site_traffic_per_minute": (file_reports.site_traffic_per_minute,
                                file_reports.SITE_TRAFFIC_PER_MINUTE_SQL),
    "flood_alerts_utc": (file_reports.flood_alerts_utc, file_reports.FLOOD_ALERTS_UTC_SQL),
    "reference_alert_diff": (file_reports.reference_alert_diff, file_reports.REFERENCE_ALERT_DIFF_SQL),
    "host_flood_alerts": (file_reports.host_flood_alerts, file_reports.HOST_FLOOD_ALERTS_SQL),
    "quarantine_unparsable_lines": (file_reports.quarantine_unparsable_lines,
                                    file_reports.QUARANTINE_UNPARSABLE_LINES_SQL),
    "parse_quality_report": (file_reports.parse_quality_report, file_reports.PARSE_QUALITY_REPORT_SQL),
    "file_ingest_manifest": (file_reports.file_ingest_manifest, file_reports.FILE_INGEST_MANIFEST_SQL),
    "reshipped_files": (file_reports.reshipped_files, file_reports.RESHIPPED_FILES_SQL),
    "read_stored_alerts": (alert_store.read_stored_alerts, alert_store.READ_STORED_ALERTS_SQL),
    "bounded_write_fanout": (alert_store.bounded_write_fanout, alert_store.BOUNDED_WRITE_FANOUT_SQL),
    "compact_stored_alerts": (alert_store.compact_stored_alerts, alert_store.COMPACT_STORED_ALERTS_SQL),
    "verdict_conflicts": (alert_store.verdict_conflicts, alert_store.VERDICT_CONFLICTS_SQL),
    "alert_rule_precision": (alert_store.alert_rule_precision, alert_store.ALERT_RULE_PRECISION_SQL),
    "alert_threshold_scores": (alert_store.alert_threshold_scores,
                               alert_store.ALERT_THRESHOLD_SCORES_SQL),
    "dedup_topic_records": (alert_store.dedup_topic_records, alert_store.DEDUP_TOPIC_RECORDS_SQL),
    "topic_partition_summary": (alert_store.topic_partition_summary,
                                alert_store.TOPIC_PARTITION_SUMMARY_SQL),
    "stream_topic_updates": (stream_audit.stream_topic_updates, stream_audit.STREAM_TOPIC_UPDATES_SQL),
    "stream_clock_guard": (stream_audit.stream_clock_guard, stream_audit.STREAM_CLOCK_GUARD_SQL),
    "late_rows_report": (stream_audit.late_rows_report, stream_audit.LATE_ROWS_REPORT_SQL),
    "alert_detection_delay": (stream_audit.alert_detection_delay,
                              stream_audit.ALERT_DETECTION_DELAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    job, sql = CHECKED[name]
    assert_same(job(spark, folder), folder, sql)
