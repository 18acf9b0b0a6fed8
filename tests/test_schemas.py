"""Names, types and order of the columns at each stage."""

import os

from floodsense.plans import alert_store, file_reports, stream_audit, topic_reports
from tests.compare import data_dir

EXPECTED = {
    topic_reports.messages_to_lines: "value:string",
    topic_reports.request_fields: "value:string,ip:string,time_text:string",
    topic_reports.parse_requests: "value:string,ip:string,event_datetime:timestamp",
    topic_reports.tumbling_window: "ip:string,event_datetime:timestamp,window_start:timestamp,window_end:timestamp",
    topic_reports.requests_per_window: "start:timestamp,end:timestamp,ip:string,count:bigint",
    topic_reports.flood_alerts: "start:timestamp,end:timestamp,ip:string,count:bigint",
    topic_reports.top_clients_per_minute: "start:timestamp,rank:int,ip:string,count:bigint",
    topic_reports.top_clients_overall: "rank:int,ip:string,requests:bigint,share:double",
    topic_reports.approx_rate_quantiles: "ip:string,active_minutes:bigint,p50:bigint,p99:bigint",
    topic_reports.approx_distinct_clients_per_minute: "start:timestamp,requests:bigint,estimate:double",
    topic_reports.heavy_hitters_approx: "ip:string,est_requests:double",
    topic_reports.learned_flood_classifier: "ip:string,start:timestamp,score:double",
    topic_reports.daily_attack_summary: "day:date,alert_windows:bigint,attackers:bigint,requests:bigint,peak:bigint",
    topic_reports.multi_scale_alerts: "window_minutes:int,start:timestamp,end:timestamp,ip:string,count:bigint",
    topic_reports.flood_alerts_threshold_sweep: "threshold:int,start:timestamp,end:timestamp,ip:string,count:bigint",
    file_reports.key_by_client: "key:string,value:string",
    file_reports.event_time_with_offset: "file_name:string,line_no:bigint,event_datetime_utc:timestamp",
    file_reports.quarantine_unparsable_lines: "file_name:string,line_no:bigint,value:string,reason:string",
    file_reports.file_ingest_manifest: (
        "file_name:string,host:string,arrived_at:timestamp,lines:bigint,parsed:bigint,"
        "first_event:timestamp,last_event:timestamp,lag_seconds:double"),
    alert_store.alert_sink_append: "attack_id:bigint,start:timestamp,end:timestamp,ip:string,count:bigint",
    alert_store.alert_sink_upsert: "attack_id:bigint,start:timestamp,end:timestamp,ip:string,count:bigint",
    alert_store.dedup_topic_records: (
        "key:binary,value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp,"
        "timestampType:int"),
    alert_store.verdict_conflicts: (
        "ip:string,window_start:timestamp,reviews:bigint,attack_votes:bigint,benign_votes:bigint,"
        "undecided:bigint,latest:boolean"),
    stream_audit.late_rows_report: "file_name:string,line_no:bigint,event_datetime:timestamp,watermark:timestamp",
}


def test_stage_schemas(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    for job, schema in EXPECTED.items():
        got = job(spark, folder).schema.simpleString()
        assert got == f"struct<{schema}>", job.__name__
