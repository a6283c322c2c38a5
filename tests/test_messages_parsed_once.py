"""Jobs on message streams parse each batch's messages once."""

import pytest

from marketpulse.functions import json_fields
from marketpulse.sources.tables import read_stream
from marketpulse.streaming import activity_jobs, alert_jobs, visit_jobs
from marketpulse.streaming.runner import run_to_end
from tests.helpers import topic


@pytest.mark.parametrize("job, name", [(alert_jobs.coupon_alert_job, "action_log"), (activity_jobs.dau_job, "launch_log"),
                                       (visit_jobs.device_session_job, "action_log")])
def test_a_batch_is_parsed_once(spark, scratch, monkeypatch, job, name):
    # Messages made up for the test, one of them unreadable.
    messages = [(k, k, {"mid": "m", "uid": f"u{k}", "evid": "coupon", "ts": 1000 * k}) for k in range(3)]
    topic(spark, messages + [(3, 3, "{")]).coalesce(1).write.parquet(f"{scratch}/in")
    parse, parsed = json_fields.parse_message, []
    monkeypatch.setattr(json_fields, "parse_message", lambda value: parsed.append(1) or parse(value))
    run_to_end(job(spark, read_stream(spark, f"{scratch}/in", name), f"{scratch}/out"))
    assert len(parsed) == 1
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == [3]
