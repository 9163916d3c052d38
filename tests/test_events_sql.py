"""Message-table jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from clicklake.plans import events
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (events.event_unique_ids, events.EVENT_UNIQUE_IDS_SQL),
    (events.split_spm_segments, events.SPLIT_SPM_SEGMENTS_SQL),
    (events.ctr_by_traffic_source, events.CTR_BY_TRAFFIC_SOURCE_SQL),
    (events.late_arrival_profile, events.LATE_ARRIVAL_PROFILE_SQL),
    (events.duplicate_event_audit, events.DUPLICATE_EVENT_AUDIT_SQL),
    (events.session_summary, events.SESSION_SUMMARY_SQL),
    (events.page_transitions, events.PAGE_TRANSITIONS_SQL),
    (events.device_first_last_seen, events.DEVICE_FIRST_LAST_SEEN_SQL),
    (events.heavy_devices, events.HEAVY_DEVICES_SQL),
    (events.enrich_category, events.ENRICH_CATEGORY_SQL),
    (events.gmv_by_category, events.GMV_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_event_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches(job(spark, root), sql, root)
