"""Journey reports against their expected-result SQL."""

from __future__ import annotations

import pytest

from clicklake.plans import journeys
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (journeys.device_retention_cohorts, journeys.DEVICE_RETENTION_COHORTS_SQL),
    (journeys.last_touch_booking_value, journeys.LAST_TOUCH_BOOKING_VALUE_SQL),
    (journeys.experiment_booking_value, journeys.EXPERIMENT_BOOKING_VALUE_SQL),
    (journeys.related_activities, journeys.RELATED_ACTIVITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_journey_report_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches(job(spark, root), sql, root)
