"""Fact days refreshed after messages arrive late."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from clicklake.plans import refresh
from tests.oracle import assert_matches


def fact_files(spark, lake):
    return {p: os.path.getmtime(p.removeprefix("file://")) for p in spark.table(lake.fact_table).inputFiles()}


def test_refresh_equals_a_full_build(spark, sf001):
    assert_matches(refresh.refresh_changed_days(spark, sf001), refresh.REFRESH_CHANGED_DAYS_SQL, sf001)


@pytest.mark.parametrize("year", [2000, 2100])
def test_any_cutoff_gives_the_same_facts(spark, sf0001, year):
    usual = {r.event_date: (r.exposures, r.actions) for r in refresh.refresh_changed_days(spark, sf0001).collect()}
    found = refresh.refresh_changed_days(spark, sf0001, datetime(year, 1, 1, tzinfo=timezone.utc)).collect()
    assert {r.event_date: (r.exposures, r.actions) for r in found} == usual
    assert all(r.rebuilt == (r.new_messages > 0) for r in found)
