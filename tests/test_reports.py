"""Fact-table reports against their expected-result SQL."""

from __future__ import annotations

import pytest

from clicklake.operators import metrics
from clicklake.plans import reports
from tests.oracle import assert_matches

CASES = [
    (reports.ctr_by_page_module, reports.CTR_BY_PAGE_MODULE_SQL),
    (reports.ctr_by_page_module_item, reports.CTR_BY_PAGE_MODULE_ITEM_SQL),
    (reports.ctr_by_day_page_module, reports.CTR_BY_DAY_PAGE_MODULE_SQL),
    (reports.exposure_counts, reports.EXPOSURE_COUNTS_SQL),
    (reports.action_counts, reports.ACTION_COUNTS_SQL),
    (reports.ctr_by_experiment_group, reports.CTR_BY_EXPERIMENT_GROUP_SQL),
    (reports.ctr_by_platform_country, reports.CTR_BY_PLATFORM_COUNTRY_SQL),
    (reports.ctr_by_list_position, reports.CTR_BY_LIST_POSITION_SQL),
    (reports.experiment_arm_counts, reports.EXPERIMENT_ARM_COUNTS_SQL),
    (reports.ab_test_ctr_significance, reports.AB_TEST_CTR_SIGNIFICANCE_SQL),
    (reports.experiment_sample_ratio, reports.EXPERIMENT_SAMPLE_RATIO_SQL),
    (reports.experiment_overlap, reports.EXPERIMENT_OVERLAP_SQL),
    (reports.top_modules_per_page, reports.TOP_MODULES_PER_PAGE_SQL),
    (reports.daily_event_volume, reports.DAILY_EVENT_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, sf):
    from tests.conftest import data_dir

    root = data_dir(sf)
    assert_matches(job(spark, root), sql, root)


def test_one_scan_ctr_equals_join_form(spark, sf001):
    facts = reports.facts(spark, sf001)
    one = metrics.ctr_report(facts, ["page", "module"])
    two = metrics.ctr_report_join(facts, ["page", "module"])
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
