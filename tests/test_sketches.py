"""Sketch-based jobs within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from clicklake.plans import events, reports
from tests.conftest import data_dir
from tests.oracle import duck_rows


def _within(est, exact, rel, small_abs=2, small_below=40):
    if exact < small_below:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_daily_active_devices(spark, sf):
    root = data_dir(sf)
    _, exact = duck_rows("SELECT event_date, count(DISTINCT logger.device_id) FROM event_messages GROUP BY 1", root)
    got = {r.event_date: r.devices_estimate for r in events.approx_daily_active_devices(spark, root).collect()}
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert _within(got[d], n, 0.05), (d, got[d], n)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_exposure_estimates(spark, sf):
    root = data_dir(sf)
    _, exact = duck_rows(reports.EXPOSURE_COUNTS_SQL, root)
    got = {(r.page, r.module): r.exposures_estimate for r in reports.approx_exposure_counts(spark, root).collect()}
    assert set(got) == {(p, m) for p, m, _ in exact}
    for p, m, n in exact:
        assert _within(got[(p, m)], n, 0.05)


def test_approx_ctr(spark):
    root = data_dir("sf0.1")
    _, exact = duck_rows(reports.CTR_BY_PAGE_MODULE_SQL, root)
    got = {(r.page, r.module): r.ctr for r in reports.approx_ctr_by_page_module(spark, root).collect()}
    assert set(got) == {(p, m) for p, m, _ in exact}
    for p, m, c in exact:
        if c is None:
            assert got[(p, m)] is None
        else:
            assert abs(got[(p, m)] - c) <= 0.10 * c


def test_duration_quantiles(spark):
    root = data_dir("sf0.1")
    got = {r.page: r for r in events.approx_duration_quantiles(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW m AS SELECT * FROM read_parquet('{root}/event_messages.parquet')")
    rows = con.execute(
        "SELECT string_split(event_common.spm, '.')[1] AS page, list_sort(list(duration)) "
        "FROM m WHERE duration IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {p for p, _ in rows}
    for page, values in rows:
        n = len(values)
        r = got[page]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (page, q)


def test_top_activities(spark):
    root = data_dir("sf0.1")
    _, counts = duck_rows(
        "SELECT module.object_id, count(*) FROM event_messages "
        "WHERE event_type = 'exposure' AND module.object_id IS NOT NULL GROUP BY 1", root)
    total = sum(n for _, n in counts)
    got = {r.object_id: r.count_estimate for r in events.approx_top_activities(spark, root).collect()}
    for oid, n in counts:
        if n >= 0.01 * total:
            assert oid in got and abs(got[oid] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert oid not in got


def test_sample_is_reproducible_and_sized(spark):
    root = data_dir("sf0.1")
    a = reports.sample_ctr_facts(spark, root, 0.01, seed=7)
    b = reports.sample_ctr_facts(spark, root, 0.01, seed=7)
    n = reports.facts(spark, root).count()
    k = a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(k - 0.01 * n) <= 5 * sd
    assert a.exceptAll(reports.facts(spark, root)).count() == 0
