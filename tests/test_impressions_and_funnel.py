"""Impression history, live outcomes, the booking funnel and stored day summaries."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from clicklake.operators.impression_history import SLICE, with_history
from clicklake.plans import day_summaries, funnel, impressions, outcomes
from clicklake.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck_rows

EXACT = [
    (impressions.impression_training_features, impressions.IMPRESSION_TRAINING_FEATURES_SQL),
    (outcomes.stream_impression_outcomes, outcomes.STREAM_IMPRESSION_OUTCOMES_SQL),
    (funnel.booking_funnel, funnel.BOOKING_FUNNEL_SQL),
]
ESTIMATED = [
    (day_summaries.rolling_active_devices, day_summaries.ROLLING_ACTIVE_DEVICES_SQL, 1),
    (day_summaries.ctr_from_day_summaries, day_summaries.CTR_FROM_DAY_SUMMARIES_SQL, 2),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql,keys", ESTIMATED, ids=[c[0].__name__ for c in ESTIMATED])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_estimates_are_near_exact_counts(spark, job, sql, keys, sf):
    root = data_dir(sf)
    columns, exact = duck_rows(sql, root)
    found = job(spark, root)
    assert found.columns == columns
    found = {tuple(r[:keys]): tuple(r[keys:]) for r in found.collect()}
    assert found.keys() == {r[:keys] for r in exact}
    for r in exact:
        assert found[r[:keys]] == pytest.approx(r[keys:], rel=0.05)


def test_a_changed_day_replaces_only_its_summary(spark, sf0001, scratch):
    store = f"{scratch}/days"
    messages = read_table(spark, sf0001, "event_messages")
    days = sorted(r[0] for r in messages.select("event_date").distinct().collect())
    changed = messages.event_date == days[2]

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}

    day_summaries.write_summaries(day_summaries.device_summaries(messages.where(~changed | (messages.duration > 5000))), store)
    before = files()
    day_summaries.write_summaries(day_summaries.device_summaries(messages.where(changed)), store)
    assert {f for f in before if f"event_date={days[2]}" not in f} == {f for f in files() if f"event_date={days[2]}" not in f}
    found = day_summaries.rolling_devices(spark.read.schema(day_summaries.DEVICES).parquet(store))
    fresh = day_summaries.rolling_active_devices(spark, sf0001)
    assert sorted(found.collect()) == sorted(fresh.collect())


def test_history_holds_only_what_was_known(spark):
    shown = [(1, 0, "d", "p", None), (2, 10, "d", "p", None), (3, 10, None, "p", None), (4, SLICE * 3, "d", "p", None), (5, SLICE * 3 + 1, "d", None, None)]
    # The first is acted on at 10, the second before it was shown, the third at an unknown time.
    acted = [(1, "click", 10), (1, "click", 10), (2, "click", 5), (3, None, None), (9, "click", 1)]
    found = with_history(
        spark.createDataFrame(shown, "impression_id long, ts long, device_id string, page string, module string"),
        spark.createDataFrame(acted, "impression_id long, action_type string, ts long"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 0, 0, 0, True), (2, 1, 0, 1, 0, True), (3, None, None, 1, 0, True), (4, 2, 2, 3, 2, False), (5, 3, 2, 0, 0, False),
    ]


def test_late_rows_correct_an_outcome(spark, scratch):
    store = outcomes.outcome_store(f"{scratch}/store")
    store.create(spark.createDataFrame([], outcomes.ROWS))
    batches = [
        [(1, None, "pay", 50)],
        [(1, 40, None, None), (2, 40, None, None)],
        [(1, None, "click", 50), (1, None, "pay", 50), (1, None, None, 61)],
        [(1, None, None, 39), (1, None, None, 60)],
    ]
    expected = [[], [(1, 1, "pay", 50), (2, 0, None, None)], [(1, 2, "click", 50), (2, 0, None, None)], [(1, 4, None, 39), (2, 0, None, None)]]
    for k, (rows, wanted) in enumerate(zip(batches, expected, strict=True)):
        store.add(spark.createDataFrame(rows, outcomes.ROWS), k)
        found = outcomes.outcomes(store.read(spark), timedelta(microseconds=20))
        assert sorted(map(tuple, found.collect())) == wanted
