"""Loads that happen once, stores that fold, windows that stay as written; small rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from clicklake.operators import facts, impression_model
from clicklake.plans import impressions, profiles, streams
from clicklake.sources.tables import read_table
from clicklake.streaming import ingest as stream_ingest
from clicklake.streaming import windows
from tests.oracle import assert_matches


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job, sql", [
    (profiles.profile_store_compaction, profiles.PROFILE_STORE_COMPACTION_SQL),
    (streams.stream_windowed_ctr_final, streams.STREAM_WINDOWED_CTR_FINAL_SQL),
])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


def test_written_windows_never_change(spark, scratch):
    def keys(*rows):
        return spark.createDataFrame([(datetime(2026, 3, 1, h), datetime(2026, 3, 1, h + 1), "P", "M", "exposure", u, late, 1) for h, u, late in rows],
                                     windows.FINAL_CTR_KEY_SCHEMA)

    roots = os.path.join(scratch, "complete"), os.path.join(scratch, "late")
    first = keys((1, "a", False), (2, "b", False), (1, "z", True))
    got = windows.emit_complete_windows(first, *roots, complete_before=datetime(2026, 3, 1, 2))
    assert sorted((r.window_start.hour, r.late, r.exposures) for r in got.collect()) == [(1, False, 1), (1, True, 1)]
    more = first.union(keys((1, "c", False), (1, "y", True)))
    got = windows.emit_complete_windows(more, *roots)
    assert sorted((r.window_start.hour, r.late, r.exposures) for r in got.collect()) == [(1, False, 1), (1, True, 2), (2, False, 1)]


def test_micro_batch_without_commit_is_not_written_twice(spark, sf001, scratch):
    source = read_table(spark, sf001, "event_stream")
    source.repartition(2).write.parquet(f"{scratch}/in")

    def run():
        stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        stream_ingest.start_stream_ingest(stream, f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
        return stream_ingest.read_messages(spark, f"{scratch}/out").count(), stream_ingest.read_errors(spark, f"{scratch}/out").count()

    done = run()
    assert sum(done) == source.count() and min(done) > 0
    commits = f"{scratch}/ckpt/ingest/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == done


def test_impression_model_beats_a_constant_rate(spark, sf001):
    r = impressions.click_propensity_model_eval(spark, sf001).first()
    assert r.positives >= 100 and r.model_log_loss < r.baseline_log_loss and r.model_auc >= 0.65
    none = impressions.click_propensity_model_eval(spark, sf001, datetime(2000, 1, 1)).first()
    assert none.training == 0 and none.held_out == r.training + r.held_out and none.model_auc is None and none.base_rate is None


def test_auc_counts_ties_half(spark):
    scored = spark.createDataFrame([(1, 1.0, 0.5), (2, 0.0, 0.5), (3, 0.0, 0.1), (4, 1.0, 0.9)], "impression_id int, label double, probability double")
    r = impression_model.evaluate(10, 0.5, scored).first()
    assert r.model_auc == pytest.approx(3.5 / 4) and r.baseline_log_loss == pytest.approx(0.6931471805599453)
