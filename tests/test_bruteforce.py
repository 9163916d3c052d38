"""Raw-input jobs against row-by-row Python statements of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from clicklake.plans import quality, streams, topics
from clicklake.sources.tables import read_table
from tests import bruteforce as B
from tests.conftest import data_dir

SFS = ["sf0.01", "odd"]


def _bag(rows):
    return Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows)


@pytest.mark.parametrize("sf", SFS)
def test_quarantine_and_report(spark, sf):
    root = data_dir(sf)
    lines = read_table(spark, root, "raw_log_lines").collect()
    want_bad = Counter()
    want_report = Counter()
    texts = {}
    for r in lines:
        out, _ = B.outcome(r.line)
        day = r.folder.replace("/", "-")
        want_report[(day, out)] += 1
        texts.setdefault((day, out), set()).add(r.line)
        if out != "ok":
            want_bad[(r.folder, r.file_name, r.line_no, out, r.line)] += 1
    assert _bag(quality.quarantine_raw_lines(spark, root).collect()) == want_bad
    report = {(r.event_date, r.outcome): (r.lines, r.distinct_lines)
              for r in quality.raw_line_quality_report(spark, root).collect()}
    assert report == {k: (n, len(texts[k])) for k, n in want_report.items()}


@pytest.mark.parametrize("sf", SFS)
def test_unwrap(spark, sf):
    root = data_dir(sf)
    lines = read_table(spark, root, "raw_log_lines").collect()
    want = {(r.folder, r.file_name, r.line_no): B.unwrap(r.line) for r in lines}
    got = {(r.folder, r.file_name, r.line_no): r.payload for r in quality.unwrap_envelope(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_field_profile(spark, sf):
    root = data_dir(sf)
    want = Counter()
    for r in read_table(spark, root, "raw_log_lines").collect():
        m = B.payload_object(r.line)
        if m is not None:
            want.update(B.field_paths(m))
    got = {(r.path, r.json_type): r.lines for r in quality.message_field_profile(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("sf", SFS)
def test_alarms(spark, sf):
    root = data_dir(sf)
    recs = [r for r in read_table(spark, root, "topic_records").collect() if r.topic == "alarms"]
    parsed = [(r, B.alarm(r.value)) for r in recs]
    want_rows = Counter(a for _, a in parsed if a is not None)
    assert _bag(streams.stream_replicate_alarms(spark, root).collect()) == want_rows
    latest = {}
    for r, a in parsed:
        if a is None or a[1] is None:
            continue
        key = (r.timestamp, r.partition, r.offset)
        n, best, track = latest.get(a[1], (0, None, None))
        if best is None or key > best:
            best, track = key, a[2]
        latest[a[1]] = (n + 1, best, track)
    got = {r.alarm_id: (r.trck_id, r.records) for r in topics.alarm_latest_track(spark, root).collect()}
    assert got == {k: (t, n) for k, (n, _, t) in latest.items()}


@pytest.mark.parametrize("sf", SFS)
def test_log_levels(spark, sf):
    root = data_dir(sf)
    want = Counter()
    for r in read_table(spark, root, "topic_records").collect():
        if r.topic != "app_logs" or r.value is None:
            continue
        line = bytes(r.value).decode("utf-8", "replace")
        parts = line.split(" ")
        level = parts[1] if len(parts) > 1 and parts[1] in ("INFO", "WARN", "ERROR", "DEBUG") else "OTHER"
        want[(r.timestamp.strftime("%Y-%m-%d %H"), level)] += 1
    got = {(r.hour, r.level): r.lines for r in topics.log_level_hourly_counts(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("sf", SFS)
def test_archive_lines_decode_like_python(spark, sf):
    root = data_dir(sf)
    want = Counter()
    for r in read_table(spark, root, "topic_records").collect():
        if r.topic == "app_logs" and r.value is not None:
            want[(r.timestamp.strftime("%Y-%m-%d"), bytes(r.value).decode("utf-8", "replace"))] += 1
    assert _bag(streams.stream_archive_daily(spark, root).collect()) == want


@pytest.mark.parametrize("sf", SFS)
def test_alarm_minutes(spark, sf):
    root = data_dir(sf)
    want = Counter()
    parsed = Counter()
    for r in read_table(spark, root, "topic_records").collect():
        if r.topic != "alarms":
            continue
        minute = r.timestamp.replace(second=0, microsecond=0, tzinfo=None)
        want[minute] += 1
        if B.alarm(r.value) is not None:
            parsed[minute] += 1
    got = {r.window_start: (r.records, r.parsed) for r in streams.stream_alarm_counts_per_minute(spark, root).collect()}
    assert got == {m: (n, parsed[m]) for m, n in want.items()}


def _stream_outcome(data: bytes):
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return "processing-failed", None
    out, m = B.outcome(text)
    if out in ("empty", "bad_envelope", "no_message"):
        return "processing-failed", None
    if out in ("bad_payload", "bad_type"):
        return "format-conversion-failed", None
    return None, m


@pytest.mark.parametrize("sf", SFS)
def test_stream_ingest_and_errors(spark, sf):
    root = data_dir(sf)
    recs = read_table(spark, root, "event_stream").collect()
    good, bad = Counter(), Counter()
    for r in recs:
        result, m = _stream_outcome(r.data)
        day = r.approximate_arrival_ts.strftime("%Y-%m-%d")
        if result is None:
            good[B.summary(m, day)] += 1
        else:
            bad[(result, day, r.shard_id, r.sequence_number, bytes(r.data))] += 1
    assert _bag(streams.stream_ingest_messages(spark, root).collect()) == good
    assert _bag(streams.stream_error_routing(spark, root).collect()) == bad


@pytest.mark.parametrize("sf", SFS)
def test_reconciliation_and_union(spark, sf):
    root = data_dir(sf)
    batch_ids, stream_ids = {}, {}
    union = Counter()
    for r in read_table(spark, root, "raw_log_lines").collect():
        out, m = B.outcome(r.line)
        if out == "ok":
            day = r.folder.replace("/", "-")
            union[B.summary(m, day)] += 1
            rid = (m.get("logger") or {}).get("request_id")
            if rid is not None:
                batch_ids.setdefault(day, set()).add(rid)
    for r in read_table(spark, root, "event_stream").collect():
        result, m = _stream_outcome(r.data)
        if result is None:
            day = r.approximate_arrival_ts.strftime("%Y-%m-%d")
            union[B.summary(m, day)] += 1
            rid = (m.get("logger") or {}).get("request_id")
            if rid is not None:
                stream_ids.setdefault(day, set()).add(rid)
    days = set(batch_ids) | set(stream_ids)
    want = {d: (len(batch_ids.get(d, ())), len(stream_ids.get(d, ())),
                len(batch_ids.get(d, set()) & stream_ids.get(d, set()))) for d in days}
    got = {r.event_date: (r.batch_events, r.stream_events, r.in_both)
           for r in quality.batch_stream_reconciliation(spark, root).collect()}
    assert got == want
    assert _bag(quality.union_batch_stream_messages(spark, root).collect()) == union


def test_experiment_map_rows(spark):
    root = data_dir("sf0.01")
    from clicklake.plans import events

    want = Counter()
    for r in read_table(spark, root, "event_messages").collect():
        exps = r.event_common.experiments if r.event_common else None
        m = None
        if exps is not None:
            m = {}
            for e in exps:
                if e is not None and e.experiment_id is not None:
                    m[e.experiment_id] = e.group_id
        want[(r.logger.request_id if r.logger else None, r.logger.device_id if r.logger else None,
              r.event_common.timestamp if r.event_common else None,
              tuple(sorted(m.items())) if m is not None else None)] += 1
    got = Counter(
        (r.request_id, r.device_id, r.ts, tuple(sorted(r.experiments.items())) if r.experiments is not None else None)
        for r in events.experiment_assignment_map(spark, root).collect()
    )
    assert got == want
