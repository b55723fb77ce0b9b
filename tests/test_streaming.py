"""Streaming jobs on small made-up files: exactly-once landing across a restart,
late rows to the side table, daily aggregates, drop files landed once."""

import datetime as dt
import os
import uuid

import pytest
from eventlab.streaming import jobs

SCHEMA = ("event_id long, user_id string, event_time timestamp, action string, value double, "
          "received_at timestamp, device string, referrer string")
AS_OF = "2024-02-01 00:00:00"


def _t(day, hour=12, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def _batches():
    # Made-up events in receipt order; the third batch repeats event 2 (a resent copy).
    b1 = [(1, "U1 ", _t(1), "View", 5.0, _t(1, 12, 1), "web", None),
          (2, "u1", _t(1, 13), "purchase", 20.0, _t(1, 13, 1), "web", None),
          (3, "u2", _t(1, 14), None, 1.0, _t(1, 14, 1), "ios", None)]
    b2 = [(4, "u2", _t(2), "purchase", 7.0, _t(2, 12, 5), "ios", None),
          (5, "u3", _t(1, 9), "view", 3.0, _t(3, 10), "web", None)]  # two days late
    b3 = [(2, "u1", _t(1, 13), "purchase", 20.0, _t(1, 13, 1), "web", None),
          (6, "u1", _t(3), "view", float("nan"), _t(3, 12, 1), "web", None),
          (7, "u1", _t(3, 1), "view", 2.0, _t(3, 12, 2), "web", None)]
    return [b1, b2, b3]


def _feed(spark, source, batch, i):
    path = os.path.join(source, f"part-{i:03d}")
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(path)
    return path


@pytest.fixture()
def place(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def _run(spark, place, start):
    source = os.path.join(place, "source")
    os.makedirs(source)
    batches = _batches()
    for i, batch in enumerate(batches):
        _feed(spark, source, batch, i)
        for q in start(os.path.join(source, "*")):
            q.awaitTermination()


def test_landing_drops_copies_across_restarts(spark, place):
    sink, ckpt = os.path.join(place, "landed"), os.path.join(place, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    _run(spark, place, lambda src: [jobs.land_events(spark, src, schema, sink, ckpt)])
    ids = sorted(r.event_id for r in jobs.read_batches(spark, sink).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_small_batches_are_not_spread_over_all_shuffle_partitions(spark, place):
    # Made-up events, enough to reach every shuffle partition.
    source, sink = os.path.join(place, "source"), os.path.join(place, "landed")
    _feed(spark, source, [(i, "u1", _t(1), "view", 1.0, _t(1, 12, 1), "web", None) for i in range(400)], 0)
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.land_events(spark, os.path.join(source, "*"), schema, sink, os.path.join(place, "ckpt")).awaitTermination()
    assert jobs.read_batches(spark, sink).count() == 400
    assert len(spark.read.parquet(sink).inputFiles()) == 1


def test_ids_of_a_batch_are_stored_together_by_date(spark, place):
    # Made-up events of two dates, received in turn, so that every task holds both.
    source, ckpt = os.path.join(place, "source"), os.path.join(place, "ckpt")
    _feed(spark, source, [(i, "u1", _t(1 + i % 2), "view", 1.0, _t(1 + i % 2, 12, 1), "web", None) for i in range(400)], 0)
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.land_events(spark, os.path.join(source, "*"), schema, os.path.join(place, "landed"), ckpt).awaitTermination()
    stored = spark.read.parquet(f"{ckpt}-ids")
    assert stored.count() == 400
    assert len(stored.inputFiles()) == 2


def test_batches_read_stored_ids_of_their_own_dates_only(spark, place):
    sink, ckpt = os.path.join(place, "landed"), os.path.join(place, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    _run(spark, place, lambda src: [jobs.land_events(spark, src, schema, sink, ckpt)])
    # Made-up next batch: a copy of event 4 and two new events, one of a date never seen.
    batch = spark.createDataFrame([(4, _t(2, 12, 5)), (8, _t(2, 13)), (9, _t(9))], "event_id long, received_at timestamp")
    fresh = jobs.not_stored(batch, 3, f"{ckpt}-ids", "event_id", "received_at")
    assert sorted(r.event_id for r in fresh.collect()) == [8, 9]
    assert fresh.inputFiles() and all("_day=2024-01-02" in path for path in fresh.inputFiles())
    # The second batch run again finds what it found the first time.
    again = jobs.not_stored(batch, 1, f"{ckpt}-ids", "event_id", "received_at")
    assert again.count() == 3
    other = batch.where("event_id = 9")
    assert jobs.not_stored(other, 3, f"{ckpt}-ids", "event_id", "received_at").count() == 1
    assert jobs.not_stored(batch.limit(0), 3, f"{ckpt}-ids", "event_id", "received_at").count() == 0


def test_hourly_counts_and_late_rows(spark, place):
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = os.path.join(place, "out"), os.path.join(place, "ckpt")
    _run(spark, place, lambda src: [jobs.hourly_action_counts(spark, src, schema, out, ckpt, AS_OF)])
    counts = {(r.window_start, r.action): (r.events, r.total_value)
              for r in jobs.read_totals(spark, f"{out}/counts", ["window_start", "action"]).collect()}
    assert counts == {(_t(1), "view"): (1, 5.0), (_t(1, 13), "purchase"): (1, 20.0),
                      (_t(2), "purchase"): (1, 7.0), (_t(3, 1), "view"): (1, 2.0)}
    late = [r.event_id for r in spark.read.parquet(f"{out}/late").collect()]
    assert late == [5]


def test_fast_clock_and_disorder_lose_no_rows(spark, place):
    # Made-up events: one client clock runs two days ahead, and the last row arrives two
    # hours out of receipt order together with a copy of the first.
    ahead = (1, "u1", _t(5), "view", 1.0, _t(3, 12, 1), "web", None)
    batches = [[ahead], [(2, "u2", _t(3, 11), "view", 2.0, _t(3, 12, 2), "web", None)],
               [(3, "u3", _t(3, 10), "view", 4.0, _t(3, 10, 1), "web", None), ahead]]
    schema = spark.createDataFrame([], SCHEMA).schema
    source, out, ckpt = (os.path.join(place, x) for x in ("source", "out", "ckpt"))
    for i, batch in enumerate(batches):
        os.makedirs(source, exist_ok=True)
        _feed(spark, source, batch, i)
        jobs.hourly_action_counts(spark, os.path.join(source, "*"), schema, out, ckpt, AS_OF).awaitTermination()
    got = {r.window_start: (r.events, r.total_value) for r in jobs.read_totals(
        spark, f"{out}/counts", ["window_start", "action"]).collect()}
    assert got == {_t(5): (1, 1.0), _t(3, 11): (1, 2.0), _t(3, 10): (1, 4.0)}
    assert jobs.read_batches(spark, f"{out}/late").count() == 0


def test_user_daily_activity(spark, place):
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = os.path.join(place, "out"), os.path.join(place, "ckpt")
    _run(spark, place, lambda src: [jobs.user_daily_activity(spark, src, schema, out, ckpt, AS_OF)])
    got = {(r.user_id, r.event_date): (r.events, r.purchases, r.total_value)
           for r in jobs.read_totals(spark, out, ["user_id", "event_date"]).collect()}
    assert got == {("u1", dt.date(2024, 1, 1)): (2, 1, 25.0), ("u2", dt.date(2024, 1, 2)): (1, 1, 7.0),
                   ("u3", dt.date(2024, 1, 1)): (1, 0, 3.0), ("u1", dt.date(2024, 1, 3)): (1, 0, 2.0)}
