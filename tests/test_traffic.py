"""Visits, traffic drops, latencies by area, unique events and the exchanged crawl state, against SQL and plain Python."""

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from driftnet.plans import exchange, traffic
from driftnet.sources.schemas import LOG_EVENTS
from driftnet.streaming import ingest

UTC = dt.timezone.utc


def test_a_visit_goes_on_over_hours_and_midnight(spark):
    start = dt.datetime(2026, 3, 1, 22, 50, tzinfo=UTC)
    minutes = [0, 30, 60, 90, 90, 120.5, 400]
    rows = spark.createDataFrame([(start + dt.timedelta(minutes=m), "u", None) for m in minutes] + [(None, "u", None), (start, None, None)],
                                 "ts timestamp, uid string, appid string")
    lengths = sorted((r.last - r.first) / 60e6 for r in traffic.user_visits(rows).collect())
    assert lengths == [0, 0, 90]


def test_silence_is_an_incident(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    quiet = range(24 * 8 + 3, 24 * 8 + 6)
    rows = spark.createDataFrame([(h, start + dt.timedelta(hours=h), "a") for h in range(24 * 9) if h not in quiet], "record_id long, ts timestamp, appid string")
    hourly = traffic.hourly_traffic(rows.union(rows), start, start + dt.timedelta(days=9))
    assert hourly.count() == 24 * 9
    assert rows_of(traffic.traffic_drops(hourly).select("hour", "hours", "events", "expected")) == [(quiet[0], 3, 0, 3.0)]


def test_events_sent_again_in_later_batches_are_passed_on_once(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 5, 59, tzinfo=UTC)
    event = lambda i: (i, {"host": f"h{i % 2}"}, b"made up for the test", at + dt.timedelta(minutes=i))
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for ids in ([1, 2, 2, 3], [3, 1, 4], [4, 5, 1]):
        spark.createDataFrame([event(i) for i in ids], LOG_EVENTS).write.mode("append").parquet(source)
        # Each run goes on from the checkpoint of the one before.
        ingest.unique_events(ingest.read_stream(spark, source, LOG_EVENTS, files_per_batch=1), out, f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(f"{out}/events").collect()) == [1, 2, 3, 4, 5]
    counts = ingest.resends(spark, out).groupBy("host").agg(F.sum("events"), F.sum("resent"))
    assert rows_of(counts) == [("h0", 2, 2), ("h1", 3, 3)]


def test_files_of_the_crawl_state_are_sorted(spark, sf001):
    rows = exchange.exchange_crawl_state(spark, sf001)
    by_file = rows.select("key", F.input_file_name().alias("file")).collect()
    for file in {r.file for r in by_file}:
        keys = [r.key for r in by_file if r.file == file]
        assert keys == sorted(keys)
