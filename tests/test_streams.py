import datetime as dt
import json
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_same
from driftnet.plans import serverlog as L
from driftnet.plans import streams as P
from driftnet.sources.schemas import LOG_EVENTS, SESSIONS
from driftnet.streaming import ingest as S
from driftnet.streaming.encode import ENCODINGS, read_encoded, write_encoded

CASES = [
    (P.log_ingest_buckets, P.LOG_INGEST_SQL),
    (P.stream_ready_hours, P.READY_HOURS_SQL),
    (P.stream_fan_out, P.FAN_OUT_SQL),
    (P.stream_hourly_report, P.STREAM_HOURLY_SQL),
    (P.stream_encode_formats, P.ENCODE_SQL),
    (L.server_perf_hourly, L.SERVER_PERF_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_stream_job_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_counters_and_rolled_files(spark, sf001):
    n = pq.read_metadata(f"{sf001}/log_events.parquet").num_rows
    c = P.stream_counters(spark, sf001).first()
    assert c.accepted == n and c.drained == n and c.batches == c.empty_batches + c.short_batches + c.full_batches
    files = P.stream_rolled_files(spark, sf001, rows=1000).collect()
    assert sum(f.events for f in files) == n and max(f.events for f in files) <= 1000


@pytest.fixture(scope="module")
def tables_as_folders(sf0001, tmp_path_factory):
    """The stream tables as folders of several files, as Spark writes them."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("log_events", "sessions"):
        (root / f"{name}.parquet").mkdir()
        _split_by_arrival(f"{sf0001}/{name}.parquet", root / f"{name}.parquet", 3)
    return str(root)


@pytest.mark.parametrize("job", [P.stream_counters, P.stream_fan_out, P.stream_rolled_files, P.stream_unique_events, P.stream_hourly_report])
def test_stream_reads_tables_of_several_files(spark, sf0001, tables_as_folders, job):
    total = lambda df: sorted(tuple(r) for r in df.drop("file").groupBy().sum().collect())
    got = total(job(spark, tables_as_folders))
    assert got == total(job(spark, sf0001)) and got[0][0] > 0


def _split_by_arrival(src, folder, parts):
    t = pq.read_table(src).sort_by("received_at")
    size = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"part-{i}.parquet"))
    return t


def test_ingest_survives_a_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    t = pq.read_table(f"{sf001}/log_events.parquet").sort_by("received_at")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(landing, "a.parquet"))
    S.ingest_buckets(S.read_stream(spark, landing, LOG_EVENTS), f"{out}/b", f"{out}/cp").awaitTermination()
    # the same query restarted on its checkpoint after more input arrived
    pq.write_table(t.slice(half), os.path.join(landing, "b.parquet"))
    S.ingest_buckets(S.read_stream(spark, landing, LOG_EVENTS), f"{out}/b", f"{out}/cp").awaitTermination()
    S.ingest_buckets(S.read_stream(spark, landing, LOG_EVENTS), f"{out}/b", f"{out}/cp").awaitTermination()
    got = spark.read.schema(P.BUCKET_SCHEMA).parquet(f"{out}/b")
    assert got.count() == t.num_rows
    assert got.select("event_id").groupBy("event_id").count().count() == len(set(t.column("event_id").to_pylist()))


def test_stream_report_with_late_file_equals_batch(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="report-")
    _split_by_arrival(f"{sf001}/sessions.parquet", landing, 3)
    S.stream_report(S.read_stream(spark, landing, SESSIONS, files_per_batch=1), P.HOURLY, out, f"{out}/cp") \
        .awaitTermination()
    got = S.read_stream_report(spark, P.HOURLY, out).select("period_start", "appid", "events", "active_users")
    assert_same(got, sf001, P.STREAM_HOURLY_SQL)


def test_collector_report_against_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/log_events.parquet").to_pylist()
    acc = {}
    for r in rows:
        b = r["body"].decode("utf-8", errors="replace")
        ts = r["headers"] and dict(r["headers"]).get("timestamp")
        if ts is not None and re.fullmatch(r"[0-9]+", ts) and len(ts) <= 15:
            t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ts))
        else:
            t = r["received_at"].replace(tzinfo=None)
        app = re.search(r"appid=([^ ]*)", b)
        ret = re.search(r"ret=(-?[0-9]+)", b)
        if not app or not ret:
            continue
        uid = re.search(r"uid=([^ ]*)", b)
        cost = re.search(r"cost=([0-9]+)ms", b)
        a = acc.setdefault((t.date(), app.group(1)), [0, 0, [], set()])
        a[0] += 1
        a[1] += int(ret.group(1)) != 0
        if cost:
            a[2].append(int(cost.group(1)))
        if uid:
            a[3].add(uid.group(1))
    got = {(r.day, r.appid): r for r in L.collector_daily_report(spark, sf001).collect()}
    assert set(got) == set(acc)
    for k, (calls, fails, costs, users) in acc.items():
        g = got[k]
        assert (g.calls, g.failures, g.users) == (calls, fails, len(users))
        assert (g.cost_avg is None and not costs) or abs(g.cost_avg - sum(costs) / len(costs)) < 1e-6


@pytest.mark.parametrize("name", list(ENCODINGS))
def test_formats_give_back_anything_across_a_restart(spark, tmp_path, name):
    """Bodies and headers made up of what text formats like to lose; the query stops and starts again."""
    utc = dt.timezone.utc
    rows = [(1, {"a": "", "b": None, "": "x\ny"}, b"", dt.datetime(2026, 3, 1, 0, 0, 0, 1, utc)), (2, {}, b"\xff\x00\r\n\xe2\x80\xa8{", None),
            (3, None, None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999, utc)), (4, {'"\\': "\u2028\x01é漢"}, "漢\n".encode(), dt.datetime(2026, 3, 29, 1, 30, tzinfo=utc))]
    df, landing, out = spark.createDataFrame(rows, LOG_EVENTS), str(tmp_path / "in"), str(tmp_path / "out")
    for part in (df.where("event_id < 3"), df.where("event_id >= 3"), None):
        if part is not None:
            part.write.mode("append").parquet(landing)
        write_encoded(S.read_stream(spark, landing, LOG_EVENTS), name, out, str(tmp_path / "checkpoint")).awaitTermination()
    key = lambda r: r.event_id
    assert sorted(read_encoded(spark, name, out, LOG_EVENTS).collect(), key=key) == sorted(df.collect(), key=key)
    if name == "json":
        lines = [r.value for r in spark.read.text(out).collect()]
        assert len(lines) == 4 and all(json.loads(line)["event_id"] for line in lines)


def test_unknown_formats_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_encoded(spark.readStream.format("rate").load(), "xml", str(tmp_path), str(tmp_path))
