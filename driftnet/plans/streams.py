"""Stream jobs: collector events into hourly buckets, ready markers, fan-out, counters, rolled
files, and the hourly report kept current from the session stream.

Each job reads its table as a file stream, runs to the end of the available input
(`availableNow`), and returns the final state read back from its sinks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.operators import reports as R
from driftnet.session import use_utc, work_dir
from driftnet.sources import fs
from driftnet.sources.schemas import LOG_EVENTS, SESSIONS
from driftnet.streaming import ingest as S
from driftnet.streaming.encode import ENCODINGS, read_encoded, write_encoded

BUCKET_SCHEMA = T.StructType(LOG_EVENTS.fields + [
    T.StructField("event_time", T.TimestampType()), T.StructField("topic", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType())])

HOURLY = R.ReportSpec(
    name="stream_hourly",
    keys=(("appid", "appid"),),
    entity="uid",
    metrics=(R.Metric("events", "sum", "1"),),
    active=(R.Active("active_users", "events", 0),),
)


def _table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """An input table as a stream, be it one file or a folder of files: file streams take a single file only by a pattern."""
    use_utc(spark)
    return S.read_stream(spark, f"{root.rstrip('/')}/{{{name}.parquet}}", schema)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return _table_stream(spark, root, "log_events", LOG_EVENTS)


def run_buckets(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    S.ingest_buckets(source, f"{out}/buckets", f"{out}/checkpoints/buckets").awaitTermination()
    return spark.read.schema(BUCKET_SCHEMA).parquet(f"{out}/buckets")


def log_ingest_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Collector events written into topic/yyyyMMdd/HH folders; events and bytes per bucket."""
    out = work_dir(spark, "log_ingest_buckets")
    b = run_buckets(spark, _events(spark, root), out)
    return b.groupBy(S.bucket_path(F.col("topic"), F.col("day"), F.col("hour")).alias("bucket")).agg(
        F.count("*").alias("events"), F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("long").alias("bytes"))


def stream_ready_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours marked ready by the event-time watermark, with all their events (late ones too)."""
    out = work_dir(spark, "stream_ready_hours")
    b = run_buckets(spark, _events(spark, root), out)
    S.ready_hours(_events(spark, root), f"{out}/ready", f"{out}/checkpoints/ready").awaitTermination()
    # One marker per closed hour: a folder listing (as any file read does on the driver) whose
    # size grows with elapsed hours, not with events; reading thousands of tiny files costs more.
    names = [n[:-len(".ready")] for n in fs.list_names(spark, f"{out}/ready") if n.endswith(".ready")]
    ready = spark.createDataFrame([(n,) for n in names], "label string") \
        .select(F.to_timestamp("label", "yyyyMMdd'T'HH").alias("hour"))
    counts = b.groupBy(F.to_timestamp(F.concat("day", "hour"), "yyyyMMddHH").alias("hour")).agg(
        F.count("*").alias("events"))
    return counts.join(F.broadcast(ready), "hour")


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Every event delivered to the 'archive' and 'report' sinks, once each."""
    out = work_dir(spark, "stream_fan_out")
    sinks = {"archive": f"{out}/archive", "report": f"{out}/report"}
    S.fan_out(_events(spark, root), sinks, f"{out}/checkpoints/fan_out").awaitTermination()
    frames = [spark.read.parquet(p).select(F.lit(name).alias("sink"), "event_id") for name, p in sinks.items()]
    return frames[0].unionByName(frames[1]).groupBy("sink").agg(
        F.count("*").alias("events"), F.count_distinct("event_id").alias("distinct_ids"))


def stream_counters(spark: SparkSession, root: str, batch_capacity: int = 1000) -> DataFrame:
    """Events accepted and drained, and the number of empty, short and full batches."""
    out = work_dir(spark, "stream_counters")
    S.counted(_events(spark, root), f"{out}/events", f"{out}/counters", f"{out}/checkpoints/counters",
              batch_capacity).awaitTermination()
    c = spark.read.parquet(f"{out}/counters")
    return c.agg(F.sum("accepted").alias("accepted"), F.sum("drained").alias("drained"),
                 F.count("*").alias("batches"),
                 *[F.count_if(F.col("kind") == k).alias(f"{k}_batches") for k in ("empty", "short", "full")])


def stream_rolled_files(spark: SparkSession, root: str, rows: int = 1000) -> DataFrame:
    """Closed output files in stable/ with their event counts, rolled every `rows` events."""
    out = work_dir(spark, "stream_rolled_files")
    S.rolled(_events(spark, root), out, f"{out}/checkpoints/rolled", rows=rows).awaitTermination()
    stable = spark.read.parquet(f"{out}/stable")
    return stable.groupBy(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)$", 1).alias("file")).agg(
        F.count("*").alias("events"), F.sum(F.length("body")).cast("long").alias("bytes"))


def stream_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events and distinct users per application, kept current from the session stream."""
    out = work_dir(spark, "stream_hourly_report")
    S.stream_report(_table_stream(spark, root, "sessions", SESSIONS), HOURLY, out, f"{out}/checkpoints/report").awaitTermination()
    rep = S.read_stream_report(spark, HOURLY, out)
    return rep.select(F.col(R.PERIOD).alias("hour"), "appid", "events", "active_users")


def stream_encode_formats(spark: SparkSession, root: str) -> DataFrame:
    """Collector events as JSON lines and as Parquet, read back: per format and event its copies and values."""
    out = work_dir(spark, "stream_encode_formats")
    queries = [write_encoded(_events(spark, root), name, f"{out}/{name}", f"{out}/checkpoints/{name}") for name in ENCODINGS]
    for query in queries:
        query.awaitTermination()
    rows = reduce(DataFrame.unionByName, [read_encoded(spark, name, f"{out}/{name}", LOG_EVENTS).withColumn("format", F.lit(name)) for name in ENCODINGS])
    return rows.groupBy("format", "event_id").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("headers", "body", "received_at")])


def stream_unique_events(spark: SparkSession, root: str) -> DataFrame:
    """The collector stream without redeliveries: events, and copies sent again, per host and hour."""
    out = work_dir(spark, "stream_unique_events")
    S.unique_events(_events(spark, root), out, f"{out}/checkpoints/unique").awaitTermination()
    return S.resends(spark, out)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_EVENT_TIME = """CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]+') AND length(headers['timestamp']) <= 15
            THEN epoch_ms(CAST(headers['timestamp'] AS BIGINT)) ELSE timezone('UTC', received_at) END"""

LOG_INGEST_SQL = f"""
SELECT coalesce(headers['topic'], 'none') || '/' || strftime({_EVENT_TIME}, '%Y%m%d/%H') AS bucket,
       count(*)::BIGINT AS events, coalesce(sum(octet_length(body)), 0)::BIGINT AS bytes
FROM log_events GROUP BY 1
"""

READY_HOURS_SQL = f"""
WITH e AS (SELECT {_EVENT_TIME} AS t FROM log_events),
m AS (SELECT max(t) AS mx FROM e)
SELECT date_trunc('hour', t) AS hour, count(*)::BIGINT AS events FROM e, m
GROUP BY date_trunc('hour', t), mx
HAVING date_trunc('hour', t) + INTERVAL 70 MINUTE <= mx
"""

FAN_OUT_SQL = """
SELECT s.sink, count(*)::BIGINT AS events, count(DISTINCT event_id)::BIGINT AS distinct_ids
FROM log_events, (VALUES ('archive'), ('report')) s(sink) GROUP BY s.sink
"""

STREAM_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, appid, count(*)::BIGINT AS events,
       count(DISTINCT uid)::BIGINT AS active_users
FROM sessions WHERE ts IS NOT NULL GROUP BY ALL
"""

ENCODE_SQL = """
SELECT f.format, e.event_id, count(*)::BIGINT AS copies, any_value(e.headers) AS headers, any_value(e.body) AS body,
       any_value(timezone('UTC', e.received_at)) AS received_at
FROM log_events e, (VALUES ('json'), ('parquet')) f(format) GROUP BY f.format, e.event_id
"""

UNIQUE_EVENTS_SQL = """
SELECT headers['host'] AS host, date_trunc('hour', timezone('UTC', received_at)) AS hour,
       count(DISTINCT event_id)::BIGINT AS events, (count(*) - count(DISTINCT event_id))::BIGINT AS resent
FROM log_events GROUP BY ALL
"""
