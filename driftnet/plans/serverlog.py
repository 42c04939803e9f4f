"""Reports over server logs and raw collector log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.time import epoch_millis_text, utc_day
from driftnet.operators import reports as R
from driftnet.session import use_utc, work_dir
from driftnet.sources import fs
from driftnet.sources.tables import read_table

# Hourly performance of server processes: calls, mean and maximum cost, 8 buckets of 1000 ms.
SERVER_PERF = R.ReportSpec(
    name="server_perf",
    keys=(("proc", "lower(perf.proc)"),),
    metrics=(
        R.Metric("calls", "sum", "1"),
        R.Metric("perf", "avg", "perf.perf"),
        R.Metric("perf_max", "max", "perf.perf"),
        R.Metric("hist", "hist", "CASE WHEN perf.perf >= 0 AND perf.perf < 8000 THEN CAST(floor(perf.perf / 1000) AS INT) END",
                 size=8),
    ),
)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def server_perf_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour and process: calls, mean and max cost, latency histogram (perf branch)."""
    logs = _read(spark, root, "server_log").filter(F.col("perf").isNotNull())
    logs = logs.withColumn("ts", epoch_millis_text(F.col("log_info")["time"]))
    out = work_dir(spark, "server_perf_hourly")
    R.write_periods(R.aggregate_state(R.emit(logs, SERVER_PERF), SERVER_PERF, R.hour_of()), f"{out}/state", "hourly")
    rep = R.finalize(R.read_periods(spark, f"{out}/state", "hourly"), SERVER_PERF)
    return rep.select(F.col(R.PERIOD).alias("hour"), "proc", "calls", F.col("perf_avg"), "perf_max", "hist")


def _field(body, name: str, value: str, suffix: str = ""):
    rx = rf"{name}=({value}){suffix}"
    return F.when(body.rlike(rx), F.regexp_extract(body, rx, 1))


COLLECTOR = R.ReportSpec(
    name="collector_daily",
    keys=(("appid", "appid"),),
    entity="uid",
    metrics=(R.Metric("calls", "sum", "1"), R.Metric("failures", "sum", "CASE WHEN ret <> 0 THEN 1 ELSE 0 END"),
             R.Metric("cost", "avg", "cost")),
    active=(R.Active("users", "calls", 0),),
)


def parse_collector_lines(events: DataFrame) -> DataFrame:
    """appid, uid, ret and cost from each UTF-8 log line (first match of each field)."""
    body = F.make_valid_utf8(F.col("body").cast("string"))
    ts = F.coalesce(epoch_millis_text(F.col("headers")["timestamp"]), F.col("received_at"))
    return events.select(
        ts.alias("ts"), _field(body, "appid", "[^ ]*").alias("appid"), _field(body, "uid", "[^ ]*").alias("uid"),
        _field(body, "ret", "-?[0-9]+").try_cast("long").alias("ret"),
        _field(body, "cost", "[0-9]+", "ms").try_cast("long").alias("cost"))


def collector_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-application calls, failures, mean cost and distinct users from raw log lines.

    Lines without appid or ret are skipped; their number is written next to the report.
    """
    parsed = parse_collector_lines(_read(spark, root, "log_events"))
    skipped = Observation("collector")
    ok = F.col("appid").isNotNull() & F.col("ret").isNotNull()
    parsed = parsed.observe(skipped, F.count_if(~ok).alias("skipped"))
    out = work_dir(spark, "collector_daily_report")
    state = R.aggregate_state(R.emit(parsed.filter(ok), COLLECTOR), COLLECTOR, R.day_of())
    R.write_periods(R.finalize(state, COLLECTOR), f"{out}/report", "daily")
    fs.touch(spark, f"{out}/report/_skipped_lines", str(skipped.get.get("skipped", 0)))
    rep = R.read_periods(spark, f"{out}/report", "daily")
    return rep.select(F.to_date(R.PERIOD).alias("day"), "appid", "calls", "failures",
                      F.col("cost_avg"), "users")


SERVER_PERF_SQL = """
WITH p AS (SELECT date_trunc('hour', epoch_ms(CAST(log_info['time'] AS BIGINT))) AS hour, lower(perf.proc) AS proc,
                  perf.perf AS v
           FROM server_log
           WHERE perf IS NOT NULL AND regexp_full_match(log_info['time'], '[0-9]+') AND length(log_info['time']) <= 15)
SELECT hour, proc, count(*)::BIGINT AS calls, avg(v)::DOUBLE AS perf_avg, max(v) AS perf_max,
       [count(*) FILTER (WHERE v >= 0 AND v < 1000), count(*) FILTER (WHERE v >= 1000 AND v < 2000),
        count(*) FILTER (WHERE v >= 2000 AND v < 3000), count(*) FILTER (WHERE v >= 3000 AND v < 4000),
        count(*) FILTER (WHERE v >= 4000 AND v < 5000), count(*) FILTER (WHERE v >= 5000 AND v < 6000),
        count(*) FILTER (WHERE v >= 6000 AND v < 7000), count(*) FILTER (WHERE v >= 7000 AND v < 8000)]::BIGINT[] AS hist
FROM p GROUP BY ALL
"""
