"""Finished reports as flat rows for database tables: one table per report and frequency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.operators import reports as R
from driftnet.plans.reports import build_hourly_and_daily
from driftnet.session import use_utc, work_dir
from driftnet.sources.tables import read_table

APP_USAGE = R.ReportSpec(
    name="AppUsage",
    keys=(("appid", "appid"), ("os_sys", "os_sys")),
    entity="uid",
    metrics=(
        R.Metric("events", "sum", "1"),
        R.Metric("duration-avg", "avg", "duration_ms"),
        R.Metric("duration-max", "max", "duration_ms"),
        R.Metric("duration-dist", "hist", "CASE WHEN duration_ms >= 0 AND duration_ms < 1000 THEN CAST(duration_ms DIV 100 AS INT) END", size=10),
    ),
    active=(R.Active("users", "events"), R.Active("users-3", "events", 3)),
)


def export_columns(spec: R.ReportSpec) -> list[Column]:
    """A finished report's columns as a database takes them.

    timestamp (epoch seconds of the period's start), the keys, then each metric and count of users under
    its name without '-'. A histogram becomes text, its counts joined by commas.
    """
    def value(m: R.Metric) -> Column:
        if m.kind == "hist":
            return F.array_join(F.col(m.name).cast("array<string>"), ",")
        return F.col(f"{m.name}_avg" if m.kind == "avg" else m.name)

    metrics = [value(m).alias(m.name.replace("-", "")) for m in spec.metrics]
    return [F.unix_seconds(R.PERIOD).alias("timestamp"), *map(F.col, spec.key_names), *metrics, *[F.col(a.name).alias(a.name.replace("-", "")) for a in spec.active]]


def export_report(spark: SparkSession, events: DataFrame, spec: R.ReportSpec, out: str) -> list[str]:
    """Write the hourly, daily and monthly report to tables named by report and frequency; returns their names.

    Days and months are put together from the stored state of the hours, which keeps distinct users exact.
    """
    build_hourly_and_daily(spark, events, spec, out)
    hourly, daily = (R.read_periods(spark, f"{out}/state", f) for f in ("hourly", "daily"))
    states = {"Hourly": hourly, "Daily": daily, "Monthly": R.merge_state(daily, spec, R.month_of(R.PERIOD))}
    for frequency, state in states.items():
        R.finalize(state, spec).select(*export_columns(spec)).write.mode("overwrite").parquet(f"{out}/{spec.name}{frequency}")
    return [f"{spec.name}{frequency}" for frequency in states]


def export_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    """Usage by application and operating system per hour, day and month, as exported."""
    use_utc(spark)
    out = work_dir(spark, "export_usage_reports")
    names = export_report(spark, read_table(spark, root, "sessions"), APP_USAGE, out)
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(f"{out}/{n}").withColumn("table_name", F.lit(n)) for n in names])
    return rows.select("table_name", "timestamp", "appid", "os_sys", "events", "users", "users3", "durationavg", "durationmax", "durationdist")


EXPORT_USAGE_SQL = f"""
WITH s AS (SELECT *, timezone('UTC', ts) AS t FROM sessions WHERE ts IS NOT NULL),
p AS (SELECT *, 'AppUsageHourly' AS table_name, date_trunc('hour', t) AS p FROM s
      UNION ALL SELECT *, 'AppUsageDaily', date_trunc('day', t) FROM s
      UNION ALL SELECT *, 'AppUsageMonthly', date_trunc('month', t) FROM s),
u AS (SELECT table_name, p, appid, os_sys, uid, count(*) AS n FROM p WHERE uid IS NOT NULL GROUP BY ALL),
c AS (SELECT table_name, p, appid, os_sys, count(*) AS users, count_if(n > 3) AS users3 FROM u GROUP BY ALL),
a AS (SELECT table_name, p, appid, os_sys, count(*) AS events, avg(duration_ms) AS durationavg, max(duration_ms) AS durationmax,
             concat_ws(',', {", ".join(f"count(*) FILTER (WHERE duration_ms >= {100 * i} AND duration_ms < {100 * (i + 1)})" for i in range(10))}) AS durationdist
      FROM p GROUP BY ALL)
SELECT a.table_name, CAST(epoch(CAST(a.p AS TIMESTAMP)) AS BIGINT) AS timestamp, a.appid, a.os_sys, a.events::BIGINT AS events,
       coalesce(c.users, 0)::BIGINT AS users, coalesce(c.users3, 0)::BIGINT AS users3, a.durationavg, a.durationmax, a.durationdist
FROM a LEFT JOIN c ON a.table_name = c.table_name AND a.p = c.p AND a.appid IS NOT DISTINCT FROM c.appid AND a.os_sys IS NOT DISTINCT FROM c.os_sys
"""
