"""Period reports over the session records.

All of them share one activity spec: per application (the key) and user (the entity), row
counts, failures, duration statistics and uploaded bytes. Hourly entity-level state is
written first; days, weeks, months and 30-day windows are rolled up from stored state, so
distinct user counts are exact at every grain.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.time import day_start, period_spine, utc_day
from driftnet.operators import reports as R
from driftnet.session import use_utc, work_dir
from driftnet.sources.tables import read_table

UTC = dt.timezone.utc

ACTIVITY = R.ReportSpec(
    name="activity",
    keys=(("appid", "appid"),),
    entity="uid",
    metrics=(
        R.Metric("events", "sum", "1"),
        R.Metric("failures", "sum", "CASE WHEN ret <> 0 THEN 1 ELSE 0 END"),
        R.Metric("duration", "avg", "duration_ms"),
        R.Metric("duration_min", "min", "duration_ms"),
        R.Metric("duration_max", "max", "duration_ms"),
        R.Metric("bytes_up", "sum", "bytes_up"),
    ),
    active=(R.Active("active_users", "events", 0), R.Active("repeat_users", "events", 1),
            R.Active("users_over_3", "events", 3)),
)

# Request durations in ten 100 ms buckets; durations outside [0, 1000) fall outside the histogram.
DURATION_HIST = R.ReportSpec(
    name="duration_histogram",
    keys=(("appid", "appid"),),
    metrics=(R.Metric("hist", "hist", "CASE WHEN duration_ms >= 0 AND duration_ms < 1000 "
                                      "THEN CAST(floor(duration_ms / 100) AS INT) END", size=10),),
)

# The three daily reports of one scan: by application, by operating system, by client version.
MULTI_KEY = {
    "by_app": "appid",
    "by_os": "os_sys",
    "by_version": "cver",
}


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "sessions")


def build_hourly_and_daily(spark: SparkSession, events: DataFrame, spec: R.ReportSpec, out: str) -> None:
    """Hourly entity state from the input, daily state rolled up from the stored hourly state."""
    state_root = f"{out}/state"
    R.write_periods(R.aggregate_state(R.emit(events, spec), spec, R.hour_of()), state_root, "hourly")
    hourly = R.read_periods(spark, state_root, "hourly")
    R.write_periods(R.merge_state(hourly, spec, R.day_of(R.PERIOD)), state_root, "daily")


def publish_report(spark: SparkSession, report: DataFrame, out: str, frequency: str) -> None:
    """Write report periods (replacing only those recomputed) and mark each one ready."""
    root = f"{out}/report"
    R.write_periods(report, root, frequency)
    stored = R.read_periods(spark, root, frequency)
    R.mark_ready(spark, root, frequency, R.written_periods(stored))


def hourly_report_state(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, application and user: the mergeable partial metrics of the activity report."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "hourly_report_state")
    R.write_periods(R.aggregate_state(R.emit(sessions, ACTIVITY), ACTIVITY, R.hour_of()), f"{out}/state", "hourly")
    state = R.read_periods(spark, f"{out}/state", "hourly")
    return state.select(F.col(R.PERIOD).alias("hour"), "appid", F.col(R.ENTITY).alias("uid"), "events", "failures",
                        "duration_sum", "duration_cnt", "duration_min", "duration_max")


def daily_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-application activity: counts, failures, durations, exact active and repeat users."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "daily_activity_report")
    build_hourly_and_daily(spark, sessions, ACTIVITY, out)
    daily = R.read_periods(spark, f"{out}/state", "daily")
    publish_report(spark, R.finalize(daily, ACTIVITY), out, "daily")
    rep = R.read_periods(spark, f"{out}/report", "daily")
    return rep.select(F.to_date(R.PERIOD).alias("day"), "appid", "events", "failures", "duration_sum",
                      "duration_min", "duration_max", F.col("duration_avg").alias("duration_avg"),
                      "active_users", "repeat_users")


def weekly_report(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Weeks [start + 7k, start + 7(k+1)) per application, rolled up from daily user state."""
    sessions = _sessions(spark, root).filter(F.col("ts") >= F.lit(dt.datetime.combine(start, dt.time(), UTC)))
    out = work_dir(spark, "weekly_report")
    build_hourly_and_daily(spark, sessions, ACTIVITY, out)
    daily = R.read_periods(spark, f"{out}/state", "daily")
    weekly = R.merge_state(daily, ACTIVITY, R.week_of(start, R.PERIOD))
    publish_report(spark, R.finalize(weekly, ACTIVITY), out, "weekly")
    rep = R.read_periods(spark, f"{out}/report", "weekly")
    return rep.select(F.to_date(R.PERIOD).alias("week_start"), "appid", "events", "active_users", "users_over_3")


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months per application, rolled up from daily user state."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "monthly_report")
    build_hourly_and_daily(spark, sessions, ACTIVITY, out)
    daily = R.read_periods(spark, f"{out}/state", "daily")
    monthly = R.merge_state(daily, ACTIVITY, R.month_of(R.PERIOD))
    publish_report(spark, R.finalize(monthly, ACTIVITY), out, "monthly")
    rep = R.read_periods(spark, f"{out}/report", "monthly")
    return rep.select(F.to_date(R.PERIOD).alias("month"), "appid", "events",
                      F.col("bytes_up").alias("bytes_up_sum"), "active_users")


def thirty_day_active(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 3, 1),
                      last: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    """Sliding 30-day active users per application for each window start day in [first, last]."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "thirty_day_active")
    build_hourly_and_daily(spark, sessions, ACTIVITY, out)
    daily = R.read_periods(spark, f"{out}/state", "daily")
    windows = R.thirty_day_windows(daily, ACTIVITY, first, last)
    publish_report(spark, R.finalize(windows, ACTIVITY), out, "thirtydays")
    rep = R.read_periods(spark, f"{out}/report", "thirtydays")
    return rep.select(F.to_date(R.PERIOD).alias("window_start"), "appid", "events", "active_users")


def duration_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-application histogram of durations in 100 ms buckets, summed from hourly histograms."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "duration_histogram_report")
    build_hourly_and_daily(spark, sessions, DURATION_HIST, out)
    daily = R.read_periods(spark, f"{out}/state", "daily")
    publish_report(spark, R.finalize(daily, DURATION_HIST), out, "daily")
    rep = R.read_periods(spark, f"{out}/report", "daily")
    return rep.select(F.to_date(R.PERIOD).alias("day"), "appid", "hist")


def _multi_key_long(sessions: DataFrame) -> DataFrame:
    """One scan, one emitted record per (report, row): the report name and its key value."""
    pairs = F.array(*[F.struct(F.lit(name).alias("report"), F.col(col).alias("key_value"))
                      for name, col in MULTI_KEY.items()])
    return sessions.select("ts", "uid", F.inline(pairs))


MULTI_SPEC = R.ReportSpec(
    name="multi_key",
    keys=(("report", "report"), ("key_value", "key_value")),
    entity="uid",
    metrics=(R.Metric("events", "sum", "1"),),
    active=(R.Active("active_users", "events", 0),),
)


def multi_key_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily reports by application, operating system and client version from one scan of the input.

    The scan emits (report, key_value) pairs; one aggregation serves all three reports, and each
    report is written to its own output folder.
    """
    sessions = _sessions(spark, root)
    out = work_dir(spark, "multi_key_reports")
    long = _multi_key_long(sessions)
    state = R.aggregate_state(R.emit(long, MULTI_SPEC), MULTI_SPEC, R.day_of())
    report = R.finalize(state, MULTI_SPEC)
    (report.withColumn("frequency", F.lit("daily"))
     .write.mode("overwrite").partitionBy("report", "frequency", R.PERIOD).parquet(f"{out}/report"))
    rep = spark.read.parquet(f"{out}/report")
    return rep.select("report", F.to_date(R.PERIOD).alias("day"), "key_value", "events", "active_users")


def report_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per report: emitted pairs, distinct (day, key) pairs and records skipped for a null event time."""
    long = _multi_key_long(_sessions(spark, root))
    ok = F.col("ts").isNotNull()
    return (long.groupBy("report").agg(
        F.count_if(ok).cast("long").alias("emitted"),
        F.count_distinct(F.when(ok, F.struct(utc_day("ts").alias("d"), F.col("key_value").alias("k")))).cast("long")
        .alias("distinct_keys"),
        F.count_if(~ok).cast("long").alias("errors")))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last activity and row count per user; profiles merge by min, max and sum."""
    return R.user_profiles(_sessions(spark, root))


def period_spine_daily(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 2, 20),
                       end: dt.date = dt.date(2026, 3, 9)) -> DataFrame:
    """Event counts for every day of a fixed range, zero on days without events."""
    sessions = _sessions(spark, root)
    lo = dt.datetime.combine(start, dt.time(), UTC)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), UTC)
    counts = (sessions.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
              .groupBy(utc_day("ts").alias("day")).agg(F.count("*").alias("events")))
    spine = period_spine(spark, start, end)
    return (F.broadcast(spine).join(counts, "day", "left")
            .select("day", F.coalesce("events", F.lit(0)).cast("long").alias("events")))


# ----------------------------------------------------------------------------------------
# Scheduled runs: compute only the missing periods of a range, from finer stored state.

FINER = {"daily": "hourly", "weekly": "daily", "monthly": "daily"}


def _period_tree(start: dt.datetime, frequency: str) -> dict[str, list[dt.datetime]]:
    """The periods of each grain that make up one period of `frequency` starting at `start`."""
    if frequency == "hourly":
        return {"hourly": [start]}
    if frequency == "daily":
        days = [start]
    elif frequency == "weekly":
        days = [start + dt.timedelta(days=i) for i in range(7)]
    elif frequency == "monthly":
        nxt = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        days = [start + dt.timedelta(days=i) for i in range((nxt - start).days)]
    else:
        raise ValueError(f"unknown frequency {frequency}")
    tree = {"hourly": [d + dt.timedelta(hours=h) for d in days for h in range(24)], "daily": days}
    if frequency in ("weekly", "monthly"):
        tree[frequency] = [start]
    return tree


def scheduled_run(spark: SparkSession, events: DataFrame, spec: R.ReportSpec, out: str, start: dt.datetime,
                  frequency: str, force: bool = False) -> DataFrame:
    """Compute the missing periods of one scheduled period and publish them.

    Periods of each grain are skipped when already marked ready, unless forced (hourly state is
    stored per day, so a missing hour recomputes its day); a period is
    recomputed when any of its finer periods was. Hourly state comes from the input, coarser
    state from stored finer state. Every computed period gets a ready marker (also when it had
    no input, so a rerun does not redo it). Returns the report rows written by this run.
    """
    state_root, report_root = f"{out}/state", f"{out}/report"
    tree = _period_tree(start, frequency)
    order = [g for g in ("hourly", "daily", "weekly", "monthly") if g in tree]
    recomputed: dict[str, list[dt.datetime]] = {}
    written = []
    for grain in order:
        ready = R.ready_periods(spark, report_root, grain)
        if grain == "hourly":
            # A day folder is the unit of storage: a missing hour recomputes its whole day.
            missing = [p for p in tree[grain] if force or R.period_label(p) not in ready]
            days = sorted({p.replace(hour=0) for p in missing})
            todo = [d + dt.timedelta(hours=h) for d in days for h in range(24)]
        else:
            finer = set(recomputed[FINER[grain]])
            parent = (lambda p: p.replace(hour=0)) if grain == "daily" else (lambda p: start)
            touched = {parent(p) for p in finer}
            todo = [p for p in tree[grain] if force or R.period_label(p) not in ready or p in touched]
        recomputed[grain] = todo
        if not todo:
            continue
        if grain == "hourly":
            lo, hi = min(todo), max(todo) + dt.timedelta(hours=1)
            rows = events.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
            state = R.aggregate_state(R.emit(rows, spec), spec, R.hour_of())
            state = state.filter(F.col(R.PERIOD).isin([F.lit(p) for p in todo]))
        else:
            finer_grain = FINER[grain]
            finer_state = R.read_periods(spark, state_root, finer_grain)
            bucket = R.day_of(R.PERIOD) if grain == "daily" else F.lit(start).cast("timestamp")
            state = R.merge_state(finer_state.withColumn("_p", bucket)
                                  .filter(F.col("_p").isin([F.lit(p) for p in todo])).drop("_p"),
                                  spec, bucket)
        R.write_periods(state, state_root, grain, todo)
        stored = R.read_periods(spark, state_root, grain, todo)
        report = R.finalize(stored, spec)
        R.write_periods(report, report_root, grain, todo)
        R.mark_ready(spark, state_root, grain, todo)
        R.mark_ready(spark, report_root, grain, todo)
        written.append(R.read_periods(spark, report_root, grain, todo).withColumn("frequency", F.lit(grain)))
    if not written:
        return spark.createDataFrame([], "frequency string, period_start timestamp, appid string, "
                                         "events bigint, active_users bigint")
    allw = reduce(lambda a, b: a.unionByName(b), written)
    return allw.select("frequency", R.PERIOD, "appid", "events", "active_users")


#: Reports that scheduled runs know by name.
SCHEDULED = {ACTIVITY.name: ACTIVITY}


def scheduled_runs(spark: SparkSession, events: DataFrame, names: list[str], out: str, start: dt.datetime,
                   frequency: str, force: bool = False) -> DataFrame:
    """Run the named reports for one scheduled period, each in its own folder; `report` tells their rows apart."""
    if unknown := sorted(set(names) - set(SCHEDULED)):
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    runs = [scheduled_run(spark, events, SCHEDULED[n], f"{out}/{n}", start, frequency, force).withColumn("report", F.lit(n)) for n in names]
    return reduce(DataFrame.unionByName, runs)


def scheduled_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run starting 2026-03-01 00:00 UTC with no earlier output: hours, days and the week."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "scheduled_report_run")
    return scheduled_runs(spark, sessions, [ACTIVITY.name], out, dt.datetime(2026, 3, 1, tzinfo=UTC), "weekly").drop("report")


# ----------------------------------------------------------------------------------------
# Export of a finished report to a database table, with validation and quarantine.

def export_rows(report: DataFrame, key: str, key_name: str) -> DataFrame:
    """Flat export rows: `timestamp` = epoch seconds of the period start, key and metrics."""
    return report.select(F.unix_seconds(day_start(F.col("day"))).alias("timestamp"), F.col(key).alias(key_name),
                         "events", "active_users")


def report_export(spark: SparkSession, rows: DataFrame, target: str, exceptions: str, force: bool = False,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Validate rows against the target (os_sys NOT NULL, at most 8 UTF-8 bytes), append the
    accepted ones for periods not yet exported (forced: replace those periods), and write
    rejects with their context and error text to the exception table."""
    from driftnet.sources import sinks
    rows = sinks.new_periods(rows, target, "timestamp", force, spark, fmt, options)
    good, bad = sinks.quarantine(rows, not_null=["os_sys"], max_bytes={"os_sys": 8})
    bad.withColumn("table", F.lit("ByOsDaily")).write.mode("append").parquet(exceptions)
    return sinks.export_table(good, target, "timestamp", force, spark, fmt=fmt, options=options)


def report_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """The daily by-operating-system report exported to table ByOsDaily (a table folder of
    this run); rows the table rejects go to its exception table."""
    sessions = _sessions(spark, root)
    out = work_dir(spark, "report_export_rows")
    long = _multi_key_long(sessions).filter(F.col("report") == "by_os")
    state = R.aggregate_state(R.emit(long, MULTI_SPEC), MULTI_SPEC, R.day_of())
    rep = R.finalize(state, MULTI_SPEC).withColumn("day", F.to_date(R.PERIOD))
    report_export(spark, export_rows(rep, "key_value", "os_sys"), f"{out}/ByOsDaily", f"{out}/ByOsDaily_exceptions")
    return spark.read.parquet(f"{out}/ByOsDaily").select("timestamp", "os_sys", "events", "active_users")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return.

_S = "(SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM sessions WHERE ts IS NOT NULL)"

DAILY_ACTIVITY_SQL = f"""
WITH s AS {_S},
a AS (SELECT day, appid, count(*) AS events, count_if(ret <> 0) AS failures,
             coalesce(sum(duration_ms), 0) AS duration_sum, min(duration_ms) AS duration_min,
             max(duration_ms) AS duration_max, avg(duration_ms) AS duration_avg
      FROM s GROUP BY day, appid),
u AS (SELECT day, appid, uid, count(*) AS n FROM s WHERE uid IS NOT NULL GROUP BY day, appid, uid),
r AS (SELECT day, appid, count(*) AS active_users, count_if(n > 1) AS repeat_users FROM u GROUP BY day, appid)
SELECT a.day, a.appid, a.events::BIGINT AS events, a.failures::BIGINT AS failures,
       a.duration_sum::BIGINT AS duration_sum, a.duration_min, a.duration_max, a.duration_avg::DOUBLE AS duration_avg,
       coalesce(r.active_users, 0)::BIGINT AS active_users, coalesce(r.repeat_users, 0)::BIGINT AS repeat_users
FROM a LEFT JOIN r ON a.day = r.day AND a.appid IS NOT DISTINCT FROM r.appid
"""

HOURLY_STATE_SQL = """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, appid, uid, count(*)::BIGINT AS events,
       count_if(ret <> 0)::BIGINT AS failures, coalesce(sum(duration_ms), 0)::BIGINT AS duration_sum,
       count(duration_ms)::BIGINT AS duration_cnt, min(duration_ms) AS duration_min, max(duration_ms) AS duration_max
FROM sessions WHERE ts IS NOT NULL GROUP BY ALL
"""

WEEKLY_SQL = f"""
WITH s AS (SELECT *, DATE '2026-03-01' + CAST(floor((day - DATE '2026-03-01') / 7) * 7 AS INTEGER) AS week_start
           FROM {_S} WHERE day >= DATE '2026-03-01'),
a AS (SELECT week_start, appid, count(*) AS events FROM s GROUP BY ALL),
u AS (SELECT week_start, appid, uid, count(*) AS n FROM s WHERE uid IS NOT NULL GROUP BY ALL),
r AS (SELECT week_start, appid, count(*) AS active_users, count_if(n > 3) AS users_over_3 FROM u GROUP BY ALL)
SELECT a.week_start, a.appid, a.events::BIGINT AS events, coalesce(r.active_users, 0)::BIGINT AS active_users,
       coalesce(r.users_over_3, 0)::BIGINT AS users_over_3
FROM a LEFT JOIN r ON a.week_start = r.week_start AND a.appid IS NOT DISTINCT FROM r.appid
"""

MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, appid, count(*)::BIGINT AS events,
       sum(bytes_up)::BIGINT AS bytes_up_sum, count(DISTINCT uid)::BIGINT AS active_users
FROM {_S} GROUP BY ALL
"""

THIRTY_DAY_SQL = f"""
WITH w AS (SELECT CAST(d AS DATE) AS window_start
           FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
s AS {_S}
SELECT w.window_start, s.appid, count(*)::BIGINT AS events, count(DISTINCT s.uid)::BIGINT AS active_users
FROM w JOIN s ON s.day >= w.window_start AND s.day < w.window_start + 30
GROUP BY ALL
"""

DURATION_HIST_SQL = f"""
SELECT day, appid,
       [{", ".join(f"count(*) FILTER (WHERE duration_ms >= {100 * i} AND duration_ms < {100 * (i + 1)})::BIGINT" for i in range(10))}]
         AS hist
FROM {_S} GROUP BY ALL
"""

MULTI_KEY_SQL = f"""
WITH s AS {_S},
l AS (SELECT 'by_app' AS report, day, appid AS key_value, uid FROM s
      UNION ALL SELECT 'by_os', day, os_sys, uid FROM s
      UNION ALL SELECT 'by_version', day, cver, uid FROM s)
SELECT report, day, key_value, count(*)::BIGINT AS events, count(DISTINCT uid)::BIGINT AS active_users
FROM l GROUP BY ALL
"""

REPORT_COUNTERS_SQL = """
WITH l AS (SELECT 'by_app' AS report, ts, appid AS key_value FROM sessions
           UNION ALL SELECT 'by_os', ts, os_sys FROM sessions
           UNION ALL SELECT 'by_version', ts, cver FROM sessions)
SELECT report, count_if(ts IS NOT NULL)::BIGINT AS emitted,
       count(DISTINCT CASE WHEN ts IS NOT NULL THEN (CAST(timezone('UTC', ts) AS DATE), key_value) END)::BIGINT
         AS distinct_keys,
       count_if(ts IS NULL)::BIGINT AS errors
FROM l GROUP BY report
"""

USER_PROFILE_SQL = """
SELECT uid, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS events
FROM sessions WHERE ts IS NOT NULL AND uid IS NOT NULL GROUP BY uid
"""

PERIOD_SPINE_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2026-02-20', DATE '2026-03-10', INTERVAL 1 DAY) t(x))
SELECT d.day, count(s.ts)::BIGINT AS events
FROM d LEFT JOIN sessions s ON CAST(timezone('UTC', s.ts) AS DATE) = d.day
GROUP BY d.day
"""

SCHEDULED_RUN_SQL = """
WITH s AS (SELECT *, timezone('UTC', ts) AS t FROM sessions
           WHERE ts IS NOT NULL AND timezone('UTC', ts) >= TIMESTAMP '2026-03-01'
             AND timezone('UTC', ts) < TIMESTAMP '2026-03-08'),
l AS (SELECT 'hourly' AS frequency, date_trunc('hour', t) AS period_start, appid, uid FROM s
      UNION ALL SELECT 'daily', date_trunc('day', t), appid, uid FROM s
      UNION ALL SELECT 'weekly', TIMESTAMP '2026-03-01', appid, uid FROM s)
SELECT frequency, period_start, appid, count(*)::BIGINT AS events, count(DISTINCT uid)::BIGINT AS active_users
FROM l GROUP BY ALL
"""

REPORT_EXPORT_SQL = f"""
SELECT CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) AS timestamp, os_sys, count(*)::BIGINT AS events,
       count(DISTINCT uid)::BIGINT AS active_users
FROM {_S} WHERE os_sys IS NOT NULL AND octet_length(encode(os_sys)) <= 8 GROUP BY ALL
"""
