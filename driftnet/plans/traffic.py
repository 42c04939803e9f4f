"""Jobs over the course of session traffic: visits of users, and hours in which traffic breaks down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.functions.time import filter_period, utc_day
from driftnet.session import use_utc
from driftnet.sources.tables import read_table

UTC = dt.timezone.utc
#: A user who is silent for longer than this begins a new visit.
PAUSE = dt.timedelta(minutes=30)

#: Hours that traffic_drop_incidents knows of, and how many days before an hour say what is usual.
KNOWN_FROM, KNOWN_TO, DAYS_BEFORE = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, 31, tzinfo=UTC), 7


def joined_spans(spans: DataFrame, keys: list[str], pause: dt.timedelta) -> DataFrame:
    """Spans (keys, first, last) of the same keys as one when at most `pause` lies between them.

    Spans of the same keys don't overlap. Times are in microseconds.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause // dt.timedelta(microseconds=1), F.lit(True))
    numbered = spans.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "visit").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("visit")


def user_visits(rows: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """appid, uid, first and last (microseconds) of every visit; rows without user or time don't count.

    Each hour of a user is grouped by itself first, so that a user with very many events (a robot, a
    test account) is spread over tasks; only the spans left of each hour meet in the order of time.
    """
    at = F.unix_micros("ts")
    moments = (rows.filter(F.col("uid").isNotNull() & F.col("ts").isNotNull())
               .select("appid", "uid", F.floor(at / 3_600_000_000).alias("hour"), at.alias("first")).distinct().withColumn("last", F.col("first")))
    return joined_spans(joined_spans(moments, ["appid", "uid", "hour"], pause).drop("hour"), ["appid", "uid"], pause)


def user_visits_daily(spark: SparkSession, root: str) -> DataFrame:
    """Visits, their users and their length per application and the day on which they begin."""
    use_utc(spark)
    visits = user_visits(read_table(spark, root, "sessions")).withColumn("length", F.col("last") - F.col("first"))
    return visits.groupBy(utc_day(F.timestamp_micros("first")).alias("day"), "appid").agg(
        F.count("*").alias("visits"), F.count_distinct("uid").alias("users"), F.count_if(F.col("length") == 0).alias("single_moment"),
        (F.sum("length") / F.count("*") / 1e6).alias("length_avg"), (F.max("length") / 1e6).alias("length_max"))


def hourly_traffic(rows: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """appid, hour (counted from start) and events of every hour in [start, end), silent ones included.

    Redelivered rows count once. An application has one entry per hour with traffic when its silent
    hours are filled in, however much traffic it has.
    """
    hours = int((end - start) / dt.timedelta(hours=1))
    hour = F.floor((F.unix_seconds("ts") - int(start.timestamp())) / 3600).cast("int")
    counts = filter_period(rows, "ts", start, end).groupBy("appid", hour.alias("hour")).agg(F.count_distinct("record_id").alias("events"))
    known = counts.groupBy("appid").agg(F.map_from_entries(F.collect_list(F.struct("hour", "events"))).alias("known"))
    return (known.select("appid", "known", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
            .select("appid", "hour", F.coalesce(F.col("known")[F.col("hour")], F.lit(0)).alias("events")))


def traffic_drops(traffic: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """Unbroken runs of hours with less than half of the usual traffic: appid, hour (the first), hours, events and expected.

    Usual is the mean of the same hour of the `days` days before; hours that don't have them, or have
    less than one event on average, are never low.
    """
    before = Window.partitionBy("appid", F.col("hour") % 24).orderBy("hour").rowsBetween(-days, -1)
    judged = traffic.withColumn("before", F.sum("events").over(before))
    low = judged.filter((F.col("hour") >= 24 * days) & (F.col("before") >= days) & (2 * days * F.col("events") < F.col("before")))
    # Consecutive hours keep the same distance from their row number.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("appid").orderBy("hour"))
    return low.withColumn("run", run).groupBy("appid", "run").agg(
        F.min("hour").alias("hour"), F.count("*").cast("int").alias("hours"), F.sum("events").alias("events"),
        (F.sum("before") / days).alias("expected")).drop("run")


def traffic_drop_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Outages per application: when each began, how long it lasted, and the events it had and should have had."""
    use_utc(spark)
    drops = traffic_drops(hourly_traffic(read_table(spark, root, "sessions"), KNOWN_FROM, KNOWN_TO))
    started = F.timestamp_seconds(F.lit(int(KNOWN_FROM.timestamp())) + F.col("hour") * 3600)
    return drops.select("appid", started.alias("started"), "hours", "events", "expected")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

VISITS_SQL = """
WITH s AS (SELECT DISTINCT appid, uid, epoch_us(ts) AS t FROM sessions WHERE uid IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, coalesce(t - lag(t) OVER w > 1800000000, true)::INTEGER AS begins FROM s WINDOW w AS (PARTITION BY appid, uid ORDER BY t)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY appid, uid ORDER BY t) AS visit FROM b),
v AS (SELECT appid, uid, min(t) AS first, max(t) - min(t) AS length FROM n GROUP BY appid, uid, visit)
SELECT CAST(make_timestamp(first) AS DATE) AS day, appid, count(*)::BIGINT AS visits, count(DISTINCT uid)::BIGINT AS users,
       count(*) FILTER (length = 0)::BIGINT AS single_moment, avg(length) / 1e6 AS length_avg, max(length) / 1e6 AS length_max
FROM v GROUP BY ALL
"""

TRAFFIC_DROP_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
a AS (SELECT DISTINCT appid FROM sessions),
c AS (SELECT appid, date_trunc('hour', timezone('UTC', ts)) AS hour, count(DISTINCT record_id) AS n FROM sessions WHERE ts IS NOT NULL GROUP BY ALL),
f AS (SELECT a.appid, h.hour, coalesce(c.n, 0) AS n FROM a CROSS JOIN h LEFT JOIN c ON c.appid IS NOT DISTINCT FROM a.appid AND c.hour = h.hour),
u AS (SELECT *, avg(n) OVER (PARTITION BY appid, hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual FROM f),
l AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY appid ORDER BY hour) AS run
      FROM u WHERE hour >= TIMESTAMP '2026-03-08' AND usual >= 1 AND n < usual / 2)
SELECT appid, min(hour) AS started, count(*)::INTEGER AS hours, sum(n)::BIGINT AS events, sum(usual) AS expected FROM l GROUP BY appid, run
"""
