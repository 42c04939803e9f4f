"""Weekly retention: how many of the users who first came in one week return in each later week."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.functions.time import utc_day
from driftnet.session import use_utc
from driftnet.sources.tables import read_table

WEEKS_FROM = dt.date(2026, 3, 1)


def active_weeks(rows: DataFrame, start: dt.date = WEEKS_FROM) -> DataFrame:
    """appid, uid and the numbers of the weeks since `start` in which the user was active.

    This is all that retention needs to know of a user, and it can be kept: see merge_active_weeks.
    Rows without user or time, and those before `start`, don't count.
    """
    week = F.floor(F.datediff(utc_day("ts"), F.lit(start)) / 7).cast("int")
    return (rows.filter(F.col("uid").isNotNull() & F.col("ts").isNotNull()).select("appid", "uid", week.alias("week")).filter("week >= 0")
            .groupBy("appid", "uid").agg(F.collect_set("week").alias("weeks")))


def merge_active_weeks(*states: DataFrame) -> DataFrame:
    """The state of all rows from the states of some of them each, in any order."""
    together = reduce(DataFrame.unionByName, states)
    return together.groupBy("appid", "uid").agg(F.array_distinct(F.flatten(F.collect_list("weeks"))).alias("weeks"))


def retention(state: DataFrame, start: dt.date = WEEKS_FROM) -> DataFrame:
    """Users and their share of the cohort per appid, cohort_week and weeks_later.

    A user's first week is in their own state, so the users aren't joined with themselves.
    """
    cohort = F.array_min("weeks")
    later = state.select("appid", cohort.alias("cohort"), F.explode(F.transform("weeks", lambda w: w - cohort)).alias("weeks_later"))
    counts = later.groupBy("appid", "cohort", "weeks_later").agg(F.count("*").alias("users"))
    size = F.max("users").over(Window.partitionBy("appid", "cohort"))  # all of a cohort were there in its first week
    return counts.select("appid", F.date_add(F.lit(start), F.col("cohort") * 7).alias("cohort_week"), "weeks_later", "users", (F.col("users") / size).alias("share"))


def user_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of each application's users."""
    use_utc(spark)
    return retention(active_weeks(read_table(spark, root, "sessions")))


RETENTION_SQL = """
WITH w AS (SELECT DISTINCT appid, uid, CAST(floor((CAST(timezone('UTC', ts) AS DATE) - DATE '2026-03-01') / 7) AS INTEGER) AS week
           FROM sessions WHERE uid IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
c AS (SELECT *, min(week) OVER (PARTITION BY appid, uid) AS cohort FROM w),
n AS (SELECT appid, cohort, week - cohort AS weeks_later, count(*) AS users FROM c GROUP BY ALL)
SELECT appid, DATE '2026-03-01' + 7 * cohort AS cohort_week, weeks_later, users::BIGINT AS users,
       users / max(CASE WHEN weeks_later = 0 THEN users END) OVER (PARTITION BY appid, cohort) AS share
FROM n
"""
