"""Published reports that late session records correct.

Records arrive in batches. A batch adds its share of each period's per-user state beside what earlier
batches left there, so nothing is read again that it doesn't touch, and a batch that failed half-way can
run again. Only the periods that a batch touches are put together anew, published and marked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.operators import reports as R
from driftnet.session import use_utc, work_dir
from driftnet.sources.tables import read_table, scan_periods

UTC = dt.timezone.utc
WEEKS_FROM = dt.date(2026, 3, 1)
#: Session records that arrived before this time make up the first batch.
FIRST_BATCH_UNTIL = dt.datetime(2026, 3, 16, tzinfo=UTC)


def usage_by(name: str, key: str) -> R.ReportSpec:
    """Rows and distinct users per value of one column."""
    return R.ReportSpec(name, keys=(("key_value", key),), entity="uid", metrics=(R.Metric("events", "sum", "1"),),
                        active=(R.Active("active_users", "events"),))


#: Reports that can be refreshed, by name.
REPORTS = {"by_app": usage_by("by_app", "appid"), "by_version": usage_by("by_version", "cver")}


def publish_touched(spark: SparkSession, fresh: DataFrame, spec: R.ReportSpec, out: str, batch: int, frequency: str) -> DataFrame:
    """Store a batch's state of one frequency and publish the periods in it. Returns that state as stored."""
    path = f"{out}/state/batch={batch}/frequency={frequency}"
    fresh.hint("rebalance", R.PERIOD).sortWithinPartitions(R.PERIOD).write.mode("overwrite").parquet(path)
    own = spark.read.schema(fresh.schema).parquet(path)
    days = [r[0] for r in own.select(F.to_date(R.PERIOD)).distinct().collect()]  # one value a period
    periods = [dt.datetime.combine(d, dt.time(), UTC) for d in days]
    if periods:
        stored = scan_periods(spark, f"{out}/state", frequency, periods, fresh.schema)
        revisions = stored.groupBy(R.PERIOD).agg(F.count_distinct("batch").cast("int").alias("revision"))
        report = R.finalize(R.merge_state(stored, spec), spec).join(revisions, R.PERIOD)
        R.write_periods(report, f"{out}/report", frequency)
        R.mark_ready(spark, f"{out}/report", frequency, periods)
    return own


def refresh(spark: SparkSession, rows: DataFrame, names: list[str], out: str, batch: int) -> None:
    """Bring the named reports, one folder each under `out`, up to date with a numbered batch of session records.

    A batch that runs again replaces what it has stored before. `revision` of a published period is the
    number of batches with rows in it.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    for name in names:
        spec, folder = REPORTS[name], f"{out}/{name}"
        daily = publish_touched(spark, R.aggregate_state(R.emit(rows, spec), spec, R.day_of()), spec, folder, batch, "daily")
        publish_touched(spark, R.merge_state(daily, spec, R.week_of(WEEKS_FROM, R.PERIOD)), spec, folder, batch, "weekly")


def published(spark: SparkSession, names: list[str], out: str) -> DataFrame:
    """All published periods of the named reports."""
    tables = [spark.read.option("basePath", f"{out}/{n}/report").parquet(f"{out}/{n}/report/frequency=*").withColumn("report", F.lit(n)) for n in names]
    everything = tables[0]
    for table in tables[1:]:
        everything = everything.unionByName(table)
    return everything.select("report", "frequency", F.to_date(R.PERIOD).alias("period_start"), "key_value", "events", "active_users", "revision")


def refresh_late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily and weekly usage by application and version, published from early records and corrected by later ones."""
    use_utc(spark)
    sessions, out = read_table(spark, root, "sessions"), work_dir(spark, "refresh_late_reports")
    early = F.coalesce(F.col("received_at") < F.lit(FIRST_BATCH_UNTIL), F.lit(False))
    refresh(spark, sessions.filter(early), list(REPORTS), out, 1)
    refresh(spark, sessions.filter(~early), list(REPORTS), out, 2)
    return published(spark, list(REPORTS), out)


REFRESH_LATE_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, uid, appid, cver,
                  received_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS early FROM sessions WHERE ts IS NOT NULL),
p AS (SELECT *, 'daily' AS frequency, day AS period_start FROM s
      UNION ALL SELECT *, 'weekly', DATE '2026-03-01' + CAST(floor((day - DATE '2026-03-01') / 7) * 7 AS INTEGER) FROM s),
l AS (SELECT 'by_app' AS report, frequency, period_start, appid AS key_value, uid, early FROM p
      UNION ALL SELECT 'by_version', frequency, period_start, cver, uid, early FROM p),
r AS (SELECT frequency, period_start, count(DISTINCT early)::INTEGER AS revision FROM p GROUP BY ALL)
SELECT l.report, l.frequency, l.period_start, l.key_value, count(*)::BIGINT AS events,
       count(DISTINCT l.uid)::BIGINT AS active_users, r.revision
FROM l JOIN r USING (frequency, period_start) GROUP BY ALL
"""
