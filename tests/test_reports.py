import datetime as dt

import pyarrow.parquet as pq
import pytest

from driftnet.operators import reports as R
from driftnet.plans import reports as P
from conftest import assert_same

CASES = [
    (P.daily_activity_report, P.DAILY_ACTIVITY_SQL),
    (P.hourly_report_state, P.HOURLY_STATE_SQL),
    (P.weekly_report, P.WEEKLY_SQL),
    (P.monthly_report, P.MONTHLY_SQL),
    (P.thirty_day_active, P.THIRTY_DAY_SQL),
    (P.duration_histogram_report, P.DURATION_HIST_SQL),
    (P.multi_key_reports, P.MULTI_KEY_SQL),
    (P.report_counters, P.REPORT_COUNTERS_SQL),
    (P.user_first_last_seen, P.USER_PROFILE_SQL),
    (P.period_spine_daily, P.PERIOD_SPINE_SQL),
    (P.scheduled_report_run, P.SCHEDULED_RUN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_report_export_rows(spark, sf001):
    assert_same(P.report_export_rows(spark, sf001), sf001, P.REPORT_EXPORT_SQL)


def test_export_skips_exported_periods_unless_forced(spark, sf001):
    import tempfile
    from pyspark.sql import functions as F
    out = tempfile.mkdtemp(prefix="export-")
    rows = spark.createDataFrame([(86400, "ios", 3, 2), (86400, "a-very-long-os-name", 1, 1), (172800, None, 1, 1)],
                                 "timestamp long, os_sys string, events long, active_users long")
    first = P.report_export(spark, rows, f"{out}/t", f"{out}/x")
    assert first.count() == 1
    again = P.report_export(spark, rows.withColumn("events", F.lit(9).cast("long")), f"{out}/t", f"{out}/x")
    assert again.count() == 0 and spark.read.parquet(f"{out}/t").first().events == 3
    P.report_export(spark, rows.withColumn("events", F.lit(9).cast("long")), f"{out}/t", f"{out}/x", force=True)
    assert [r.events for r in spark.read.parquet(f"{out}/t").collect()] == [9]
    assert spark.read.parquet(f"{out}/x").count() == 5  # 2, then the null key's period again, then 2 forced


def test_scheduled_reports_are_safe_to_rerun(spark, tmp_path):
    """A week without input gives no rows; a forced rerun drops days whose input has gone; hours are sorted on disk."""
    utc, out = dt.timezone.utc, str(tmp_path / "reports")
    start = dt.datetime(2026, 3, 1, tzinfo=utc)
    at = [start + dt.timedelta(hours=7 * i % 72) for i in range(60)]
    events = spark.createDataFrame([(i, "app", f"u{i % 7}", 0, 10, 5, t) for i, t in enumerate(at)],
                                   "record_id long, appid string, uid string, ret int, duration_ms long, bytes_up long, ts timestamp")
    run = lambda rows, week=start, **more: P.scheduled_runs(spark, rows, ["activity"], out, week, "weekly", **more)
    assert run(events, start + dt.timedelta(days=7)).count() == 0
    assert run(events).where("frequency = 'weekly'").first().events == 60
    assert run(events).count() == 0
    left = events.where("ts < '2026-03-02' or ts >= '2026-03-03'")
    assert run(left, force=True).where("frequency = 'weekly'").first().events == left.count() < 60
    stored = spark.read.parquet(f"{out}/activity/report/frequency=daily").where("period_start is not null")
    assert stored.where("day = '2026-03-02'").count() == 0
    for path in (tmp_path / "reports/activity/state/frequency=hourly").rglob("*.parquet"):
        hours = pq.read_table(path, columns=["period_start"]).column(0).to_pylist()
        assert [h for h in hours if h] == sorted(h for h in hours if h)
    with pytest.raises(ValueError, match="unknown reports"):
        P.scheduled_runs(spark, events, ["nothing"], out, start, "weekly")


def test_windows_copy_days_only_after_the_shuffle(spark):
    daily = spark.createDataFrame([(dt.datetime(2026, 3, d), "app", "user", 1) for d in (1, 31)], "period_start timestamp, appid string, _entity string, events long")
    spec = R.ReportSpec(name="made_up", keys=(("appid", "appid"),), entity="uid", metrics=(R.Metric("events", "sum", "1"),), active=())
    windows = R.thirty_day_windows(daily, spec, dt.date(2026, 3, 1), dt.date(2026, 3, 30))
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")] and "Exchange" in plan
    assert sorted(r.events for r in windows.collect()) == [1] * 30
