"""Reports corrected by late records, exports of any report, and retention."""

import datetime as dt
import os

import pytest
from conftest import assert_same, rows_of
from pyspark.sql import functions as F

from driftnet.operators import reports as R
from driftnet.plans import exports, late_reports
from driftnet.plans import retention as W

UTC = dt.timezone.utc
CASES = [(late_reports.refresh_late_reports, late_reports.REFRESH_LATE_SQL), (exports.export_usage_reports, exports.EXPORT_USAGE_SQL),
         (W.user_retention_weekly, W.RETENTION_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def rows(spark, days, user="u"):
    at = [dt.datetime(2026, 3, 1, 5, tzinfo=UTC) + dt.timedelta(days=d) for d in days]
    return spark.createDataFrame([(t, f"{user}{i % 3}", "app", None) for i, t in enumerate(at)], "ts timestamp, uid string, appid string, cver string")


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_touched_periods_are_replaced(spark, tmp_path):
    out = str(tmp_path)
    first, late = rows(spark, [-9, 0, 1, 1, 8, 20]), rows(spark, [1, 9, 9], "v")
    late_reports.refresh(spark, first, ["by_app"], out, 1)
    before = files(f"{out}/by_app/report")
    late_reports.refresh(spark, late, ["by_app"], out, 2)
    kept = {f.split("report/")[1].rsplit("/", 1)[0] for f in files(f"{out}/by_app/report") & before}
    assert kept == {f"frequency={f}" for f in ("daily/day=2026-02-20", "daily/day=2026-03-01", "daily/day=2026-03-09", "daily/day=2026-03-21",
                                                "weekly/day=2026-02-15", "weekly/day=2026-03-15")}
    result = late_reports.published(spark, ["by_app"], out)
    assert {(str(r.period_start), r.events, r.active_users, r.revision) for r in result.where("frequency = 'weekly'").collect()} == {
        ("2026-02-15", 1, 1, 1), ("2026-03-01", 4, 4, 2), ("2026-03-08", 3, 3, 2), ("2026-03-15", 1, 1, 1)}
    want, without_revision = rows_of(result), rows_of(result.drop("revision"))
    late_reports.refresh(spark, late, ["by_app"], out, 2)  # a batch that runs again changes nothing
    assert rows_of(late_reports.published(spark, ["by_app"], out)) == want
    late_reports.refresh(spark, late.limit(0), ["by_app"], out, 3)
    assert rows_of(late_reports.published(spark, ["by_app"], out)) == want
    late_reports.refresh(spark, first.unionByName(late), ["by_app"], f"{out}/once", 1)
    assert rows_of(late_reports.published(spark, ["by_app"], f"{out}/once").drop("revision")) == without_revision
    with pytest.raises(ValueError):
        late_reports.refresh(spark, late, ["by_nothing"], out, 4)


def test_any_report_can_be_exported(spark, tmp_path):
    spec = R.ReportSpec("Odd", keys=(("who", "upper(uid)"),), metrics=(R.Metric("n-1", "min", "length(appid)"), R.Metric("h", "hist", "0", size=2)))
    names = exports.export_report(spark, rows(spark, [0, 0, 40]), spec, str(tmp_path))
    assert names == ["OddHourly", "OddDaily", "OddMonthly"]
    got = spark.read.parquet(f"{tmp_path}/OddMonthly").select("timestamp", "who", "n1", "h").collect()
    april, march = (int(dt.datetime(2026, m, 1, tzinfo=UTC).timestamp()) for m in (4, 3))
    assert sorted(tuple(r) for r in got) == [(march, "U0", 3, "1,0"), (march, "U1", 3, "1,0"), (april, "U2", 3, "1,0")]


def test_retention_from_merged_states(spark, tmp_path):
    first, late = rows(spark, [-3, 0, 1, 8, 9, 22]), rows(spark, [2, 3, 4, 23])
    whole = rows_of(W.retention(W.active_weeks(first.unionByName(late))))
    parts = [W.active_weeks(d) for d in (late, first, first, late.limit(0))]  # repeats change nothing
    assert rows_of(W.retention(W.merge_active_weeks(*parts))) == whole
    plan = W.retention(W.active_weeks(first))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
