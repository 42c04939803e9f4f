"""Period reports with mergeable metrics and exact thresholded distinct counts.

A report is a `ReportSpec`: grouping keys, an optional entity (the user) and metrics of fixed
kinds. Each input row emits one (keys, entity, partial metrics) record; records aggregate into
*entity-level state* per period; finer state merges into coarser periods (hour -> day ->
week/month/30 days); the finished report groups the state by keys and counts entities over
thresholds. Because state keeps the entity, distinct counts stay exact across rollups.

Every step is a built-in `groupBy().agg()`, so Spark combines partials map-side before the
shuffle; a hot key (one application holding a large share of rows) is reduced per task first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.time import day_start, utc_day, utc_hour, week_start
from driftnet.sources import fs

ENTITY = "_entity"
PERIOD = "period_start"


@dataclass(frozen=True)
class Metric:
    """A metric of a fixed kind over a SQL expression of the input row.

    kind: 'sum' (64-bit, 0 when empty), 'min', 'max', 'avg' (held as count and sum),
    'hist' (expr gives a bucket index; counts per index in [0, size), others ignored).
    """
    name: str
    kind: str
    expr: str
    size: int = 0


@dataclass(frozen=True)
class Active:
    """Count of entities whose summed `metric` is strictly greater than `over`."""
    name: str
    metric: str
    over: int = 0


@dataclass(frozen=True)
class ReportSpec:
    name: str
    keys: tuple[tuple[str, str], ...]
    metrics: tuple[Metric, ...]
    entity: str | None = None
    active: tuple[Active, ...] = field(default_factory=tuple)

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]

    def metric(self, name: str) -> Metric:
        for m in self.metrics:
            if m.name == name:
                return m
        raise KeyError(f"report {self.name} declares no metric {name}")


def _state_columns(spec: ReportSpec) -> list[str]:
    cols = []
    for m in spec.metrics:
        cols += [f"{m.name}_cnt", f"{m.name}_sum"] if m.kind == "avg" else [m.name]
    return cols


def emit(df: DataFrame, spec: ReportSpec, ts: str = "ts") -> DataFrame:
    """One (ts, keys, entity, partial metrics) record per input row; rows with null ts are skipped."""
    for a in spec.active:
        spec.metric(a.metric)
    cols: list[Column] = [F.col(ts).alias("ts")]
    cols += [F.expr(e).alias(k) for k, e in spec.keys]
    cols.append((F.expr(spec.entity) if spec.entity else F.lit(None).cast("string")).alias(ENTITY))
    for m in spec.metrics:
        x = F.expr(m.expr)
        if m.kind == "avg":
            cols += [F.when(x.isNotNull(), 1).otherwise(0).cast("long").alias(f"{m.name}_cnt"),
                     x.alias(f"{m.name}_sum")]
        elif m.kind == "hist":
            cols.append(x.cast("int").alias(m.name))
        elif m.kind in ("sum", "min", "max"):
            cols.append(x.alias(m.name))
        else:
            raise ValueError(f"unknown metric kind {m.kind}")
    return df.filter(F.col(ts).isNotNull()).select(*cols)


def _partial_aggs(spec: ReportSpec, merging: bool) -> list[Column]:
    aggs = []
    for m in spec.metrics:
        if m.kind == "sum":
            aggs.append(F.coalesce(F.sum(m.name), F.lit(0)).cast("long").alias(m.name))
        elif m.kind == "min":
            aggs.append(F.min(m.name).alias(m.name))
        elif m.kind == "max":
            aggs.append(F.max(m.name).alias(m.name))
        elif m.kind == "avg":
            aggs += [F.sum(f"{m.name}_cnt").cast("long").alias(f"{m.name}_cnt"),
                     F.coalesce(F.sum(f"{m.name}_sum"), F.lit(0)).alias(f"{m.name}_sum")]
        elif m.kind == "hist":
            if merging:
                aggs.append(F.array(*[F.sum(F.col(m.name)[i]).cast("long") for i in range(m.size)]).alias(m.name))
            else:
                aggs.append(F.array(*[F.count_if(F.col(m.name) == i).cast("long")
                                      for i in range(m.size)]).alias(m.name))
    return aggs


def aggregate_state(emitted: DataFrame, spec: ReportSpec, period: Column) -> DataFrame:
    """Entity-level state of emitted records per (period_start, keys, entity)."""
    return (emitted.withColumn(PERIOD, period)
            .groupBy(PERIOD, *spec.key_names, ENTITY)
            .agg(*_partial_aggs(spec, merging=False)))


def merge_state(state: DataFrame, spec: ReportSpec, period: Column | None = None) -> DataFrame:
    """Associative merge of partial states, optionally re-bucketed into a coarser period.

    The same function combines split inputs, replayed stream batches and period rollups.
    """
    if period is not None:
        state = state.withColumn(PERIOD, period)
    return state.groupBy(PERIOD, *spec.key_names, ENTITY).agg(*_partial_aggs(spec, merging=True))


def finalize(state: DataFrame, spec: ReportSpec) -> DataFrame:
    """Finished report per (period_start, keys): merged metrics, means and active-entity counts."""
    aggs: list[Column] = []
    for m in spec.metrics:
        if m.kind == "sum":
            aggs.append(F.sum(m.name).cast("long").alias(m.name))
        elif m.kind == "min":
            aggs.append(F.min(m.name).alias(m.name))
        elif m.kind == "max":
            aggs.append(F.max(m.name).alias(m.name))
        elif m.kind == "avg":
            aggs += [F.sum(f"{m.name}_cnt").cast("long").alias(f"{m.name}_cnt"),
                     F.sum(f"{m.name}_sum").alias(f"{m.name}_sum")]
        elif m.kind == "hist":
            aggs.append(F.array(*[F.sum(F.col(m.name)[i]).cast("long") for i in range(m.size)]).alias(m.name))
    for a in spec.active:
        aggs.append(F.count_if(F.col(ENTITY).isNotNull() & (F.col(a.metric) > a.over)).cast("long").alias(a.name))
    out = state.groupBy(PERIOD, *spec.key_names).agg(*aggs)
    for m in spec.metrics:
        if m.kind == "avg":
            out = out.withColumn(f"{m.name}_avg", F.try_divide(F.col(f"{m.name}_sum").cast("double"),
                                                               F.col(f"{m.name}_cnt")))
    return out


# Period buckets, as expressions over an emitted record's ts or a state row's period_start.
def hour_of(col: str = "ts") -> Column:
    return utc_hour(col)


def day_of(col: str = "ts") -> Column:
    return day_start(utc_day(col))


def month_of(col: str = "ts") -> Column:
    return day_start(F.trunc(utc_day(col), "month"))


def week_of(start: dt.date, col: str = "ts") -> Column:
    return day_start(week_start(utc_day(col), start))


def thirty_day_windows(daily_state: DataFrame, spec: ReportSpec, first: dt.date, last: dt.date) -> DataFrame:
    """Sliding 30-day windows [d, d + 30 days) for each start day d in [first, last].

    Each daily state row is copied into the (at most 30) windows covering it, then merged, so
    the work is 30 x the daily state rather than 30 x the raw rows. An entity's days come together
    before they are copied: the copies are merged where they are made, and not shuffled. As they are
    many more than the rows shuffled, the partitions are not to be merged by their size.
    """
    partitions = int(daily_state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = F.to_date(F.col(PERIOD))
    lo = F.greatest(F.date_sub(day, 29), F.lit(first))
    hi = F.least(day, F.lit(last))
    spread = (daily_state.filter(lo <= hi).repartition(partitions, *spec.key_names, ENTITY)
              .withColumn("window_day", F.explode(F.sequence(lo, hi, F.expr("interval 1 day")))))
    return merge_state(spread, spec, day_start(F.col("window_day")))


def user_profiles(df: DataFrame, entity: str = "uid", ts: str = "ts", previous: DataFrame | None = None) -> DataFrame:
    """First and last activity and row count per entity, mergeable with earlier profiles."""
    fresh = (df.filter(F.col(ts).isNotNull() & F.col(entity).isNotNull())
             .groupBy(F.col(entity).alias("uid"))
             .agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"), F.count("*").alias("events")))
    if previous is None:
        return fresh
    return merge_profiles(previous, fresh)


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    from functools import reduce
    allp = reduce(lambda a, b: a.unionByName(b), profiles)
    return allp.groupBy("uid").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                                   F.sum("events").cast("long").alias("events"))


# ----------------------------------------------------------------------------------------
# Stored state and reports: tables partitioned by (frequency, period_start), with ready markers.

def period_label(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M")


def write_periods(df: DataFrame, root: str, frequency: str, periods: list[dt.datetime] | None = None) -> None:
    """Write rows of one frequency into (frequency, day) folders, replacing only the days present.

    `periods` names those that were computed: their days are replaced too where nothing is left to
    write, by a row without period that readers skip. Hours stay a sorted column inside their day's
    folder, so an hour filter prunes row groups while a month of hourly state is ~30 folders rather
    than ~720. A rebalance on the day keeps one day in few files without fixing a partition count.
    """
    df = df.withColumn("day", F.to_date(F.col(PERIOD)))
    if periods:
        days = df.sparkSession.createDataFrame([(d,) for d in sorted({p.date() for p in periods})], "day date")
        df = df.unionByName(days, allowMissingColumns=True)
    (df.hint("rebalance", "day").sortWithinPartitions("day", PERIOD)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").parquet(f"{root}/frequency={frequency}"))


def written_periods(df: DataFrame) -> list[dt.datetime]:
    """Distinct period starts of a (small, per-period) frame, for markers."""
    return [r[0] for r in df.select(PERIOD).distinct().collect()]


def mark_ready(spark: SparkSession, root: str, frequency: str, periods) -> None:
    """One marker file per period, created after the period's rows are written. A backfill can
    publish hundreds of periods at once, so the markers are created by a few threads."""
    fs.touch_all(spark, [f"{root}/_ready/{frequency}/{period_label(p)}.ready" for p in periods])


def ready_periods(spark: SparkSession, root: str, frequency: str) -> set[str]:
    return {n[:-len(".ready")] for n in fs.list_names(spark, f"{root}/_ready/{frequency}") if n.endswith(".ready")}


def read_periods(spark: SparkSession, root: str, frequency: str, periods=None) -> DataFrame:
    """Stored rows of one frequency, optionally limited to some periods (pruned by day folder)."""
    df = spark.read.option("basePath", root).parquet(f"{root}/frequency={frequency}").filter(F.col(PERIOD).isNotNull())
    if periods is not None:
        periods = list(periods)
        df = df.filter(F.col("day").isin(sorted({p.date() for p in periods})))
        df = df.filter(F.col(PERIOD).isin([F.lit(p).cast("timestamp") for p in periods]))
    return df.drop("frequency", "day")
