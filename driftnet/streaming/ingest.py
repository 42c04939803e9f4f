"""Structured Streaming jobs over collector events and session records.

Sources are file streams with declared schemas; sinks are checkpointed, so a stopped query
restarted on the same checkpoint resumes where it stopped without loss or duplication.
"""

from __future__ import annotations

import socket

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftnet.functions.time import epoch_millis_text, utc_hour
from driftnet.operators import reports as R
from driftnet.sources import fs


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files in `folder` (optionally only names matching `glob`)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def stamp_events(events: DataFrame, static_headers: dict | None = None) -> DataFrame:
    """Add the collector's headers (its host and any static ones) and the event time: header
    'timestamp' as epoch milliseconds when all digits, else the arrival stamp."""
    extra = {"collector": socket.gethostname(), **(static_headers or {})}
    add = F.create_map(*[x for k, v in extra.items() for x in (F.lit(k), F.lit(v))])
    headers = F.map_zip_with(F.coalesce("headers", F.create_map().cast("map<string,string>")), add,
                             lambda k, a, b: F.coalesce(a, b))
    return (events.withColumn("headers", headers)
            .withColumn("event_time", F.coalesce(epoch_millis_text(F.col("headers")["timestamp"]), F.col("received_at"))))


def bucket_columns(events: DataFrame) -> DataFrame:
    """topic (header as given, 'none' when missing), day 'yyyyMMdd' and hour 'HH' of event time (UTC)."""
    return (events.withColumn("topic", F.coalesce(F.col("headers")["topic"], F.lit("none")))
            .withColumn("day", F.date_format(utc_hour("event_time"), "yyyyMMdd"))
            .withColumn("hour", F.date_format(utc_hour("event_time"), "HH")))


def bucket_path(topic: Column, day: Column, hour: Column) -> Column:
    return F.concat_ws("/", topic, day, hour)


def ingest_buckets(stream: DataFrame, out: str, checkpoint: str, rows_per_file: int = 0):
    """Write the stamped stream into topic/day/hour folders with headers and body.

    The file sink commits each batch atomically in its metadata log, so a replayed batch
    is written once; readers of `out` see only committed files.
    """
    df = bucket_columns(stamp_events(stream)).select("event_id", "headers", "body", "received_at", "event_time",
                                                     "topic", "day", "hour")
    # Range partitioning on the folder columns gives each task a contiguous run of folders
    # (one file per folder per batch), while the trailing event_id splits a hot folder
    # across several tasks instead of funnelling it through one.
    df = df.repartitionByRange(stream.sparkSession.sparkContext.defaultParallelism,
                               "topic", "day", "hour", "event_id")
    w = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .partitionBy("topic", "day", "hour").trigger(availableNow=True))
    if rows_per_file > 0:
        w = w.option("maxRecordsPerFile", rows_per_file)
    return w.start()


def ready_hours(stream: DataFrame, markers: str, checkpoint: str, grace: str = "10 minutes"):
    """Mark an hour ready once the event-time watermark passes its end plus the grace.

    A watermarked hourly count in append mode emits each hour once, when it closes; every
    emitted hour gets a marker file, which is never withdrawn. Late events are not counted
    here; they still reach their hour's bucket through `ingest_buckets`.
    """
    spark = stream.sparkSession
    stamped = stamp_events(stream).select("event_time").withWatermark("event_time", grace)
    closed = stamped.groupBy(F.window("event_time", "1 hour")).agg(F.count("*").alias("events"))

    def mark(batch: DataFrame, batch_id: int) -> None:
        hours = [row.h for row in batch.select(F.col("window.start").alias("h")).collect()]
        fs.touch_all(spark, [f"{markers}/{h.strftime('%Y%m%dT%H')}.ready" for h in hours])

    return (closed.writeStream.outputMode("append").foreachBatch(mark)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def fan_out(stream: DataFrame, sinks: dict[str, str], checkpoint: str):
    """Send every event to each sink; a replayed batch id replaces its own output.

    Each batch goes to sink/batch=<id> with overwrite, then a per-sink marker records the
    batch id, so a replay after a failure writes nothing twice.
    """
    spark = stream.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, path in sinks.items():
            if fs.exists(spark, f"{path}/_batches/{batch_id}"):
                continue
            batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            fs.touch(spark, f"{path}/_batches/{batch_id}")
        batch.unpersist()

    return stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def unique_events(stream: DataFrame, out: str, checkpoint: str):
    """Pass each event on once, to out/events, and count all deliveries per host and hour in out/deliveries.

    Copies of an event are equal in every column, so an event can only have come before in rows of the
    same arrival time: each batch is compared with the stored events from its own span of time, and no
    memory of old events has to be kept. A batch that runs again replaces what it wrote.
    """
    spark = stream.sparkSession

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        host_hours(batch).groupBy("host", "hour").agg(F.count("*").alias("rows")) \
            .write.mode("overwrite").parquet(f"{out}/deliveries/batch={batch_id}")
        new = batch.dropDuplicates(["event_id"])
        earlier = [f"{out}/events/{n}" for n in fs.list_names(spark, f"{out}/events") if int(n.removeprefix("batch=")) < batch_id]
        if earlier:
            first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
            held = spark.read.schema(batch.schema).parquet(*earlier).filter(F.col("received_at").between(F.lit(first), F.lit(last)))
            new = new.join(held.select("event_id"), "event_id", "left_anti")
        new.select(*batch.columns).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")

    return stream.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def host_hours(events: DataFrame) -> DataFrame:
    """The host header and the UTC hour of arrival of every event."""
    return events.select(F.col("headers")["host"].alias("host"), utc_hour("received_at").alias("hour"))


def resends(spark: SparkSession, out: str) -> DataFrame:
    """host, hour, events and resent from what unique_events wrote."""
    rows = spark.read.parquet(f"{out}/deliveries").select("host", "hour", "rows", F.lit(0).alias("events"))
    events = host_hours(spark.read.parquet(f"{out}/events")).select("host", "hour", F.lit(0).alias("rows"), F.lit(1).alias("events"))
    both = rows.unionByName(events).groupBy("host", "hour").agg(F.sum("events").alias("events"), F.sum("rows").alias("rows"))
    return both.select("host", "hour", "events", (F.col("rows") - F.col("events")).alias("resent"))


def counted(stream: DataFrame, out: str, counters: str, checkpoint: str, batch_capacity: int):
    """Write the stream and record per batch: events accepted, events drained (written) and
    whether the batch was empty, short (fewer than `batch_capacity` events) or full."""
    spark = stream.sparkSession

    def drain(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = batch.count()
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        drained = spark.read.parquet(f"{out}/batch={batch_id}").count()
        kind = "empty" if accepted == 0 else ("full" if accepted >= batch_capacity else "short")
        spark.createDataFrame([(batch_id, accepted, drained, kind)],
                              "batch_id long, accepted long, drained long, kind string") \
            .write.mode("overwrite").parquet(f"{counters}/batch={batch_id}")
        batch.unpersist()

    return stream.writeStream.foreachBatch(drain).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def rolled(stream: DataFrame, root: str, checkpoint: str, rows: int = 100_000, bytes_: int = 0,
           interval: str | None = None):
    """Roll output files by event count (and approximately by size), moving closed files from
    current/ to stable/.

    Each batch is written to current/batch=<id>; when its files are closed, the folder moves to
    stable/ as a whole. A replayed batch that has moved already is left alone, so no event is kept
    twice. `interval` triggers batches by time, so files also roll by age and an idle stream
    leaves no file open.
    """
    spark = stream.sparkSession

    def roll(batch: DataFrame, batch_id: int) -> None:
        cur, closed = f"{root}/current/batch={batch_id}", f"{root}/stable/batch={batch_id}"
        if fs.exists(spark, closed):
            return
        limit = rows
        if bytes_ > 0:
            est = max(1, int(batch.select(F.avg(F.length("body")).alias("b")).first().b or 1) + 64)
            limit = min(limit, max(1, bytes_ // est)) if limit > 0 else max(1, bytes_ // est)
        w = batch.write.mode("overwrite")
        if limit > 0:
            w = w.option("maxRecordsPerFile", limit)
        w.parquet(cur)
        fs.make_folder(spark, f"{root}/stable")
        if not fs.rename(spark, cur, closed):
            raise OSError(f"could not move {cur} to {closed}")

    w = stream.writeStream.foreachBatch(roll).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    return w.start()


def stream_report(stream: DataFrame, spec: R.ReportSpec, root: str, checkpoint: str):
    """Keep hourly report state current from the stream.

    Each batch's partial entity state goes to state/batch=<id> (a replayed batch replaces its
    own); readers merge all partial states (see `read_stream_report`), so late rows update
    their old hour.
    """
    def write_state(batch: DataFrame, batch_id: int) -> None:
        state = R.aggregate_state(R.emit(batch, spec), spec, R.hour_of())
        state.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    return stream.writeStream.foreachBatch(write_state).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def read_stream_report(spark: SparkSession, spec: R.ReportSpec, root: str) -> DataFrame:
    partial = spark.read.parquet(f"{root}/state").drop("batch")
    return R.finalize(R.merge_state(partial, spec), spec)
