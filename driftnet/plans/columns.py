"""Column jobs over the session records, server logs, collector events and crawl state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.functions.time import bucket_label, epoch_millis_text, utc_day
from driftnet.operators import columns as C
from driftnet.plans.reports import MULTI_KEY, _multi_key_long
from driftnet.session import use_utc, work_dir
from driftnet.sources import sinks
from driftnet.sources.tables import read_table, scan_multi

UTC = dt.timezone.utc
SERVER_BRANCHES = ["perf", "proc", "request", "text", "kv"]
PROC_BRANCHES = ["perf", "proc", "request"]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def bucket_other_os(spark: SparkSession, root: str) -> DataFrame:
    """Operating systems outside the 'os_sys' allow-list become 'other'; rows per bucket."""
    sessions = _read(spark, root, "sessions")
    items = C.allow_items(_read(spark, root, "allow_lists"), "os_sys")
    bucketed = C.bucket_other(sessions.select("os_sys"), "os_sys", items, "os_bucket")
    return bucketed.groupBy("os_bucket").agg(F.count("*").alias("rows"))


def _branch_proc() -> F.Column:
    return F.coalesce(*[F.col(f"{b}.proc") for b in PROC_BRANCHES])


def _with_branch(df: DataFrame) -> DataFrame:
    return df.withColumn("branch", C.union_branch(SERVER_BRANCHES))


def filter_allowed_procs(spark: SparkSession, root: str) -> DataFrame:
    """Server records whose process (of the perf, proc or request branch) is on the 'proc' list."""
    logs = _with_branch(_read(spark, root, "server_log")).filter(F.col("branch").isin(PROC_BRANCHES))
    proc = F.when(F.col("branch") == "perf", F.col("perf.proc")).when(F.col("branch") == "proc", F.col("proc.proc")) \
        .otherwise(F.col("request.proc"))
    items = C.allow_items(_read(spark, root, "allow_lists"), "proc")
    return C.filter_allowed(logs.select("log_id", proc.alias("proc")), F.col("proc"), items)


def split_union_branches(spark: SparkSession, root: str) -> DataFrame:
    """Each branch of the server log written to its own table; the union of their common fields."""
    logs = _read(spark, root, "server_log")
    out = work_dir(spark, "split_union_branches")
    parts = C.split_union(logs, SERVER_BRANCHES, ["log_id"])
    frames = []
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{out}/{name}")
        stored = spark.read.parquet(f"{out}/{name}")
        cols = [F.col(c) if c in stored.columns else F.lit(None).cast("string") for c in ("key", "srvaddr", "proc")]
        frames.append(stored.select("log_id", F.lit(name).alias("branch"),
                                    *[c.alias(n) for c, n in zip(cols, ("key", "srvaddr", "proc"))]))
    return C.union_all(frames)


def duplicate_record_groups(spark: SparkSession, root: str) -> DataFrame:
    """Session records delivered more than once: record id and number of copies."""
    return C.duplicate_groups(_read(spark, root, "sessions"), "record_id")


def time_bucket_labels(spark: SparkSession, root: str) -> DataFrame:
    """Collector events per hourly bucket label '%Y%m%d/%H' of their header timestamp."""
    events = _read(spark, root, "log_events")
    ts = epoch_millis_text(F.col("headers")["timestamp"])
    return (events.select(ts.alias("ts")).filter(F.col("ts").isNotNull())
            .groupBy(bucket_label("ts", "%Y%m%d/%H").alias("label")).agg(F.count("*").alias("events")))


def clean_session_fields(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned platform, version, query text, client clock, timings and duration per record."""
    s = _read(spark, root, "sessions").select("record_id", "os_sys", "cver", "url", "stime", "timings",
                                              "duration_ms").dropDuplicates(["record_id"])
    os_clean = F.lower(F.trim("os_sys"))
    # The query starts at the first '?' and ends at the fragment.
    query = F.regexp_extract(F.substring_index("url", "#", 1), r"(?s)^[^?]*\?(.*)\z", 1)
    q_raw = F.when(query.rlike("(^|&)q="), F.regexp_extract(query, "(?:^|&)q=([^&]*)", 1))
    stime = F.substring("stime", 1, 19)
    stime_ts = F.when(stime.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                      F.try_to_timestamp(stime, F.lit("yyyy-MM-dd HH:mm:ss")))
    return s.select(
        "record_id",
        F.when(os_clean != "", os_clean).alias("os_clean"),
        F.trim("cver").alias("cver_clean"),
        F.when(q_raw.isNotNull(), F.coalesce(F.try_url_decode(q_raw), F.lit(""))).alias("q"),
        stime_ts.alias("stime_ts"),
        F.filter("timings", lambda x: x.isNotNull() & (x >= 0)).alias("timings_clean"),
        F.round(F.col("duration_ms").cast("decimal(20,0)") / F.lit(1000), 4).cast("double").alias("duration_s"),
    )


def resolve_client_ip(spark: SparkSession, root: str) -> DataFrame:
    """The client address of each session: proxy headers first, then the peer address."""
    s = _read(spark, root, "sessions").select("record_id", "headers", "client_ip").dropDuplicates(["record_id"])
    return s.select("record_id", C.resolve_client_ip(F.col("headers"), F.col("client_ip")).alias("resolved_ip"))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: row count and non-null count of every session column."""
    s = _read(spark, root, "sessions")
    return C.profile_columns(s, utc_day("received_at"))


def head_by_url(spark: SparkSession, root: str) -> DataFrame:
    """The first ten crawl state rows in URL order."""
    db = _read(spark, root, "crawl_db").select("url", "status", "fetch_time")
    return C.head_by_key(db, ["url"], 10)


def export_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Server log records as JSON documents; the set branch is an object, null fields left out."""
    logs = _read(spark, root, "server_log")
    cols = ["log_id", "log_info", "kind", "perf", "proc", "request", "text", "kv"]
    return logs.select("log_id", sinks.to_json_records(logs, cols).alias("json"))


def export_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Crawl state as gzip text lines 'url<TAB>type', the tab left out when there is no type."""
    db = _read(spark, root, "crawl_db")
    out = work_dir(spark, "export_text_lines")
    sinks.write_text(db, F.col("url"), F.col("metadata")["type"], out, codec="gzip")
    return spark.read.text(out).select(F.col("value").alias("line"))


def _client_calls(df: DataFrame) -> DataFrame:
    return df.select(F.lit("client").alias("source"), F.col("sid").alias("call_key"), "ts",
                     F.col("ret").alias("code"), F.col("duration_ms").cast("long").alias("cost_ms"))


def _server_calls(df: DataFrame) -> DataFrame:
    return df.filter(F.col("request").isNotNull()).select(
        F.lit("server").alias("source"), F.col("request.key").alias("call_key"),
        epoch_millis_text(F.col("log_info")["time"]).alias("ts"),
        F.col("request.error").alias("code"), F.col("request.perf").cast("long").alias("cost_ms"))


def unified_call_log(spark: SparkSession, root: str) -> DataFrame:
    """One call log from client sessions and server request records, each read with its own schema."""
    return scan_multi([(_read(spark, root, "sessions"), _client_calls),
                       (_read(spark, root, "server_log"), _server_calls)])


#: Target of nest_dotted_columns.
CALL_RECORD = T.StructType([
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType()),
        T.StructField("address", T.StructType([T.StructField("city", T.StringType())]))])),
    T.StructField("call", T.StructType([
        T.StructField("time", T.TimestampType()), T.StructField("costMs", T.IntegerType()), T.StructField("price", T.DoubleType())])),
])


def nest_dotted_columns(spark: SparkSession, root: str) -> DataFrame:
    """Records with dotted field names as nested call records; rejected ones have an error instead."""
    record, error = sinks.nest_fields(F.col("fields"), CALL_RECORD)
    return _read(spark, root, "dotted_records").select("row_id", record.alias("record"), error.alias("error"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

BUCKET_OTHER_OS_SQL = """
WITH items AS (SELECT DISTINCT lower(unnest(string_split(items, ';'))) AS item FROM allow_lists
               WHERE filter_name = 'os_sys')
SELECT CASE WHEN os_sys IS NULL THEN NULL
            WHEN lower(os_sys) IN (SELECT item FROM items) THEN os_sys ELSE 'other' END AS os_bucket,
       count(*)::BIGINT AS rows
FROM sessions GROUP BY 1
"""

FILTER_ALLOWED_PROCS_SQL = """
WITH items AS (SELECT DISTINCT lower(unnest(string_split(items, ';'))) AS item FROM allow_lists
               WHERE filter_name = 'proc'),
b AS (SELECT log_id, CASE WHEN perf IS NOT NULL THEN perf.proc WHEN proc IS NOT NULL THEN proc.proc
                          WHEN request IS NOT NULL THEN request.proc END AS proc,
             perf IS NOT NULL OR proc IS NOT NULL OR request IS NOT NULL AS has_proc
      FROM server_log)
SELECT log_id, proc FROM b WHERE has_proc AND lower(proc) IN (SELECT item FROM items)
"""

SPLIT_UNION_SQL = """
SELECT log_id, branch, key, srvaddr, proc FROM (
  SELECT log_id, CASE WHEN perf IS NOT NULL THEN 'perf' WHEN proc IS NOT NULL THEN 'proc'
                      WHEN request IS NOT NULL THEN 'request' WHEN text IS NOT NULL THEN 'text'
                      WHEN kv IS NOT NULL THEN 'kv' END AS branch,
         coalesce(perf.key, proc.key, request.key) AS key,
         coalesce(perf.srvaddr, proc.srvaddr, request.srvaddr) AS srvaddr,
         CASE WHEN perf IS NOT NULL THEN perf.proc WHEN proc IS NOT NULL THEN proc.proc
              WHEN request IS NOT NULL THEN request.proc END AS proc
  FROM server_log) WHERE branch IS NOT NULL
"""

DUPLICATE_GROUPS_SQL = """
SELECT record_id, count(*)::BIGINT AS copies FROM sessions
GROUP BY ALL HAVING count(*) > 1
"""

TIME_BUCKET_LABELS_SQL = """
SELECT strftime(timezone('UTC', epoch_ms(CAST(headers['timestamp'] AS BIGINT))), '%Y%m%d/%H') AS label,
       count(*)::BIGINT AS events
FROM log_events
WHERE regexp_full_match(headers['timestamp'], '[0-9]+') AND length(headers['timestamp']) <= 15
GROUP BY 1
"""

RESOLVE_CLIENT_IP_SQL = """
WITH s AS (SELECT DISTINCT ON (record_id) record_id, headers, client_ip FROM sessions),
c AS (SELECT record_id, list_filter(
        list_concat(
          coalesce(list_transform(list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-forwarded-for'), lambda e: e.value), []),
          coalesce(list_transform(list_filter(map_entries(headers), lambda e: lower(e.key) = 'proxy-client-ip'), lambda e: e.value), []),
          coalesce(list_transform(list_filter(map_entries(headers), lambda e: lower(e.key) = 'wl-proxy-client-ip'), lambda e: e.value), []),
          [client_ip]),
        lambda v: v IS NOT NULL AND v <> '' AND lower(v) <> 'unknown') AS cands FROM s)
SELECT record_id, cands[1] AS resolved_ip FROM c
"""

PROFILE_COLUMNS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, * FROM sessions)
UNPIVOT (SELECT day, count(*) AS "*", count(record_id) AS record_id, count(sid) AS sid, count(uid) AS uid,
                count(appid) AS appid, count(os_sys) AS os_sys, count(os_ver) AS os_ver, count(cver) AS cver,
                count(client_ip) AS client_ip, count(headers) AS headers, count(url) AS url, count(ret) AS ret,
                count(duration_ms) AS duration_ms, count(bytes_up) AS bytes_up, count(timings) AS timings,
                count(stime) AS stime, count(ts) AS ts, count(received_at) AS received_at, count(flag) AS flag,
                count(extras) AS extras
         FROM d GROUP BY day)
ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE non_null
"""

HEAD_BY_URL_SQL = """
SELECT url, status, fetch_time FROM crawl_db ORDER BY CAST(url AS BLOB) LIMIT 10
"""

EXPORT_TEXT_LINES_SQL = """
SELECT CASE WHEN metadata['type'] IS NULL THEN url ELSE url || chr(9) || metadata['type'] END AS line
FROM crawl_db
"""

UNIFIED_CALL_LOG_SQL = """
SELECT 'client' AS source, sid AS call_key, ts, ret AS code, duration_ms AS cost_ms FROM sessions
UNION ALL
SELECT 'server', request.key,
       CASE WHEN regexp_full_match(log_info['time'], '[0-9]+') AND length(log_info['time']) <= 15
            THEN epoch_ms(CAST(log_info['time'] AS BIGINT)) END,
       request.error, CAST(request.perf AS BIGINT)
FROM server_log WHERE request IS NOT NULL
"""
