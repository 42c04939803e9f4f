"""Crawl jobs over the stored crawl state, the injection lines and the response archive.

The archive of HTTP responses stands in for the live web: fetching is a join with it.
All jobs run at a fixed `now` (2026-03-31 00:00 UTC) so runs are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.urls import canon_url, java_trim, resolve_url, url_host
from driftnet.operators import crawl as K
from driftnet.operators import domains as D
from driftnet.operators.columns import header_value
from driftnet.operators.prefixes import match_prefixes
from driftnet.session import stored, use_utc, work_dir
from driftnet.sources import fs, sinks
from driftnet.sources.tables import read_table

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 31, tzinfo=UTC)
SEED = 42
# Known domain suffixes of the crawled hosts.
SUFFIXES = [".test", ".co.test", ".example", ".org.example", ".invalid"]
MAX_INTERVAL_S = 7_776_000  # 90 days


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


class CrawlStore:
    """Versioned crawl state: each write goes to a new version folder; the CURRENT marker is
    switched only after the write completed, and older versions are kept."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> str | None:
        name = fs.read_small(self.spark, f"{self.root}/CURRENT")
        return name.strip() if name else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.current()}")

    def install(self, df: DataFrame) -> str:
        cur = self.current()
        n = int(cur.split("-")[1]) + 1 if cur else 1
        name = f"version-{n:06d}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        fs.touch(self.spark, f"{self.root}/CURRENT", name)
        return name


def parse_inject_lines(spark: SparkSession, root: str) -> DataFrame:
    """Injection lines parsed into URL, crawl hints (extend) and metadata."""
    lines = _read(spark, root, "inject_lines")
    return K.parse_seeds(lines).select("line_id", "url", "extend", "metadata")


def normalize_crawl_urls(spark: SparkSession, root: str) -> DataFrame:
    """Crawl state re-keyed by canonical URL; malformed rows dropped, spellings merged."""
    db = K.normalize_db(_read(spark, root, "crawl_db"))
    return db.select("url", "raw_url", "status", "fetch_time")


def crawl_inject(spark: SparkSession, root: str) -> DataFrame:
    """Listed URLs injected into the canonical crawl state; existing rows always win.

    The new state is installed as a new version; malformed seed URLs are counted.
    """
    lines = _read(spark, root, "inject_lines")
    seeds = K.parse_seeds(lines)
    bad = Observation("inject")
    seeds = seeds.observe(bad, F.count_if(canon_url(F.col("url")).isNull()).alias("malformed"))
    db = K.normalize_db(_read(spark, root, "crawl_db")).drop("raw_url")
    store = CrawlStore(spark, work_dir(spark, "crawl_inject"))
    store.install(K.inject(db, seeds, NOW))
    fs.touch(spark, f"{store.root}/_stats/malformed-{store.current()}", str(bad.get.get("malformed", 0)))
    return store.read().select("url", "status", "fetch_time", "fetch_interval", "retries", "score", "extend", "metadata")


def select_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows due for fetching: not fetched, not gone, no active lease."""
    return K.select_frontier(_read(spark, root, "crawl_db"), NOW).select("url", "status")


def select_frontier_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Frontier rows of pages typed 'news' or 'shop'."""
    return K.select_frontier_by_type(_read(spark, root, "crawl_db"), NOW, ["news", "shop"]).select("url", "type")


def crawl_generate(spark: SparkSession, root: str) -> DataFrame:
    """A crawl round: frontier in seeded order, segments of 1000, 4 fetch lists each; the
    selected rows leased in a new version of the crawl state."""
    db = _read(spark, root, "crawl_db")
    out = work_dir(spark, "crawl_generate")
    assigned = K.assign_segments(K.select_frontier(db, NOW).select("url"), SEED, 1000, 4)
    (assigned.repartition("segment", "fetcher").sortWithinPartitions("segment", "fetcher", "url")
     .write.partitionBy("segment", "fetcher").parquet(f"{out}/crawl_generate"))
    lists = spark.read.parquet(f"{out}/crawl_generate")
    CrawlStore(spark, f"{out}/crawl_db").install(K.lease(db, lists, NOW))
    return lists.select("url", "segment", "fetcher")


def _fetch_round(spark: SparkSession, root: str, out: str) -> DataFrame:
    db = K.normalize_db(_read(spark, root, "crawl_db"))
    frontier = K.select_frontier(_read(spark, root, "crawl_db"), NOW)
    fetch_list = frontier.select(canon_url(F.col("url")).alias("url")).filter(F.col("url").isNotNull()).distinct()
    fetch_list = stored(K.assign_segments(fetch_list, SEED, 1000, 4), "fetch_list")
    results = K.fetch(fetch_list, _read(spark, root, "fetched_pages"), db, NOW) \
        .join(fetch_list.select("url", F.col("segment").alias("round_segment")), "url")
    # Else every task writes a file for every segment.
    results.hint("rebalance", "round_segment").write.partitionBy("round_segment").parquet(f"{out}/crawl_fetch")
    return spark.read.parquet(f"{out}/crawl_fetch")


def crawl_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Fetch results of the frontier from the archive, written per segment, with page content
    of each success tagged with its segment, status and extend."""
    out = work_dir(spark, "crawl_fetch")
    results = _fetch_round(spark, root, out)
    (results.filter(F.col("status") == "fetch_success")
     .select("url", "segment", "status", "extend", "content", "headers", "response_id")
     .hint("rebalance", "segment").write.partitionBy("segment").parquet(f"{out}/content"))
    return results.select("url", "status", "fetch_time", "http_code", "retries")


OUTCOMES = [
    ([200], "success"), ([400, 410], "gone"), ([401], "access_denied"), ([404], "not_found"),
    ([302, 303, 307], "temp_moved"), ([304], "not_modified"),
]


def classify(responses: DataFrame) -> DataFrame:
    code = F.col("http_code")
    outcome = F.lit("exception")
    expr = None
    for codes, name in OUTCOMES:
        expr = (F.when(code.isin(codes), name) if expr is None else expr.when(code.isin(codes), name))
    expr = expr.when((code >= 300) & (code < 400), "moved").otherwise(outcome)
    loc = F.try_element_at(F.flatten(header_value_arrays(F.col("headers"), "location")), F.lit(1))
    location = F.when((code >= 300) & (code < 400) & loc.isNotNull(), resolve_url(F.col("url"), loc))
    return responses.select("response_id", "url", "http_code", expr.alias("outcome"), location.alias("location"))


def header_value_arrays(headers, name: str):
    """Value lists of a multi-valued header map whose key equals `name` ignoring case."""
    return F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name.lower()))


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Protocol outcome of each archived response; redirect targets resolved against the URL."""
    return classify(_read(spark, root, "fetched_pages")).select("response_id", "outcome", "location")


def host_politeness_slots(spark: SparkSession, root: str) -> DataFrame:
    """Start offset of each frontier URL when each host gets one request per second, in URL order."""
    frontier = K.select_frontier(_read(spark, root, "crawl_db"), NOW).select("url")
    ranked = K.rank_within(frontier.withColumn("host", url_host("url")), ["host"], ["url"], "start_offset_s")
    return ranked.select("url", "host", "start_offset_s")


def reschedule_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Fixed schedule of fetched and not-modified rows: next fetch = last fetch + interval."""
    return K.reschedule_fixed(_read(spark, root, "crawl_db"))


def detect_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful content signature per canonical URL: changed, unchanged or unknown."""
    stored = K.normalize_db(_read(spark, root, "crawl_db"))
    return K.detect_changes(_read(spark, root, "fetched_pages"), stored)


def reschedule_adaptive(spark: SparkSession, root: str) -> DataFrame:
    """Adaptive intervals for every stored row from the change state of its canonical URL."""
    db = _read(spark, root, "crawl_db")
    changes = detect_page_changes(spark, root).select(F.col("url").alias("_curl"), F.col("state").alias("_state"))
    j = db.withColumn("_curl", canon_url(F.col("url"))).join(changes, "_curl", "left")
    return K.reschedule_adaptive(j, F.coalesce(F.col("_state"), F.lit("unknown")))


def reschedule_failed(spark: SparkSession, root: str) -> DataFrame:
    """Gone pages back off x1.5 (forced refetch beyond the maximum interval); retried fetches
    try again a day later."""
    return K.reschedule_failed(_read(spark, root, "crawl_db"), MAX_INTERVAL_S)


def select_due(spark: SparkSession, root: str) -> DataFrame:
    """Rows due for refetch now: far-future fetch times pulled back, oversized intervals cut."""
    return K.select_due(_read(spark, root, "crawl_db"), NOW, MAX_INTERVAL_S)


def attach_domains(spark: SparkSession, root: str) -> DataFrame:
    """Host and registered domain of each stored URL from the known suffix list."""
    db = _read(spark, root, "crawl_db").select("url")
    return D.attach_domains(db, "url", D.suffix_table(spark, SUFFIXES)).select("url", "host", "domain")


def url_suffix_match(spark: SparkSession, root: str) -> DataFrame:
    """Longest known suffix of each stored URL's host."""
    db = _read(spark, root, "crawl_db").select("url").withColumn("host", url_host("url"))
    return D.longest_suffix(db, "host", D.suffix_table(spark, SUFFIXES)).select("url", "suffix")


def choose_redirect_representative(spark: SparkSession, root: str) -> DataFrame:
    """Representative URL (source or target) of each permanent or temporary redirect."""
    c = classify(_read(spark, root, "fetched_pages"))
    pairs = c.filter(F.col("http_code").isin(301, 302) & F.col("location").isNotNull()).select(
        "response_id", java_trim("url").alias("source"), F.col("location").alias("target"),
        F.col("http_code").alias("code"))
    return D.choose_representative(pairs, D.suffix_table(spark, SUFFIXES)).select(
        "response_id", "source", "target", "representative")


def crawl_log_tables(spark: SparkSession, root: str) -> DataFrame:
    """HTTP response and error log tables with page and byte totals per parse class."""
    pages = _read(spark, root, "fetched_pages")
    out = work_dir(spark, "crawl_log_tables")
    label = F.coalesce(F.when(F.col("extend")["parse_class"] != "", F.col("extend")["parse_class"]), F.lit("default"))
    logs = pages.select(F.when(F.col("http_code") == 200, "http_response").otherwise("http_error").alias("log_table"),
                        label.alias("label"), "url", "http_code", "fetched_at",
                        F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("bytes"))
    sinks.write_routed(logs, "log_table", f"{out}/logs")
    parse_logs(pages, f"{out}/parse")
    totals = logs.groupBy("log_table", "label").agg(F.count("*").alias("pages"), F.sum("bytes").cast("long").alias("bytes"))
    totals.write.parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def parse_logs(pages: DataFrame, out: str) -> None:
    """Parse outcome tables of successful responses: parse_response when the page decodes to
    some text, parse_error when its body is missing or decodes to nothing."""
    from driftnet.operators.html import decode_pages
    ok = pages.filter(F.col("http_code") == 200)
    decoded = decode_pages(ok).select("response_id", F.length(F.trim("text")).alias("_n"))
    label = F.coalesce(F.when(F.col("extend")["parse_class"] != "", F.col("extend")["parse_class"]), F.lit("default"))
    j = ok.select("response_id", "url", label.alias("label")).join(decoded, "response_id", "left")
    logs = j.select(F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, "parse_response").otherwise("parse_error")
                    .alias("log_table"), "response_id", "url", "label")
    sinks.write_routed(logs, "log_table", out)


def count_visits(previous: DataFrame | None, visits: DataFrame) -> DataFrame:
    """Upsert visit counts: new URLs insert with their count, known ones add to it."""
    fresh = visits.groupBy("url").agg(F.count("*").alias("visits"), F.min("fetched_at").alias("first_visit"))
    if previous is None:
        return fresh
    return previous.unionByName(fresh).groupBy("url").agg(F.sum("visits").cast("long").alias("visits"),
                                                          F.min("first_visit").alias("first_visit"))


def count_url_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts per canonical URL, merged into the (initially empty) previous table."""
    pages = _read(spark, root, "fetched_pages")
    visits = pages.select(canon_url(F.col("url")).alias("url"), "fetched_at").filter(F.col("url").isNotNull())
    out = work_dir(spark, "count_url_visits")
    previous = spark.createDataFrame([], "url string, visits bigint, first_visit timestamp")
    count_visits(previous, visits).write.parquet(f"{out}/visits")
    return spark.read.parquet(f"{out}/visits")


def latest_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored status and interval of every archived response's exact URL (null when absent).

    The crawl state is stored as a bucketed, URL-sorted table, so the lookup shuffles only the
    probe side.
    """
    from driftnet.session import work_dir as _wd
    path = _wd(spark, "latest_status_lookup")
    name = "crawl_state_" + path.rsplit("-", 1)[-1]
    db = _read(spark, root, "crawl_db").select("url", "status", "fetch_interval")
    db.write.bucketBy(8, "url").sortBy("url").option("path", path).saveAsTable(name)
    table = spark.table(name)
    pages = _read(spark, root, "fetched_pages").select("response_id", "url")
    return pages.join(table, "url", "left").select("response_id", "status", "fetch_interval")


def seed_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the crawl has come under each injected URL: pages that start with it, those fetched and those gone.

    A page counts for its longest seed, and in top_pages for its shortest.
    """
    seeds = K.parse_seeds(_read(spark, root, "inject_lines")).select(canon_url("url").alias("seed")).filter(F.col("seed").isNotNull()).distinct()
    pages = match_prefixes(K.normalize_db(_read(spark, root, "crawl_db")).select("url", "status"), "url", seeds)
    count = lambda found: found.cast("long")
    nearest = F.struct(F.col("longest").alias("seed"), count(F.lit(1)).alias("pages"), count(F.col("status").isin("db_fetched", "db_notmodified")).alias("fetched"),
                       count(F.col("status") == "db_gone").alias("gone"), count(F.lit(0)).alias("top_pages"))
    zero = count(F.lit(0))
    top = F.struct(F.col("shortest").alias("seed"), zero.alias("pages"), zero.alias("fetched"), zero.alias("gone"), count(F.lit(1)).alias("top_pages"))
    sums = ["pages", "fetched", "gone", "top_pages"]
    totals = pages.filter(F.col("longest").isNotNull()).select(F.inline(F.array(nearest, top))).groupBy("seed").agg(*[F.sum(c).alias(c) for c in sums])
    return seeds.join(totals, "seed", "left").select("seed", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])


def filter_unseen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Archived response URLs absent from the stored crawl state (exact text)."""
    pages = _read(spark, root, "fetched_pages").select("url").distinct()
    return pages.join(_read(spark, root, "crawl_db").select("url"), "url", "left_anti")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SELECT_FRONTIER_SQL = """
SELECT url, status FROM crawl_db
WHERE status NOT IN ('db_fetched', 'db_gone')
  AND (leased_at IS NULL OR leased_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
"""

SELECT_FRONTIER_BY_TYPE_SQL = """
SELECT url, CASE WHEN extend['type'] IN ('news', 'shop') THEN extend['type'] ELSE metadata['type'] END AS type
FROM crawl_db
WHERE status NOT IN ('db_fetched', 'db_gone')
  AND (leased_at IS NULL OR leased_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
  AND (extend['type'] IN ('news', 'shop') OR metadata['type'] IN ('news', 'shop'))
"""

RESCHEDULE_FIXED_SQL = """
SELECT url, fetch_time + to_seconds(fetch_interval) AS next_fetch, 0 AS retries, modified_time
FROM crawl_db WHERE status IN ('db_fetched', 'db_notmodified')
"""

RESCHEDULE_FAILED_SQL = """
WITH g AS (SELECT *, CAST(floor(fetch_interval * 1.5) AS BIGINT) AS grown FROM crawl_db)
SELECT url,
       CASE WHEN status = 'db_gone' AND grown > 7776000 THEN 'db_unfetched' ELSE status END AS status,
       CASE WHEN status = 'db_gone' AND grown > 7776000 THEN 6998400
            WHEN status = 'db_gone' THEN grown ELSE fetch_interval END AS fetch_interval,
       CASE WHEN status = 'db_gone' AND grown > 7776000 THEN 0
            WHEN status = 'db_gone' THEN retries ELSE retries + 1 END AS retries,
       CASE WHEN status = 'db_gone' AND grown > 7776000 THEN fetch_time + to_seconds(6998400)
            WHEN status = 'db_gone' THEN fetch_time + to_seconds(grown)
            ELSE fetch_time + INTERVAL 1 DAY END AS next_fetch
FROM g WHERE status = 'db_gone' OR (status = 'db_unfetched' AND retries > 0)
"""

SELECT_DUE_SQL = """
WITH a AS (SELECT url,
             CASE WHEN fetch_time > TIMESTAMPTZ '2026-03-31 00:00:00+00' + to_seconds(7776000)
                  THEN TIMESTAMPTZ '2026-03-31 00:00:00+00' ELSE fetch_time END AS fetch_time,
             CASE WHEN fetch_interval > 7776000 THEN 6998400 ELSE fetch_interval END AS fetch_interval
           FROM crawl_db)
SELECT * FROM a WHERE fetch_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""

URL_SUFFIX_SQL = """
WITH h AS (SELECT url, lower(regexp_extract(trim(url), '://([^/:?#]*)', 1)) AS host FROM crawl_db),
s AS (SELECT unnest(['.test', '.co.test', '.example', '.org.example', '.invalid']) AS suffix)
SELECT h.url, arg_max(s.suffix, length(s.suffix)) AS suffix
FROM h LEFT JOIN s ON h.host LIKE '%' || s.suffix
GROUP BY h.url
"""

ATTACH_DOMAINS_SQL = """
WITH h AS (SELECT url, lower(regexp_extract(trim(url), '://([^/:?#]*)', 1)) AS host FROM crawl_db),
s AS (SELECT unnest(['.test', '.co.test', '.example', '.org.example', '.invalid']) AS suffix),
b AS (SELECT h.url, h.host, arg_max(s.suffix, length(s.suffix)) AS suffix
      FROM h LEFT JOIN s ON h.host LIKE '%' || s.suffix GROUP BY h.url, h.host),
l AS (SELECT *, regexp_extract(left(host, length(host) - length(suffix)), '([^.]*)$', 1) AS label FROM b)
SELECT url, host,
       CASE WHEN regexp_full_match(host, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
            THEN host
            WHEN suffix IS NOT NULL AND label <> '' THEN label || suffix END AS domain
FROM l
"""

CRAWL_LOG_TABLES_SQL = """
SELECT CASE WHEN http_code = 200 THEN 'http_response' ELSE 'http_error' END AS log_table,
       coalesce(nullif(extend['parse_class'], ''), 'default') AS label,
       count(*)::BIGINT AS pages, coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes
FROM fetched_pages GROUP BY ALL
"""

LATEST_STATUS_LOOKUP_SQL = """
SELECT p.response_id, d.status, d.fetch_interval
FROM fetched_pages p LEFT JOIN crawl_db d ON p.url = d.url
"""

FILTER_UNSEEN_SQL = """
SELECT DISTINCT url FROM fetched_pages WHERE url NOT IN (SELECT url FROM crawl_db)
"""
