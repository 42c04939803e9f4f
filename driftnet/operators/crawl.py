"""Crawl state: seeds, canonical re-keying, injection, frontier selection, segments, fetch
results, the three-way update merge, fetch schedules and change detection.

The state is one row per URL. Every operator takes `now` explicitly, so a run is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftnet.functions.urls import canon_url, java_trim

STORED = ["db_unfetched", "db_fetched", "db_gone", "db_redir_temp", "db_redir_perm", "db_notmodified"]
DEFAULT_INTERVAL_S = 2_592_000  # 30 days


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _last_wins_map(entries: Column) -> Column:
    """Map from an array of (k, v) structs where a repeated key keeps its last value."""
    n = F.size(entries)
    kept = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(1))),
                                                     lambda x: x["k"] == e["k"]) | (i == n - 1))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def parse_seeds(lines: DataFrame, line: str = "line") -> DataFrame:
    """Seed lines 'url<TAB>k=v<TAB>...' -> (url, extend, metadata).

    url is the trimmed first field (a bare URL is fine); an empty url gives no row. Each later
    field splits at its first '='; fields without '=' are skipped. parse_class goes to extend,
    every other key to metadata; a repeated key keeps its last value. Nothing is validated.
    """
    parts = F.split(F.col(line), "\t", -1)
    url = java_trim(F.element_at(parts, 1))
    items = F.filter(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), lambda x: x.contains("="))
    items = F.when(F.size(parts) > 1, items).otherwise(F.array().cast("array<string>"))
    kv = F.transform(items, lambda x: F.struct(F.substring_index(x, "=", 1).alias("k"),
                                               F.substring(x, F.instr(x, "=") + 1, F.lit(1 << 30)).alias("v")))
    return (lines.withColumn("_kv", kv).withColumn("url", url)
            .filter(F.col("url") != "")
            .withColumn("extend", _last_wins_map(F.filter("_kv", lambda e: e["k"] == "parse_class")))
            .withColumn("metadata", _last_wins_map(F.filter("_kv", lambda e: e["k"] != "parse_class")))
            .drop("_kv"))


def normalize_db(db: DataFrame) -> DataFrame:
    """Re-key stored rows by canonical URL, dropping malformed ones.

    Per canonical URL the row with the latest fetch_time, then the greatest raw url, wins;
    `raw_url` keeps its stored spelling. max_by combines per task before the shuffle, so a page
    with many spellings is no hotter than any other.
    """
    fields = [c for c in db.columns if c != "url"]
    keyed = db.withColumn("_canon", canon_url(F.col("url"))).filter(F.col("_canon").isNotNull())
    best = keyed.groupBy("_canon").agg(
        F.max_by(F.struct(F.col("url").alias("raw_url"), *fields),
                 F.struct("fetch_time", "url")).alias("_row"))
    return best.select(F.col("_canon").alias("url"), "_row.*")


def inject(db: DataFrame, seeds: DataFrame, now: dt.datetime) -> DataFrame:
    """New canonical seed URLs enter as db_unfetched; a URL already stored keeps its row.

    `db` is canonical (see normalize_db); `seeds` has line_id, url, extend, metadata. Among
    seeds of one canonical URL the smallest line_id wins.
    """
    canon = seeds.withColumn("url", canon_url(F.col("url"))).filter(F.col("url").isNotNull())
    first = canon.groupBy("url").agg(F.min_by(F.struct("extend", "metadata"), F.col("line_id")).alias("_s"))
    new = first.join(db.select("url"), "url", "left_anti").select(
        "url", F.lit("db_unfetched").alias("status"), F.lit(now).cast("timestamp").alias("fetch_time"),
        F.lit(None).cast("timestamp").alias("modified_time"), F.lit(DEFAULT_INTERVAL_S).cast("long").alias("fetch_interval"),
        F.lit(0).alias("retries"), F.lit(1.0).cast("float").alias("score"), F.lit(None).cast("binary").alias("signature"),
        F.col("_s.extend").alias("extend"), F.col("_s.metadata").alias("metadata"),
        F.lit(None).cast("timestamp").alias("leased_at"))
    return db.unionByName(new, allowMissingColumns=True)


def select_frontier(db: DataFrame, now: dt.datetime, lease_days: int = 7) -> DataFrame:
    """Rows neither fetched nor gone, with no lease or a lease at least `lease_days` old.

    Score and fetch time are not consulted.
    """
    # leased_at + lease_days <= now, written as a plain comparison so it reaches the scan
    lease_ok = F.col("leased_at").isNull() | (
        F.col("leased_at") <= F.lit(now - dt.timedelta(days=lease_days)).cast("timestamp"))
    return db.filter(~F.col("status").isin("db_fetched", "db_gone") & lease_ok)


def select_frontier_by_type(db: DataFrame, now: dt.datetime, types: list[str], lease_days: int = 7) -> DataFrame:
    """Frontier rows whose extend or metadata 'type' is exactly a listed type (extend's first)."""
    ext, meta = F.col("extend")["type"], F.col("metadata")["type"]
    t = F.when(ext.isin(types), ext).when(meta.isin(types), meta)
    return select_frontier(db, now, lease_days).withColumn("type", t).filter(F.col("type").isNotNull())


def assign_segments(frontier: DataFrame, seed: int, size: int = 1000, fetchers: int = 4,
                    bucket_bits: int = 12) -> DataFrame:
    """Number the frontier in a seeded hash order and cut it into segments of `size` URLs.

    Global numbering without one global window: the order key's top `bucket_bits` bits form
    ordered buckets of near-equal size (the hash is uniform whatever the hosts); a tiny table
    of bucket sizes gives each bucket its offset, and rows are ranked only within their bucket.
    Within a segment, URLs go round-robin to `fetchers` lists, so list sizes differ by at most one.
    """
    keyed = frontier.withColumn("_h", F.xxhash64(F.lit(seed), F.col("url")))
    keyed = keyed.withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    sizes = keyed.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_b", F.coalesce("_off", F.lit(0)).alias("_off")))
    ranked = keyed.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "url")) - 1)
    ranked = ranked.join(offsets, "_b").withColumn("_g", F.col("_r") + F.col("_off"))
    return (ranked.withColumn("segment", (F.floor(F.col("_g") / size) + 1).cast("int"))
            .withColumn("fetcher", F.pmod(F.col("_g") % size, F.lit(fetchers)).cast("int"))
            .drop("_h", "_b", "_r", "_off", "_g"))


def lease(db: DataFrame, selected: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp leased_at = now on selected rows (matched by url); one row per url."""
    marks = selected.select("url").distinct().withColumn("_sel", F.lit(True))
    return (db.join(marks, "url", "left")
            .withColumn("leased_at", F.when(F.col("_sel"), F.lit(now).cast("timestamp")).otherwise(F.col("leased_at")))
            .drop("_sel"))


def latest_response(responses: DataFrame, key: Column | None = None, only_ok: bool = False) -> DataFrame:
    """Per canonical URL the latest response (fetched_at, then response_id)."""
    r = responses.withColumn("_canon", key if key is not None else canon_url(F.col("url"))) \
        .filter(F.col("_canon").isNotNull())
    if only_ok:
        r = r.filter((F.col("http_code") == 200) & F.col("content").isNotNull())
    best = r.groupBy("_canon").agg(F.max_by(F.struct(*[F.col(c) for c in responses.columns]),
                                            F.struct("fetched_at", "response_id")).alias("_r"))
    return best.select(F.col("_canon").alias("curl"), "_r.*")


def fetch(fetch_list: DataFrame, responses: DataFrame, db: DataFrame, now: dt.datetime,
          detailed: bool = False) -> DataFrame:
    """One fetch result per listed canonical URL from the response archive.

    Code 200 is fetch_success; every other outcome, a missing response or a null code is
    fetch_retry (with detailed=True, gone and redirect codes map to their own results).
    retries come from the stored row. Carries the response for the page table.
    Both tables grow with the crawl, so they are merged by url, not sent whole to every task.
    """
    latest = latest_response(responses)
    code = F.col("http_code")
    status = F.when(code == 200, "fetch_success")
    if detailed:
        status = (status.when(code.isin(400, 404, 410), "fetch_gone").when(code.isin(302, 303, 307), "fetch_redir_temp")
                  .when(code.isin(301, 308), "fetch_redir_perm").when(code == 304, "fetch_notmodified"))
    status = status.otherwise("fetch_retry")
    joined = (fetch_list.select("url").distinct()
              .join(latest.withColumnRenamed("url", "fetched_url").hint("merge"), F.col("url") == F.col("curl"), "left")
              .join(db.select("url", "retries", F.col("extend").alias("_db_extend")).hint("merge"), "url", "left"))
    return joined.select(
        "url", status.alias("status"),
        F.coalesce(F.col("fetched_at"), F.lit(now).cast("timestamp")).alias("fetch_time"),
        F.col("http_code"), F.coalesce(F.col("retries"), F.lit(0)).alias("retries"),
        "response_id", "segment", "content", "headers",
        F.coalesce(F.col("extend"), F.col("_db_extend"), empty_map()).alias("extend"))


RESULT_STATUS = {
    "fetch_success": "db_fetched", "fetch_gone": "db_gone", "fetch_redir_temp": "db_redir_temp",
    "fetch_redir_perm": "db_redir_perm", "fetch_notmodified": "db_notmodified",
}


def update_db(db: DataFrame, results: DataFrame, links: DataFrame, now: dt.datetime,
              retry_max: int = 3, additions: bool = True) -> DataFrame:
    """Next crawl state from stored rows, a round's fetch results and new links (per url).

    With a result: status from the result (a retry adds one to the result's retries and turns
    gone at `retry_max`), fetch_time from the result, lease cleared, metadata = stored overlaid
    by the result's, other fields stored. Without a result the stored row is unchanged and links
    are ignored. A url with links only (when additions are on) enters db_unfetched at `now`
    with score 0, the default interval and the extend of the link with the smallest source.
    Links are reduced to one row per target before the join, so popular targets are not hot.
    """
    r = results.select("url", F.col("status").alias("_rs"), F.col("fetch_time").alias("_rt"),
                       F.col("retries").alias("_rr"),
                       (F.col("metadata") if "metadata" in results.columns else empty_map()).alias("_rm"))
    l_ = (links.groupBy("url").agg(F.min_by("extend", "source").alias("_le"))
          if additions else links.sparkSession.createDataFrame([], "url string, _le map<string,string>"))
    j = db.withColumn("_stored", F.lit(True)).join(r, "url", "full").join(l_, "url", "full")
    has_r = F.col("_rs").isNotNull()
    stored = F.col("_stored").isNotNull()
    retry_n = F.col("_rr") + 1
    mapped = F.coalesce(*[F.when(F.col("_rs") == k, F.lit(v)) for k, v in RESULT_STATUS.items()],
                        F.when(retry_n < retry_max, F.lit("db_unfetched")).otherwise(F.lit("db_gone")))
    meta = F.when(F.col("_rm").isNull() | (F.size("_rm") == 0), F.coalesce("metadata", empty_map())) \
        .otherwise(F.map_zip_with(F.coalesce("metadata", empty_map()), F.col("_rm"), lambda k, a, b: F.coalesce(b, a)))
    out = j.filter(stored | has_r | F.col("_le").isNotNull()).select(
        "url",
        F.when(has_r, mapped).when(stored, F.col("status")).otherwise(F.lit("db_unfetched")).alias("status"),
        F.when(has_r, F.col("_rt")).when(stored, F.col("fetch_time")).otherwise(F.lit(now).cast("timestamp"))
        .alias("fetch_time"),
        F.when(stored, F.col("modified_time")).alias("modified_time"),
        F.when(stored, F.col("fetch_interval")).otherwise(F.lit(DEFAULT_INTERVAL_S).cast("long")).alias("fetch_interval"),
        F.when(has_r & (F.col("_rs") == "fetch_retry"), retry_n).when(stored, F.col("retries"))
        .when(has_r, F.col("_rr")).otherwise(F.lit(0)).alias("retries"),
        F.when(stored, F.col("score")).otherwise(F.lit(0.0).cast("float")).alias("score"),
        F.when(stored, F.col("signature")).alias("signature"),
        F.when(stored, F.col("extend")).otherwise(F.coalesce("_le", empty_map())).alias("extend"),
        F.when(has_r, meta).when(stored, F.col("metadata")).otherwise(empty_map()).alias("metadata"),
        F.when(has_r, F.lit(None).cast("timestamp")).when(stored, F.col("leased_at")).alias("leased_at"),
    )
    keep = [c for c in db.columns if c in out.columns]
    return out.select(*keep, *[c for c in out.columns if c not in keep])


def links_to_frontier(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Each (page, link) becomes a 'linked' candidate keyed by the link target.

    The link inherits the page's parse_class; the page's extend overlays it. A pair repeated
    across responses keeps its latest response.
    """
    p = pages.select("response_id", F.col("url").alias("source_raw"), "fetched_at",
                     F.coalesce("extend", empty_map()).alias("_pe"))
    j = links.join(p, "response_id")
    link_ext = F.when(F.col("_pe")["parse_class"].isNotNull(),
                      F.create_map(F.lit("parse_class"), F.col("_pe")["parse_class"])).otherwise(empty_map())
    ext = F.map_zip_with(link_ext, F.col("_pe"), lambda k, a, b: F.coalesce(b, a))
    cand = j.select("url", java_trim("source_raw").alias("source"), "fetched_at", "response_id", ext.alias("extend"))
    best = cand.groupBy("url", "source").agg(F.max_by("extend", F.struct("fetched_at", "response_id")).alias("extend"))
    return best.select("url", "source", F.lit("linked").alias("status"), "extend")


# ----------------------------------------------------------------------------------------
# Fetch schedules.

def _plus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds * F.lit(1_000_000)).cast("long"))


def reschedule_fixed(db: DataFrame) -> DataFrame:
    """Fetched or not-modified rows: next fetch = fetch time + interval; retries reset."""
    d = db.filter(F.col("status").isin("db_fetched", "db_notmodified"))
    return d.select("url", _plus_seconds(F.col("fetch_time"), F.col("fetch_interval").cast("double")).alias("next_fetch"),
                    F.lit(0).alias("retries"), "modified_time")


def reschedule_adaptive(db: DataFrame, state: Column, inc: float = 0.2, dec: float = 0.2, sync: float = 0.2,
                        min_s: int = 60, max_s: int = 31_536_000) -> DataFrame:
    """Shrink the interval of changed pages, grow it for unchanged ones, sync to modification.

    d = seconds from modified_time to fetch_time (0 if unknown); interval = max(interval, d)
    clamped to [min_s, max_s]; next fetch = fetch_time - sync * d + interval.
    """
    i = F.col("fetch_interval").cast("double")
    i = F.when(state == "changed", i * (1 - dec)).when(state == "unchanged", i * (1 + inc)).otherwise(i)
    d = F.when(F.col("modified_time").isNull(), F.lit(0.0)).otherwise(
        (F.unix_micros("fetch_time") - F.unix_micros("modified_time")).cast("double") / 1_000_000)
    i2 = F.least(F.greatest(F.greatest(i, d), F.lit(float(min_s))), F.lit(float(max_s)))
    return db.select("url", i2.alias("interval_s"), _plus_seconds(F.col("fetch_time"), i2 - sync * d).alias("next_fetch"))


def reschedule_failed(db: DataFrame, max_interval: int) -> DataFrame:
    """Gone rows back off x1.5 (refetch forced as unfetched beyond the maximum); retried rows
    try again one day later with one more retry."""
    gone = F.col("status") == "db_gone"
    retry = (F.col("status") == "db_unfetched") & (F.col("retries") > 0)
    grown = F.floor(F.col("fetch_interval") * 1.5).cast("long")
    over = grown > max_interval
    interval = F.when(gone & over, F.lit(int(0.9 * max_interval))).when(gone, grown).otherwise(F.col("fetch_interval"))
    return db.filter(gone | retry).select(
        "url",
        F.when(gone & over, F.lit("db_unfetched")).otherwise(F.col("status")).alias("status"),
        interval.cast("long").alias("fetch_interval"),
        F.when(gone & over, F.lit(0)).when(retry, F.col("retries") + 1).otherwise(F.col("retries")).alias("retries"),
        F.when(gone, _plus_seconds(F.col("fetch_time"), interval.cast("double")))
        .otherwise(F.col("fetch_time") + F.expr("INTERVAL 1 DAY")).alias("next_fetch"))


def select_due(db: DataFrame, now: dt.datetime, max_interval: int) -> DataFrame:
    """Due rows: far-future fetch times pulled back to now, oversized intervals cut to 0.9 x max."""
    now_c = F.lit(now).cast("timestamp")
    far = F.unix_micros("fetch_time") - F.unix_micros(now_c) > F.lit(max_interval * 1_000_000)
    ft = F.when(far, now_c).otherwise(F.col("fetch_time"))
    fi = F.when(F.col("fetch_interval") > max_interval, F.lit(int(0.9 * max_interval)).cast("long")) \
        .otherwise(F.col("fetch_interval"))
    return db.select("url", ft.alias("fetch_time"), fi.alias("fetch_interval")).filter(F.col("fetch_time") <= now_c)


def detect_changes(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """MD5 of the latest successful content per canonical URL against the stored signature."""
    latest = latest_response(pages, only_ok=True)
    sig = latest.select(F.col("curl").alias("url"), F.unhex(F.md5("content")).alias("signature"))
    j = sig.join(stored.select("url", F.col("signature").alias("_old"), F.lit(True).alias("_s")), "url", "left")
    state = F.when(F.col("_s").isNull() | F.col("_old").isNull(), "unknown") \
        .when(F.col("_old") == F.col("signature"), "unchanged").otherwise("changed")
    return j.select("url", "signature", state.alias("state"))


def rank_within(df: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """0-based rank of each row within its group in `order`, safe for a group holding a third
    of all rows.

    Rows are range-partitioned on (group, order), so a hot group spans many tasks; the split is
    checkpointed to a reliable folder so every use sees the same split. Each task ranks its own
    slice, and a small table of slice sizes per group gives each slice its offset.
    """
    from driftnet.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)) - 1)
    sizes = ranged.groupBy(*group, "_pid").agg(F.count("*").alias("_n"))
    offs = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offs.select(*group, "_pid", "_off"), [*group, "_pid"])
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("long")).drop("_pid", "_r", "_off"))
