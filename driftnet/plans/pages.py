"""Jobs over archived pages: decoding, text, head metadata, links, path fields, link graphs,
and the crawl steps that need page links (parse, update, whole crawl, fused fetch and parse)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.urls import canon_url, url_host
from driftnet.operators import crawl as K
from driftnet.operators import html as H
from driftnet.operators.fields import PARSERS, RecordParser
from driftnet.operators.graph import find_triangles
from driftnet.plans.crawl import NOW, SEED, CrawlStore, _fetch_round
from driftnet.session import use_utc, work_dir
from driftnet.sources import fs, sinks
from driftnet.sources.tables import read_table

WEB_SCHEMES = ("http", "https", "ftp")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def decode_pages(spark: SparkSession, root: str) -> DataFrame:
    """Successful pages as text: gzip inflated, charset from header or meta, aliases mapped."""
    return H.decode_pages(_read(spark, root, "fetched_pages"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text and title of each successful page."""
    return H.parse_pages(_read(spark, root, "fetched_pages")).select("response_id", "title", "text")


def page_meta(spark: SparkSession, root: str) -> DataFrame:
    """Robots flags, cache pragma, refresh, base URL and description from each page's head."""
    return H.parse_pages(_read(spark, root, "fetched_pages")).select(
        "response_id", "noindex", "nofollow", "noarchive", "no_cache", "refresh_s", "refresh_url", "base_url",
        "description")


def links_of(parsed: DataFrame) -> DataFrame:
    """Canonical outlinks per page; the first element linking to a URL gives its anchor."""
    raw = parsed.select("response_id", F.inline("links"))
    c = raw.withColumn("url", canon_url(F.col("url"))).filter(
        F.col("url").isNotNull() & F.lower(F.substring_index("url", "://", 1)).isin(*WEB_SCHEMES))
    return c.groupBy("response_id", "url").agg(F.min_by("anchor", "pos").alias("anchor"))


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Outlinks of each successful page: resolved, canonical, one row per target with its anchor."""
    return links_of(H.parse_pages(_read(spark, root, "fetched_pages")))


#: Fields that page_xpath_fields takes from every page.
PAGE_FIELDS = {"heading": "//h1", "price": "//div[@class='price']", "hrefs": "//a/@href"}


def page_xpath_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields by path: joined h1 texts, the first price div's text, resolved a/@href values."""
    found = H.page_fields(_read(spark, root, "fetched_pages"), PAGE_FIELDS, links=("hrefs",))
    joined = lambda name: F.when(F.size(name) > 0, F.array_join(name, "\n"))
    return found.withColumn("heading", F.filter("heading", lambda t: t != "")).select(
        "response_id", joined("heading").alias("heading"), F.try_element_at("price", F.lit(1)).alias("price"), joined("hrefs").alias("hrefs"))


def content_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw page bytes as one line of UTF-8 text (CR and LF become spaces) with their segment."""
    pages = _read(spark, root, "fetched_pages").filter(F.col("content").isNotNull())
    return pages.select("response_id", "segment",
                        F.translate(F.make_valid_utf8(F.col("content").cast("string")), "\r\n", "  ").alias("text"))


# Text URL candidates: a letter run, '://', then ASCII characters other than white space.
TEXT_URL = r"[A-Za-z]+://[^\s\x{80}-\x{10FFFF}]*"


def text_links(spark: SparkSession, root: str) -> DataFrame:
    """URLs in record bodies, canonical, malformed ones dropped, repeats kept with their rank."""
    recs = _read(spark, root, "index_records")
    found = F.filter(F.transform(F.regexp_extract_all("body", F.lit(TEXT_URL), 0), lambda u: canon_url(u)),
                     lambda u: u.isNotNull())
    return recs.select("record_key", "updated_at", F.posexplode(found).alias("pos", "url")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def host_link_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Triangles of hosts joined pairwise by links between archived pages."""
    pages = _read(spark, root, "fetched_pages")
    links = links_of(H.parse_pages(pages))
    src = pages.select("response_id", url_host("url").alias("a"))
    edges = links.join(src, "response_id").select("a", url_host("url").alias("b"))
    return find_triangles(edges)


# ----------------------------------------------------------------------------------------
# Crawl steps that need page links.

def run_parsers(pages: DataFrame, out: str, parsers: dict[str, RecordParser] | None = None) -> DataFrame:
    """Typed records of the pages, by their parsers, written to one table per record type under `out`.

    A run without any records leaves no table, and reads back as no rows.
    """
    sinks.write_routed(H.typed_records(pages, PARSERS if parsers is None else parsers), "record_type", out)
    return pages.sparkSession.read.schema(H.RECORD_SCHEMA).parquet(out)


def scrape_typed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of archived articles, products and news lists: one row per field of a record."""
    return run_parsers(_read(spark, root, "fetched_pages"), work_dir(spark, "scrape_typed_records"))


def parse_segment(pages: DataFrame, out: str | None = None) -> DataFrame:
    """Outlink candidates of successful pages, inheriting each page's crawl hints."""
    ok = pages.filter(F.col("http_code") == 200)
    if out is not None:
        run_parsers(ok, f"{out}/records")
    return K.links_to_frontier(links_of(H.parse_pages(ok)), ok)


def crawl_parse(spark: SparkSession, root: str) -> DataFrame:
    """Frontier candidates from the outlinks of successful archived pages."""
    out = work_dir(spark, "crawl_parse")
    parse_segment(_read(spark, root, "fetched_pages"), out).write.parquet(f"{out}/crawl_parse")
    return spark.read.parquet(f"{out}/crawl_parse")


def crawl_update(spark: SparkSession, root: str) -> DataFrame:
    """Next crawl state from the stored state, this round's fetch results and the parsed links,
    installed as a new version."""
    out = work_dir(spark, "crawl_update")
    stored = K.normalize_db(_read(spark, root, "crawl_db")).drop("raw_url")
    results = _fetch_round(spark, root, out)
    links = parse_segment(_read(spark, root, "fetched_pages"))
    store = CrawlStore(spark, f"{out}/crawl_db")
    store.install(K.update_db(stored, results, links, NOW))
    return store.read().select("url", "status", "fetch_time", "retries", "score", "leased_at")


def crawl(spark: SparkSession, db: DataFrame, seeds: DataFrame, responses: DataFrame, now: dt.datetime,
          out: str, max_rounds: int | None = None) -> DataFrame:
    """Inject, then select -> fetch -> parse -> update until nothing is selected.

    Every round's state is written under out/rounds/NNNN with a DONE marker after it; a rerun
    with the same `out` resumes after the last completed round. Segments, fetch results and
    parse output are kept per round.
    """
    rounds = f"{out}/rounds"
    done = [n for n in fs.list_names(spark, rounds) if fs.exists(spark, f"{rounds}/{n}/DONE")]
    if done:
        k = int(max(done))
    else:
        k = 0
        start = K.inject(K.normalize_db(db).drop("raw_url"), seeds, now)
        start.write.mode("overwrite").parquet(f"{rounds}/0000/state")
        fs.touch(spark, f"{rounds}/0000/DONE")
    state = spark.read.parquet(f"{rounds}/{k:04d}/state")
    while max_rounds is None or k < max_rounds:
        frontier = K.select_frontier(state, now)
        if frontier.limit(1).count() == 0:
            break
        k += 1
        here = f"{rounds}/{k:04d}"
        K.assign_segments(frontier.select("url"), SEED).write.mode("overwrite").parquet(f"{here}/crawl_generate")
        listed = spark.read.parquet(f"{here}/crawl_generate")
        leased = K.lease(state, listed, now)
        K.fetch(listed, responses, state, now).write.mode("overwrite").parquet(f"{here}/crawl_fetch")
        results = spark.read.parquet(f"{here}/crawl_fetch")
        fetched = responses.join(results.filter(F.col("status") == "fetch_success").select("response_id"),
                                 "response_id", "left_semi")
        parse_segment(fetched).write.mode("overwrite").parquet(f"{here}/crawl_parse")
        links = spark.read.parquet(f"{here}/crawl_parse")
        K.update_db(leased, results, links, now).write.mode("overwrite").parquet(f"{here}/state")
        fs.touch(spark, f"{here}/DONE")
        state = spark.read.parquet(f"{here}/state")
    return state


def crawl_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The whole crawl from the listed seeds over the archive; final status of every URL."""
    out = work_dir(spark, "crawl_rounds")
    seeds = K.parse_seeds(_read(spark, root, "inject_lines"))
    final = crawl(spark, _read(spark, root, "crawl_db"), seeds, _read(spark, root, "fetched_pages"), NOW, out)
    return final.select("url", "status")


def fetch_and_parse_fused(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the frontier and parse it in the same pass; links of pages whose crawl hints say
    `fetch_right_now=true` are fetched in the same round, and so on until no such link
    is left, skipping URLs already visited this round. One row per fetched URL
    with its hop depth (0 for the frontier)."""
    pages = _read(spark, root, "fetched_pages").unionByName(_read(spark, root, "instant_pages"))
    db = K.normalize_db(_read(spark, root, "crawl_db")).drop("raw_url")
    out = work_dir(spark, "fetch_and_parse_fused")
    frontier = K.select_frontier(_read(spark, root, "crawl_db"), NOW).select(canon_url("url").alias("url")) \
        .filter(F.col("url").isNotNull()).distinct()
    level = K.fetch(frontier, pages, db, NOW).withColumn("depth", F.lit(0))
    level.write.parquet(f"{out}/depth=0")
    visited = spark.read.parquet(f"{out}/depth=0").select("url")
    depth = 0
    while True:
        cur = spark.read.parquet(f"{out}/depth={depth}")
        ok = pages.join(cur.filter(F.col("status") == "fetch_success").select("response_id").hint("merge"), "response_id", "left_semi")
        flagged = ok.filter(F.lower(F.col("extend")["fetch_right_now"]) == "true")
        nxt = parse_segment(flagged).select("url").distinct().join(visited.hint("merge"), "url", "left_anti")
        if nxt.limit(1).count() == 0:
            break
        depth += 1
        K.fetch(nxt, pages, db, NOW).withColumn("depth", F.lit(depth)).write.parquet(f"{out}/depth={depth}")
        visited = visited.unionByName(spark.read.parquet(f"{out}/depth={depth}").select("url"))
    result = spark.read.parquet(out)
    return result.select("url", "status", "fetch_time", "http_code", "depth")
