import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from driftnet.functions.urls import canon_url
from driftnet.operators import crawl as K
from driftnet.plans import crawl as P
from urlref import canon, host_of

CASES = [
    (P.select_frontier, P.SELECT_FRONTIER_SQL),
    (P.select_frontier_by_type, P.SELECT_FRONTIER_BY_TYPE_SQL),
    (P.reschedule_fixed, P.RESCHEDULE_FIXED_SQL),
    (P.reschedule_failed, P.RESCHEDULE_FAILED_SQL),
    (P.select_due, P.SELECT_DUE_SQL),
    (P.url_suffix_match, P.URL_SUFFIX_SQL),
    (P.attach_domains, P.ATTACH_DOMAINS_SQL),
    (P.crawl_log_tables, P.CRAWL_LOG_TABLES_SQL),
    (P.latest_status_lookup, P.LATEST_STATUS_LOOKUP_SQL),
    (P.filter_unseen_urls, P.FILTER_UNSEEN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_crawl_job_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


ODD_URLS = [
    "HTTP://Example.TEST:80/a/b/../c#frag", "  https://x.test:443  ", "http://x.test/a//b/./c/../../d",
    "http://x.test/../../a", "ftp://F.test:21/x/", "mailto:a@b.test", "javascript:void(0)", "http:///path",
    "http://x.test?q=1//2", "HTTPS://X.TEST:8443/a/%zz/..//b?x#y", "Custom://Host.Test/A/../B", "ht!tp:/broken",
    "http://x.test/a/../../../b/..", "http://x.test/.../../x", "http://x.test/a/..b/../c", None, "",
]


def test_canon_matches_python_rules(spark, sf001):
    urls = [r["url"] for r in pq.read_table(f"{sf001}/crawl_db.parquet").to_pylist()] + ODD_URLS
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = dict(df.select("u", canon_url(F.col("u")).alias("c")).collect())
    for u in urls:
        assert got[u] == canon(u), u
    again = dict(df.select(canon_url(F.col("u")).alias("c")).filter("c is not null")
                 .select("c", canon_url(F.col("c"))).collect())
    assert all(a == b for a, b in again.items())


def test_normalize_keeps_latest_spelling(spark, sf001):
    rows = pq.read_table(f"{sf001}/crawl_db.parquet").to_pylist()
    want = {}
    for r in rows:
        c = canon(r["url"])
        if c is None:
            continue
        key = (r["fetch_time"], r["url"])
        if c not in want or key > want[c][0]:
            want[c] = (key, r["url"], r["status"])
    got = {r.url: r for r in P.normalize_crawl_urls(spark, sf001).collect()}
    assert set(got) == set(want)
    for c, (_, raw, status) in want.items():
        assert got[c].raw_url == raw and got[c].status == status


def _seed_rows(lines):
    out = {}
    for r in lines:
        parts = r["line"].split("\t")
        url = parts[0].strip("".join(chr(i) for i in range(33)))
        if url == "":
            continue
        ext, meta = {}, {}
        for p in parts[1:]:
            if "=" not in p:
                continue
            k, v = p.split("=", 1)
            (ext if k == "parse_class" else meta)[k] = v
        out[r["line_id"]] = (url, ext, meta)
    return out


def test_parse_inject_lines_against_python(spark, sf001):
    lines = pq.read_table(f"{sf001}/inject_lines.parquet").to_pylist()
    want = _seed_rows(lines)
    got = {r.line_id: (r.url, dict(r.extend), dict(r.metadata)) for r in P.parse_inject_lines(spark, sf001).collect()}
    assert got == want


def test_inject_against_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/crawl_db.parquet").to_pylist()
    stored = {canon(r["url"]) for r in rows} - {None}
    seeds = {}
    for lid, (url, ext, meta) in sorted(_seed_rows(pq.read_table(f"{sf001}/inject_lines.parquet").to_pylist()).items()):
        c = canon(url)
        if c is not None and c not in seeds:
            seeds[c] = (ext, meta)
    got = {r.url: r for r in P.crawl_inject(spark, sf001).collect()}
    assert set(got) == stored | set(seeds)
    for c, (ext, meta) in seeds.items():
        if c not in stored:
            assert got[c].status == "db_unfetched" and got[c].score == 1.0 and got[c].fetch_interval == 2592000
            assert dict(got[c].extend) == ext and dict(got[c].metadata) == meta


def test_generate_laws(spark, sf001):
    got = P.crawl_generate(spark, sf001).collect()
    frontier = {r.url for r in P.select_frontier(spark, sf001).collect()}
    assert sorted(r.url for r in got) == sorted(frontier)
    n = len(got)
    segs = {}
    for r in got:
        segs.setdefault(r.segment, []).append(r.fetcher)
    assert sorted(segs) == list(range(1, -(-n // 1000) + 1))
    for s, fetchers in segs.items():
        if s < max(segs):
            assert len(fetchers) == 1000
        sizes = [fetchers.count(i) for i in range(4)]
        assert max(sizes) - min(sizes) <= 1 and set(fetchers) <= {0, 1, 2, 3}
    again = {r.url: (r.segment, r.fetcher) for r in P.crawl_generate(spark, sf001).collect()}
    assert again == {r.url: (r.segment, r.fetcher) for r in got}


def test_host_slots_against_python(spark, sf001):
    frontier = sorted(r.url for r in P.select_frontier(spark, sf001).collect())
    want, seen = {}, {}
    for u in frontier:
        h = host_of(u)
        want[u] = (h, seen.get(h, 0))
        seen[h] = seen.get(h, 0) + 1
    got = {r.url: (r.host, r.start_offset_s) for r in P.host_politeness_slots(spark, sf001).collect()}
    assert got == want


def test_fetch_against_python(spark, sf001):
    now = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    db = pq.read_table(f"{sf001}/crawl_db.parquet").to_pylist()
    kept = {}
    for r in db:
        c = canon(r["url"])
        if c is not None and (c not in kept or (r["fetch_time"], r["url"]) > (kept[c]["fetch_time"], kept[c]["url"])):
            kept[c] = r
    listed = {canon(u) for u in (r.url for r in P.select_frontier(spark, sf001).collect())} - {None}
    resp = {}
    for p in pq.read_table(f"{sf001}/fetched_pages.parquet").to_pylist():
        c = canon(p["url"])
        if c is not None and (c not in resp or (p["fetched_at"], p["response_id"]) > (resp[c]["fetched_at"], resp[c]["response_id"])):
            resp[c] = p
    got = {r.url: r for r in P.crawl_fetch(spark, sf001).collect()}
    assert set(got) == listed
    for u in listed:
        p = resp.get(u)
        assert got[u].status == ("fetch_success" if p and p["http_code"] == 200 else "fetch_retry")
        assert got[u].fetch_time.replace(tzinfo=dt.timezone.utc) == (p["fetched_at"] if p else now)
        assert got[u].retries == kept[u]["retries"]


def test_a_segment_is_written_by_one_task(spark, tmp_path):
    made_up = spark.range(2500).selectExpr("concat('http://a.test/', id) as url", "'db_unfetched' as status", "cast(id as timestamp) as fetch_time")
    made_up.write.parquet(f"{tmp_path}/crawl_db.parquet")
    made_up.limit(9).selectExpr("url", "1L as response_id", "200 as http_code").write.parquet(f"{tmp_path}/fetched_pages.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert P._fetch_round(spark, str(tmp_path), f"{tmp_path}/out").count() == 2500
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [len(list(p.glob("*.parquet"))) for p in (tmp_path / "out/crawl_fetch").glob("round_segment=*")] == [1, 1, 1]


def test_fetching_sends_no_table_to_every_task(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    db = K.normalize_db(read("crawl_db"))
    found = K.fetch(db.select("url"), read("fetched_pages"), db, P.NOW)
    assert found.count() == db.count()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
