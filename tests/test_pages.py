import datetime as dt
import gzip
import itertools
import random
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from driftnet.operators import html as H
from driftnet.operators.graph import find_triangles
from driftnet.plans import pages as P
from urlref import canon, host_of

PAGE_SCHEMA = ("response_id long, url string, segment string, fetched_at timestamp, http_code int, "
               "headers map<string,array<string>>, content binary, extend map<string,string>")

# Made-up pages for the test, with the markup troubles archived pages have.
PAGE1 = b"""<html><head><title> Hello &amp;
 World </title><meta name="Description" content="first"><meta name="description" content="second">
<meta name="robots" content="NOARCHIVE, noindex"><meta http-equiv="Pragma" content="no-cache">
<meta http-equiv="refresh" content="5; url=/next.html"><base href="http://base.test/dir/page;sid=7">
<script>var s = "</p><a href='/no'>";</script><style>p {}</style></head>
<body><!-- <a href="/comment"> --><h1> Top </h1><p>Para&nbsp;one
   two</p><a href="rel.html">  Rel  <b>link</b> </a><a href="/abs" rel="NoFollow">skip</a>
<a href="">empty</a><a href="javascript:void(0)">js</a><a href="mailto:x@y.test">m</a>
<form action="/search" method="GET"></form><form action="/post" method="Post"></form>
<img src="img.png"><iframe src="http://Other.TEST:80/frame#x"></iframe><a href="rel.html">again</a>
<div class="price"> 12.50 <span>EUR</span> </div><h1></h1><h1>Second</h1>
<a href="HTTP://other.test/a/../b">Other</a></body></html>"""

PAGE2 = b"""<html><head><meta name="robots" content="none"></head><body><a href="/x">x</a></body></html>"""


def _pages(spark, rows):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(i, u, "20260301-01", base, 200, h, c, {}) for i, (u, h, c) in enumerate(rows, 1)]
    return spark.createDataFrame(data, PAGE_SCHEMA)


def test_walk_of_a_troubled_page(spark):
    pages = _pages(spark, [("http://site.test/p", {"Content-Type": ["text/html"]}, PAGE1),
                           ("http://site.test/q", {}, PAGE2)])
    parsed = {r.response_id: r for r in H.parse_pages(pages).collect()}
    p = parsed[1]
    assert p.title == "Hello & World"
    assert p.text.startswith("Hello & World Top Para\xa0one two Rel link")
    assert "no" not in p.text.split() and "comment" not in p.text
    assert (p.noindex, p.nofollow, p.noarchive, p.no_cache) == (True, False, True, True)
    assert (p.refresh_s, p.refresh_url) == (5, "http://site.test/next.html")
    assert p.base_url == "http://base.test/dir/page;sid=7" and p.description == "second"
    fields = {r.response_id: r for r in H.page_fields(pages, P.PAGE_FIELDS, ("hrefs",)).collect()}
    assert fields[1].heading == ["Top", "", "Second"] and fields[1].price == ["12.50 EUR"]
    assert fields[1].hrefs[:2] == ["http://site.test/rel.html", "http://site.test/abs"] and fields[2].price == []
    links = {r.url: r.anchor for r in P.links_of(H.parse_pages(pages)).filter("response_id = 1").collect()}
    assert links == {
        "http://base.test/dir/rel.html;sid=7": "Rel link",
        "http://base.test/search;sid=7": "",
        "http://base.test/dir/img.png;sid=7": "",
        "http://other.test/frame": "",
        "http://other.test/b": "Other",
    }
    assert parsed[2].nofollow and parsed[2].noindex
    assert P.links_of(H.parse_pages(pages)).filter("response_id = 2").count() == 0


# Links, bases and refresh values that are broken on purpose.
BROKEN = [b'<a href="http://[x">bad</a><a href="/ok">ok</a>', b'<base href="http://[::1"><a href="ok">ok</a>',
          b'<meta http-equiv="refresh" content="5; url=http://[x"><a href="/ok">ok</a>',
          b'<meta http-equiv=refresh content="' + b"9" * 5000 + b'; url=/next"><a href="/ok">ok</a>',
          b'<meta http-equiv=refresh content="' + b"0" * 5000 + b'7"><a href="/ok">ok</a><a href="x', b"<", b"\x00<a href>\xff</a></a></b>"]


def test_broken_markup_stops_no_page(spark):
    rng = random.Random(3)
    bits = [b"<a href=", b"<base href='http://[", b"</", b">", b"'", b'"', b"<!--", b"-->", b"<![CDATA[", b"&#x", b"&#99999999;", b"http://[", b"]", b"<script>", b"<meta http-equiv=refresh content=", b"=", b"\x80", b"<h1", b" "]
    noise = [b"".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400)]
    pages = _pages(spark, [("http://site.test/p", {}, c) for c in [*BROKEN, *noise]] + [("http://[broken", {}, BROKEN[0]), (None, {}, BROKEN[0])])
    parsed = {r.response_id: r for r in H.parse_pages(pages).collect()}
    assert len(parsed) == pages.count() == H.page_fields(pages, P.PAGE_FIELDS, ("hrefs",)).count()
    for i in range(1, 6):
        assert [x.url for x in parsed[i].links] == ["http://site.test/ok"], i
    assert (parsed[3].refresh_s, parsed[3].refresh_url) == (5, None)
    assert (parsed[4].refresh_s, parsed[4].refresh_url) == (None, "http://site.test/next")
    assert parsed[5].refresh_s == 7 and parsed[2].base_url == "http://[::1"
    assert P.links_of(H.parse_pages(pages)).count() >= 5


class Elements(HTMLParser):
    """Plain lists of the texts directly inside h1, a and price elements, and of descriptions."""

    def __init__(self, html):
        super().__init__()
        self.open, self.pieces, self.last = [], {"h1": [], "a": [], "price": [], "description": []}, None
        self.feed(html)
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()

    def handle_starttag(self, tag, attrs):
        self.last = None
        if tag == "meta" and dict(attrs).get("name") == "description" and "content" in dict(attrs):
            self.pieces["description"].append(dict(attrs)["content"])
        if tag not in H.VOID:
            self.open.append((tag, "price" if tag == "div" and dict(attrs).get("class") == "price" else tag))

    def handle_endtag(self, tag):
        self.last = None
        if tag in [t for t, _ in self.open]:
            while self.open.pop()[0] != tag:
                pass

    def handle_comment(self, data):
        self.last = None

    def handle_data(self, data):
        kind = self.open[-1][1] if self.open else None
        if kind in self.pieces:
            if self.last is None:
                self.pieces[kind].append("")
            self.pieces[kind][-1] += data
            self.last = kind


def test_typed_records_against_python(spark, sf001):
    want = set()
    for r in pq.read_table(f"{sf001}/fetched_pages.parquet").to_pylist():
        kind = dict(r["extend"] or {}).get("parse_class")
        if r["http_code"] != 200 or r["content"] is None or kind not in ("article", "product", "news_list"):
            continue
        body = H.inflate(r["content"])
        pieces = {k: [t.strip() for t in v if t.strip()] for k, v in Elements(H.decode(body, H.detect_charset(r["headers"], body))).pieces.items()}
        if kind == "news_list":
            want |= {(r["response_id"], i, "headline", "news", t) for i, t in enumerate(pieces["a"], 1)}
        else:
            fields = {"title": "h1", "summary": "description"} if kind == "article" else {"name": "h1", "price": "price"}
            want |= {(r["response_id"], 1, f, kind, "\n".join(pieces[p])) for f, p in fields.items() if pieces[p]}
    got = P.scrape_typed_records(spark, sf001).select("response_id", "pos", "field", "record_type", "value").collect()
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_decoding_charsets_and_gzip(spark):
    zh = "中文页面".encode("gb18030")
    rows = [
        ("http://a.test/", {"content-type": ["text/html; charset=GBK"]}, gzip.compress(b"<p>" + zh + b"</p>")),
        ("http://b.test/", {}, b'<meta http-equiv="Content-Type" content="text/html; charset=ISO-8859-1"><p>caf\xe9 \x80</p>'),
        ("http://c.test/", {}, b'<meta charset="euc-kr"><p>\xc7\xd1</p>'),
        ("http://d.test/", {}, b"\x1f\x8bnot gzip at all"),
        ("http://e.test/", {}, b"plain \xff text"),
    ]
    got = {r.response_id: (r.charset, r.text) for r in H.decode_pages(_pages(spark, rows)).collect()}
    assert got[1] == ("gb18030", "<p>中文页面</p>")
    assert got[2][0] == "windows-1252" and "café €" in got[2][1]
    assert got[3] == ("windows-949", '<meta charset="euc-kr"><p>한</p>')
    assert got[4][1].endswith("not gzip at all")
    assert got[5] == ("utf-8", "plain � text")


def test_gzip_bodies_with_several_members():
    first, second = b"<p>one</p>" * 9000, bytes(random.Random(1).randbytes(50000))
    both = gzip.compress(first) + gzip.compress(second)
    assert H.inflate(both) == first + second
    assert H.inflate(gzip.compress(first) + b"\0" * 5 + gzip.compress(b"")  + gzip.compress(second)) == first + second
    assert H.inflate(gzip.compress(first) + b"\x1f\x8bnot gzip") == first
    assert len(H.inflate(gzip.compress(b"a" * 1_500_000) * 2)) == H.MAX_INFLATED


def test_triangles_equal_brute_force(spark):
    rnd = random.Random(7)
    nodes = [f"h{i}" for i in range(14)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)] + [("hub", n) for n in nodes]
    df = spark.createDataFrame(edges + [(b, a) for a, b in edges[:10]], "a string, b string")
    und = {frozenset(e) for e in edges if e[0] != e[1]}
    allv = sorted({v for e in und for v in e})
    want = {t for t in itertools.combinations(allv, 3)
            if all(frozenset(p) in und for p in itertools.combinations(t, 2))}
    got = {(r.a, r.b, r.c) for r in find_triangles(df).collect()}
    assert got == want


def test_text_links_against_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/index_records.parquet").to_pylist()
    want = set()
    for r in rows:
        found = [canon(u) for u in re.findall(r"[A-Za-z]+://[^ \t\n\x0b\f\r\x80-\U0010ffff]*", r["body"] or "")]
        for i, u in enumerate([u for u in found if u is not None], 1):
            want.add((r["record_key"], r["updated_at"].replace(tzinfo=None), i, u))
    got = {(r.record_key, r.updated_at, r.pos, r.url) for r in P.text_links(spark, sf001).collect()}
    assert got == want


def test_content_as_text(spark, sf001):
    rows = pq.read_table(f"{sf001}/fetched_pages.parquet").to_pylist()
    got = {r.response_id: r for r in P.content_as_text(spark, sf001).collect()}
    want = {r["response_id"]: r for r in rows if r["content"] is not None}
    assert set(got) == set(want)
    for rid, r in want.items():
        text = r["content"].decode("utf-8", errors="replace").replace("\r", " ").replace("\n", " ")
        assert got[rid].text.replace("�", "") == text.replace("�", "")
        assert got[rid].segment == r["segment"]


def test_page_jobs_run_on_archive(spark, sf001):
    rows = pq.read_table(f"{sf001}/fetched_pages.parquet").to_pylist()
    ok = {r["response_id"] for r in rows if r["http_code"] == 200 and r["content"] is not None}
    for fn in (P.decode_pages, P.page_text, P.page_meta, P.page_xpath_fields):
        assert {r.response_id for r in fn(spark, sf001).collect()} == ok
    links = P.page_links(spark, sf001).collect()
    assert links and len({(r.response_id, r.url) for r in links}) == len(links)
    assert all(canon(r.url) == r.url for r in links)


def test_crawl_rounds_equal_reachability(spark, sf001):
    got = {r.url: r.status for r in P.crawl_rounds(spark, sf001).collect()}
    db = pq.read_table(f"{sf001}/crawl_db.parquet").to_pylist()
    pages = pq.read_table(f"{sf001}/fetched_pages.parquet").to_pylist()
    state = {}
    for r in db:
        c = canon(r["url"])
        if c and (c not in state or (r["fetch_time"], r["url"]) > state[c][0]):
            state[c] = ((r["fetch_time"], r["url"]), r["status"], r["leased_at"])
    now = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    status = {c: (s, la) for c, (_, s, la) in state.items()}
    for line in pq.read_table(f"{sf001}/inject_lines.parquet").to_pylist():
        c = canon(line["line"].split("\t")[0])
        if c and c not in status:
            status[c] = ("db_unfetched", None)
    resp = {}
    for p in pages:
        c = canon(p["url"])
        if c and (c not in resp or (p["fetched_at"], p["response_id"]) > (resp[c]["fetched_at"], resp[c]["response_id"])):
            resp[c] = p
    link_rows = P.page_links(spark, sf001).collect()
    out_links = {}
    for r in link_rows:
        out_links.setdefault(r.response_id, set()).add(r.url)
    frontier = [u for u, (s, la) in status.items()
                if s not in ("db_fetched", "db_gone") and (la is None or la + dt.timedelta(days=7) <= now)]
    final = {u: s for u, (s, _) in status.items()}
    seen = set(frontier)
    while frontier:
        nxt = []
        for u in frontier:
            p = resp.get(u)
            ok = p is not None and p["http_code"] == 200
            final[u] = "db_fetched" if ok else "db_gone"
            if ok and p["content"] is not None:
                for t in out_links.get(p["response_id"], ()):
                    if t not in final:
                        final[t] = "db_unfetched"
                    la = status.get(t, (None, None))[1]
                    leased = la is not None and la + dt.timedelta(days=7) > now
                    if t not in seen and final[t] not in ("db_fetched", "db_gone") and not leased:
                        seen.add(t)
                        nxt.append(t)
        frontier = nxt
    assert got == final
