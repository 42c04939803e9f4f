"""Page decoding and HTML extraction, one pass per page.

Byte decoding and the HTML walk are the only per-row Python here; they run inside
`mapInPandas` on Arrow batches, so Spark still partitions and schedules the pages. Everything
after the walk (canonical URLs, de-duplication, joins) is back in Spark expressions.
"""

from __future__ import annotations

import re
import zlib
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit, urlunsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.operators.fields import FieldPath, FieldWalk, RecordParser

MAX_INFLATED = 2_000_000
INFLATE_STEP = 1 << 14
META_SCAN_BYTES = 2_000
# Declared charset names replaced by the encoding actually used for them.
CHARSET_ALIASES = {"iso-8859-1": "windows-1252", "gbk": "gb18030", "euc-cn": "gb18030", "euc-kr": "windows-949"}
_PY_CODECS = {"windows-949": "cp949"}
_WS = re.compile(r"[ \t\r\n\f]+")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:\-]+)", re.I)
_META_CT = re.compile(rb"<meta[^>]+http-equiv\s*=\s*[\"']?content-type[^>]*>", re.I)
_META_CS = re.compile(rb"<meta[^>]+charset\s*=\s*[\"']?([A-Za-z0-9_.:\-]+)", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def collapse(text: str) -> str:
    return _WS.sub(" ", text).strip(" ")


def jtrim(text: str) -> str:
    return text.strip("".join(chr(i) for i in range(33)))


def inflate(raw: bytes) -> bytes:
    """gzip bodies (magic 1f 8b), all members, inflated best-effort up to MAX_INFLATED bytes.

    Raw when the first member fails; a later one that fails ends the body.
    """
    out, at, members = bytearray(), 0, 0
    try:
        while len(out) < MAX_INFLATED and raw.startswith(b"\x1f\x8b", at):
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            while len(out) < MAX_INFLATED and at < len(raw) and not d.eof:
                step = raw[at:at + INFLATE_STEP]
                out += d.decompress(step, MAX_INFLATED - len(out))
                at += len(step) - len(d.unused_data)
            members += 1
            while raw.startswith(b"\0", at):  # members may be padded
                at += 1
    except zlib.error:
        if not members:
            return raw
    return bytes(out) or raw


def header_values(headers, name: str) -> list[str]:
    out = []
    if headers is None:
        return out
    for k, vals in (headers.items() if isinstance(headers, dict) else headers):
        if k is not None and k.lower() == name.lower():
            out += [v for v in (vals if vals is not None else []) if v is not None]
    return out


def detect_charset(headers, body: bytes) -> str:
    """Header Content-Type charset, else a <meta> declaration in the first bytes, else utf-8."""
    name = None
    for v in header_values(headers, "content-type"):
        m = _CHARSET.search(v)
        if m:
            name = m.group(1)
            break
    if name is None:
        head = body[:META_SCAN_BYTES]
        m = _META_CT.search(head)
        if m:
            c = _CHARSET.search(m.group(0).decode("latin-1"))
            name = c.group(1) if c else None
        if name is None:
            m = _META_CS.search(head)
            name = m.group(1).decode("latin-1") if m else None
    name = (name or "utf-8").lower()
    return CHARSET_ALIASES.get(name, name)


def decode(body: bytes, charset: str) -> str:
    try:
        return body.decode(_PY_CODECS.get(charset, charset), errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


_CUT_TAG = re.compile(r"<[A-Za-z/!?]")


class PageWalker(HTMLParser):
    """Collects text, title, head metadata, links and the values of paths in one walk."""

    def __init__(self, paths: list[FieldPath] | None = None):
        super().__init__(convert_charrefs=True)
        self.fields = FieldWalk(paths) if paths else None
        self.texts: list[str] = []
        self.title: str | None = None
        self._title_buf: list[str] | None = None
        self.in_head = True
        self.meta_name: dict[str, str] = {}
        self.meta_equiv: dict[str, str] = {}
        self.base: str | None = None
        self.head_base: str | None = None  # page metadata counts in the head only
        self.links: list[tuple[str, str, int | None]] = []  # (kind, href, anchor index)
        self.anchors: list[list[str]] = []
        self._stack: list[tuple[str, int | None]] = []  # open elements, with the anchor that takes their text
        self._skip = 0

    def walk(self, html: str) -> None:
        """Read a whole page. A tag that the page's end cuts off is neither element nor text."""
        self.feed(html)
        if not _CUT_TAG.match(self.rawdata):
            self.close()

    def _pop(self, tag):
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                del self._stack[i:]
                if self.fields:
                    self.fields.end(i)
                return

    def handle_comment(self, data):
        if self.fields:
            self.fields.flush()

    def handle_starttag(self, tag, attrs):
        a = {k.lower(): (v if v is not None else "") for k, v in attrs}
        if tag == "body":
            self.in_head = False
        if tag in ("script", "style"):
            self._skip += 1
        if tag == "title" and self.title is None and self.in_head and self._title_buf is None:
            self._title_buf = []
        if tag == "meta" and self.in_head:
            if "name" in a:
                self.meta_name[a["name"].lower()] = a.get("content", "")
            if "http-equiv" in a:
                self.meta_equiv[a["http-equiv"].lower()] = a.get("content", "")
        if tag == "base" and "href" in a:
            self.base = self.base if self.base is not None else a["href"]
            if self.in_head and self.head_base is None:
                self.head_base = a["href"]
        idx = None
        if tag in ("a", "area", "link") and "href" in a:
            rel = a.get("rel", "").lower().split()
            if not (tag == "a" and "nofollow" in rel):
                if tag == "a":
                    idx = len(self.anchors)
                    self.anchors.append([])
                self.links.append((tag, a["href"], idx))
        elif tag == "form" and "action" in a and a.get("method", "").lower() != "post":
            self.links.append((tag, a["action"], None))
        elif tag in ("frame", "iframe", "script", "img") and "src" in a:
            self.links.append((tag, a["src"], None))
        if self.fields:
            self.fields.start(tag, a, tag in VOID)
        if tag not in VOID:
            self._stack.append((tag, idx))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self._skip:
            self._skip -= 1
        if tag == "head":
            self.in_head = False
        if tag == "title" and self._title_buf is not None:
            self.title = collapse("".join(self._title_buf))
            self._title_buf = None
        self._pop(tag)

    def handle_data(self, data):
        if self._skip:
            return
        t = collapse(data)
        if t:
            self.texts.append(t)
        if self._title_buf is not None:
            self._title_buf.append(data)
        if self.fields:
            self.fields.add_text(data)
        for _, idx in self._stack:
            if idx is not None:
                self.anchors[idx].append(data)


def resolve(base: str, ref: str) -> str | None:
    """A reference resolved against the base; null if either is malformed."""
    try:
        return urljoin(base, jtrim(ref))
    except ValueError:
        return None


def _params_of_last_segment(url: str) -> str:
    path = urlsplit(url).path
    last = path.rsplit("/", 1)[-1]
    return last[last.index(";"):] if ";" in last else ""


def resolve_link(base: str, href: str) -> str | None:
    """Resolve against the base; a relative link without ';' parameters inherits the base's."""
    href = jtrim(href)
    try:
        out = urljoin(base, href)
        params = _params_of_last_segment(base)
        if params and not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", href) and ";" not in href and href \
                and not href.startswith(("#", "?")):
            s = urlsplit(out)
            out = urlunsplit((s.scheme, s.netloc, s.path + params, s.query, s.fragment))
        return out
    except ValueError:
        return None


_REFRESH = re.compile(r"\s*0*(\d+)\s*(?:[;,]\s*(?:url\s*=\s*)?['\"]?([^'\"]*)['\"]?)?", re.I)


def refresh_of(value: str | None, url: str) -> tuple[int | None, str | None]:
    """Seconds and target of a refresh value; the seconds are null where they exceed 32 bits."""
    m = _REFRESH.match(value or "")
    if not m:
        return None, None
    seconds = int(m[1]) if len(m[1]) <= 10 else 1 << 31
    target = jtrim(m[2] or "")
    return seconds if seconds < 1 << 31 else None, resolve(url, target) if target else None


def walk_page(headers, content: bytes, paths: list[FieldPath] | None = None) -> tuple[str, str, PageWalker]:
    """Charset, decoded text and walked markup of a page's bytes."""
    body = inflate(content)
    charset = detect_charset(headers, body)
    html = decode(body, charset)
    w = PageWalker(paths)
    try:
        w.walk(html)
    except Exception:  # a page the walker cannot finish keeps what was collected
        pass
    if w._title_buf is not None and w.title is None:
        w.title = collapse("".join(w._title_buf))
    return charset, html, w


def analyze_page(url: str, headers, content: bytes, paths: list[FieldPath] | None = None) -> dict:
    """Everything that a page's markup tells. Links, bases and refresh targets that are malformed count as absent."""
    url = jtrim(url or "")
    charset, _, w = walk_page(headers, content, paths)
    robots = {t for t in re.split(r"[\s,]+", w.meta_name.get("robots", "").lower()) if t}
    nofollow = "nofollow" in robots or "none" in robots
    refresh_s, refresh_url = refresh_of(w.meta_equiv.get("refresh"), url)
    base = (resolve(url, w.base) if w.base else None) or url
    links = []
    if not nofollow:
        for pos, (_, href, idx) in enumerate(w.links):
            resolved = resolve_link(base, href) if jtrim(href) else None
            if resolved is not None:
                anchor = collapse("".join(w.anchors[idx])) if idx is not None else ""
                links.append({"pos": pos, "url": resolved, "anchor": anchor})
    return {
        "charset": charset, "title": w.title, "text": " ".join(w.texts),
        "noindex": "noindex" in robots or "none" in robots, "nofollow": nofollow, "noarchive": "noarchive" in robots,
        "no_cache": w.meta_equiv.get("pragma", "").strip().lower() == "no-cache",
        "refresh_s": refresh_s, "refresh_url": refresh_url, "base_url": w.head_base,
        "description": w.meta_name.get("description"), "links": links,
    }


DECODED_SCHEMA = "response_id long, charset string, text string"
PARSED_SCHEMA = (
    "response_id long, charset string, title string, text string, noindex boolean, nofollow boolean, "
    "noarchive boolean, no_cache boolean, refresh_s int, refresh_url string, base_url string, "
    "description string, links array<struct<pos:int,url:string,anchor:string>>")


def _pages_ok(pages: DataFrame, *more: str) -> DataFrame:
    return pages.filter((F.col("http_code") == 200) & F.col("content").isNotNull()) \
        .select("response_id", "url", "headers", "content", *more)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Successful pages decoded to text: inflated, charset detected and aliased."""
    def run(batches):
        for b in batches:
            bodies = [inflate(bytes(c)) for c in b["content"]]
            charsets = [detect_charset(h, body) for h, body in zip(b["headers"], bodies)]
            yield pd.DataFrame({"response_id": b["response_id"], "charset": charsets,
                                "text": [decode(body, c) for body, c in zip(bodies, charsets)]})
    return _pages_ok(pages).mapInPandas(run, DECODED_SCHEMA)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Successful pages walked once: text, title, head metadata and raw outlinks."""
    cols = [c.split()[0] for c in PARSED_SCHEMA.split(", ")]

    def run(batches):
        for b in batches:
            rows = [{**analyze_page(u, h, bytes(c)), "response_id": i}
                    for i, u, h, c in zip(b["response_id"], b["url"], b["headers"], b["content"])]
            yield pd.DataFrame({k: [r[k] for r in rows] for k in cols})
    return _pages_ok(pages).mapInPandas(run, PARSED_SCHEMA)


def page_fields(pages: DataFrame, paths: dict[str, str], links: tuple[str, ...] = ()) -> DataFrame:
    """response_id and, for each name, what its path finds on a successful page: trimmed values in document order.

    Values of the names in `links` are resolved against the page's url; malformed ones are dropped.
    """
    parsed = [FieldPath.parse(p) for p in paths.values()]

    def run(batches):
        for b in batches:
            rows = []
            for url, headers, content in zip(b["url"], b["headers"], b["content"]):
                values = walk_page(headers, bytes(content), parsed)[2].fields.found()
                resolved = ((resolve(jtrim(url or ""), v) for v in found) if name in links else map(jtrim, found)
                            for name, found in zip(paths, values))
                rows.append([[v for v in found if v is not None] for found in resolved])
            yield pd.DataFrame({"response_id": b["response_id"], **{name: [r[i] for r in rows] for i, name in enumerate(paths)}})
    return _pages_ok(pages).mapInPandas(run, ", ".join(["response_id long", *(f"`{n}` array<string>" for n in paths)]))


RECORD_SCHEMA = "response_id long, record_type string, pos int, field string, value string"


def typed_records(pages: DataFrame, parsers: dict[str, RecordParser]) -> DataFrame:
    """Fields of the records that each successful page's parser finds; its `parse_class` picks the parser.

    One row per field that has text: its non-empty values joined by line ends. pos numbers a page's
    records from 1.
    """
    ready = {name: (p, [FieldPath.parse(path) for path in p.fields.values()]) for name, p in parsers.items()}

    def records(parser: RecordParser, paths: list[FieldPath], headers, content: bytes):
        found = [[t for t in map(jtrim, values) if t] for values in walk_page(headers, content, paths)[2].fields.found()]
        if parser.each:
            return [(pos, name, value) for name, values in zip(parser.fields, found) for pos, value in enumerate(values, 1)]
        return [(1, name, "\n".join(values)) for name, values in zip(parser.fields, found) if values]

    def run(batches):
        for b in batches:
            rows = [(i, ready[c][0].record_type, *r) for i, c, headers, content in zip(b["response_id"], b["parse_class"], b["headers"], b["content"])
                    for r in records(*ready[c], headers, bytes(content))]
            yield pd.DataFrame(rows, columns=["response_id", "record_type", "pos", "field", "value"])

    known = pages.withColumn("parse_class", F.col("extend")["parse_class"]).filter(F.col("parse_class").isin(list(parsers)))
    return _pages_ok(known, "parse_class").mapInPandas(run, RECORD_SCHEMA)
