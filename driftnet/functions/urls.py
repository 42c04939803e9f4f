"""URL column expressions: canonical form, host, registered domain, relative resolution."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)(.*)$"
# Schemes whose host, port, fragment and path get normalized, and their default ports.
DEFAULT_PORTS = {"http": "80", "https": "443", "ftp": "21"}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(s) -> Column:
    """Trim characters up to U+0020 at both ends (spaces, tabs, CR, LF and other controls)."""
    return F.regexp_replace(_c(s), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _dot_fixpoint(path: Column) -> Column:
    """Repeat until stable: '/x/../' -> '/' (x not '..'), leading '/../' -> '/', '//' -> '/'.

    Every pass that changes the text removes at least one '/', so as many passes as there are
    slashes reach the fixpoint exactly; paths without '//' or '/../' skip the loop.
    """
    def one_pass(acc):
        acc = F.regexp_replace(acc, r"/(?!\.\./)[^/]+/\.\./", "/")
        acc = F.regexp_replace(acc, r"^/\.\./", "/")
        return F.regexp_replace(acc, r"//", "/")
    slashes = F.length(path) - F.length(F.regexp_replace(path, "/", ""))
    looped = F.aggregate(F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))), path, lambda acc, _: one_pass(acc))
    return F.when(path.rlike(r"//|/\.\./"), looped).otherwise(path)


def canon_url(url) -> Column:
    """Canonical form of a URL, or null when it has no 'scheme://host'.

    Trim; lower-case the scheme. For http, https and ftp also: lower-case the host, drop the
    default port and the fragment, make an empty path '/', then apply the dot-segment and
    double-slash rules to path and query until stable ('/./' stays). Idempotent.
    """
    u = java_trim(url)
    ok = u.rlike(_URL)
    scheme = F.lower(F.regexp_extract(u, _URL, 1))
    auth = F.regexp_extract(u, _URL, 2)
    rest = F.regexp_extract(u, _URL, 3)
    host = F.lower(F.regexp_extract(auth, r"^(.*?)(?::([0-9]*))?$", 1))
    port = F.regexp_extract(auth, r"^(.*?)(?::([0-9]*))?$", 2)
    default = F.coalesce(*[F.when(scheme == s, F.lit(p)) for s, p in DEFAULT_PORTS.items()])
    port_part = F.when((port == "") | (port == default), F.lit("")).otherwise(F.concat(F.lit(":"), port))
    no_frag = F.regexp_replace(rest, r"(?s)#.*$", "")
    path = F.when((no_frag == "") | no_frag.startswith("?"), F.concat(F.lit("/"), no_frag)).otherwise(no_frag)
    web = F.concat(scheme, F.lit("://"), host, port_part, _dot_fixpoint(path))
    other = F.concat(scheme, F.lit("://"), auth, rest)
    is_web = scheme.isin(*DEFAULT_PORTS)
    return F.when(ok & (~is_web | (host != "")), F.when(is_web, web).otherwise(other))


def url_host(url) -> Column:
    """Text between '://' and the next '/', ':', '?' or '#' of the trimmed URL, lower-cased."""
    return F.lower(F.regexp_extract(F.trim(_c(url)), r"://([^/:?#]*)", 1))


def url_path(url) -> Column:
    """Path of a URL (from the first '/' after the authority, up to '?' or '#'); '' when absent."""
    return F.regexp_extract(_c(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"


def is_ipv4(host) -> Column:
    return _c(host).rlike(IPV4)


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """RFC 3986 resolution of `ref` against `base` (null when either is null)."""
    out = []
    for b, r in zip(base, ref):
        if b is None or r is None:
            out.append(None)
            continue
        try:
            out.append(urljoin(b, r.strip()))
        except ValueError:
            out.append(None)
    return pd.Series(out, dtype=object)
