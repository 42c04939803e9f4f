"""Declared schemas of the raw input tables. Jobs read with these, never by inference."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
SMAP = T.MapType(S, S, True)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SESSIONS = _struct(
    ("record_id", L), ("sid", S), ("uid", S), ("appid", S), ("os_sys", S), ("os_ver", S),
    ("cver", S), ("client_ip", S), ("headers", SMAP), ("url", S), ("ret", I),
    ("duration_ms", L), ("bytes_up", L), ("timings", T.ArrayType(I, True)), ("stime", S),
    ("ts", TS), ("received_at", TS), ("flag", T.BooleanType()), ("extras", SMAP),
)

LOG_EVENTS = _struct(("event_id", L), ("headers", SMAP), ("body", T.BinaryType()), ("received_at", TS))

_OPT = ("opt", SMAP)
SERVER_LOG = _struct(
    ("log_id", L), ("log_info", SMAP), ("kind", S),
    ("perf", _struct(("perf", I), ("key", S), ("srvaddr", S), ("proc", S), _OPT)),
    ("proc", _struct(("error", I), ("content", S), ("key", S), ("srvaddr", S), ("proc", S), _OPT)),
    ("request", _struct(("cliaddr", S), ("error", I), ("perf", I), ("key", S), ("srvaddr", S), ("proc", S), _OPT)),
    ("text", S), ("kv", SMAP),
)

CRAWL_DB = _struct(
    ("url", S), ("status", S), ("fetch_time", TS), ("modified_time", TS), ("fetch_interval", L),
    ("retries", I), ("score", T.FloatType()), ("signature", T.BinaryType()), ("extend", SMAP),
    ("metadata", SMAP), ("leased_at", TS),
)

INJECT_LINES = _struct(("line_id", L), ("line", S))

FETCHED_PAGES = _struct(
    ("response_id", L), ("url", S), ("segment", S), ("fetched_at", TS), ("http_code", I),
    ("headers", T.MapType(S, T.ArrayType(S, True), True)), ("content", T.BinaryType()), ("extend", SMAP),
)

GEO_LINES = _struct(("line_no", L), ("line", S))

ALLOW_LISTS = _struct(("filter_name", S), ("items", S))

INDEX_RECORDS = _struct(
    ("record_key", S), ("updated_at", TS), ("title", S), ("body", S), ("tags", T.ArrayType(S, True)),
    ("attrs", SMAP), ("price", T.DoubleType()), ("created", S), ("lat", T.DoubleType()),
    ("lon", T.DoubleType()), ("deleted", T.BooleanType()),
)

SEARCH_REQUESTS = _struct(
    ("query_id", L), ("field", S), ("query_text", S), ("k", I), ("quick", T.BooleanType()),
    ("lat", T.DoubleType()), ("lon", T.DoubleType()), ("radius_km", T.DoubleType()),
)

ELEVATION_RULES = _struct(("rule_id", L), ("query_text", S), ("record_key", S), ("action", S))

DOTTED_RECORDS = _struct(("row_id", L), ("fields", SMAP))

TABLES = {
    "sessions": SESSIONS,
    "log_events": LOG_EVENTS,
    "server_log": SERVER_LOG,
    "crawl_db": CRAWL_DB,
    "inject_lines": INJECT_LINES,
    "fetched_pages": FETCHED_PAGES,
    "geo_lines": GEO_LINES,
    "allow_lists": ALLOW_LISTS,
    "index_records": INDEX_RECORDS,
    "search_requests": SEARCH_REQUESTS,
    "elevation_rules": ELEVATION_RULES,
    "dotted_records": DOTTED_RECORDS,
    "instant_pages": FETCHED_PAGES,
}
