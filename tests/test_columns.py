import json
import urllib.parse

import pyarrow.parquet as pq
import pytest

from driftnet.plans import columns as P
from conftest import assert_same

CASES = [
    (P.bucket_other_os, P.BUCKET_OTHER_OS_SQL),
    (P.filter_allowed_procs, P.FILTER_ALLOWED_PROCS_SQL),
    (P.split_union_branches, P.SPLIT_UNION_SQL),
    (P.duplicate_record_groups, P.DUPLICATE_GROUPS_SQL),
    (P.time_bucket_labels, P.TIME_BUCKET_LABELS_SQL),
    (P.resolve_client_ip, P.RESOLVE_CLIENT_IP_SQL),
    (P.profile_columns, P.PROFILE_COLUMNS_SQL),
    (P.head_by_url, P.HEAD_BY_URL_SQL),
    (P.export_text_lines, P.EXPORT_TEXT_LINES_SQL),
    (P.unified_call_log, P.UNIFIED_CALL_LOG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_column_job_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odd_rows_match_sql(spark, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for fn, sql in CASES:
        assert_same(fn(spark, root), root, sql)


def _q(url):
    url = (url or "").split("#")[0]
    if "?" not in url:
        return None
    query = url.split("?", 1)[1]
    for part in query.split("&"):
        if part.startswith("q="):
            raw = part[2:]
            try:
                return urllib.parse.unquote_plus(raw, errors="strict") if "%" not in raw or _valid(raw) else ""
            except UnicodeDecodeError:
                return ""
    return None


def _valid(raw):
    import re
    return re.fullmatch(r"([^%]|%[0-9A-Fa-f]{2})*", raw) is not None


def test_clean_session_fields_against_python(spark, sf001):
    got = {r.record_id: r for r in P.clean_session_fields(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/sessions.parquet").to_pylist()
    assert len(got) == len({r["record_id"] for r in rows})
    for r in rows:
        g = got[r["record_id"]]
        os_clean = (r["os_sys"] or "").strip(" ").lower() or None
        assert g.os_clean == os_clean
        assert g.cver_clean == (r["cver"].strip(" ") if r["cver"] is not None else None)
        assert g.q == _q(r["url"]), r["url"]
        want_t = None if r["timings"] is None else [x for x in r["timings"] if x is not None and x >= 0]
        assert g.timings_clean == want_t
        if r["duration_ms"] is None:
            assert g.duration_s is None
        else:
            assert abs(g.duration_s - r["duration_ms"] / 1000) < 1e-9


def test_export_json_records_round_trip(spark, sf001):
    got = {r.log_id: json.loads(r.json) for r in P.export_json_records(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/server_log.parquet").to_pylist()

    def clean(v):
        if isinstance(v, dict):
            return {k: clean(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return {k: x for k, x in v}
        return v
    for r in rows:
        want = {k: clean(v) for k, v in r.items() if v is not None}
        assert got[r["log_id"]] == want


def test_epoch_text_of_any_length(spark):
    from driftnet.functions.time import epoch_millis_text
    rows = spark.createDataFrame([("1772323200000",), ("0" * 30 + "1772323200000",), ("9" * 25,), ("12\n",), ("x",), (None,)], "t string")
    got = [r[0] for r in rows.select(epoch_millis_text("t").cast("long")).collect()]
    assert got == [1772323200, 1772323200, None, None, None, None]


def test_rows_that_differ_in_where_nulls_stand_are_no_copies(spark):
    from driftnet.operators.columns import duplicate_groups
    rows = [(1, "x", None), (1, None, "x"), (2, "y", None), (2, "y", None)]
    assert duplicate_groups(spark.createDataFrame(rows, "id long, a string, b string"), "id").collect() == [(2, 2)]
