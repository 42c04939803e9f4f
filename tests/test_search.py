import datetime as dt
import re

import pandas as pd
import pyarrow.parquet as pq
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from driftnet.operators import search as X
from driftnet.operators.search import deletions
from driftnet.operators.text import Segmenter, all_postings_of, latin_spans, text_postings_of, text_terms
from driftnet.plans import search as P


def _current(root):
    rows = pq.read_table(f"{root}/index_records.parquet").to_pylist()
    best = {}
    for r in rows:
        k = (r["updated_at"], r["body"] is not None, r["body"] or "")
        if r["record_key"] not in best or k > best[r["record_key"]][0]:
            best[r["record_key"]] = (k, r)
    return {key: r for key, (_, r) in best.items() if not r["deleted"]}


@pytest.mark.parametrize("fn,sql", [(P.search_near_points, P.SEARCH_NEAR_SQL),
                                    (P.search_term_range, P.SEARCH_TERM_RANGE_SQL)],
                         ids=["search_near_points", "search_term_range"])
def test_search_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_tokenizer_examples():
    assert {t for _, _, t, _ in latin_spans("Win7 a@b.io")} == {"win7", "win", "7", "a@b.io", "a", "b", "io"}
    kinds = {t: k for _, _, t, k in latin_spans("Ｆｕｌｌ café 1,000 x-ray 3.14")}
    assert kinds["full"] == "letter" and kinds["cafe"] == "letter" and kinds["1,000"] == "arabic"
    assert kinds["x-ray"] == "mixed" and kinds["3.14"] == "mixed"


def test_segmenter_examples():
    seg = Segmenter()
    spans = [t for _, _, t in seg.all_spans("三个城市场手机好")]
    assert spans == ["三", "三个", "城市", "市场", "手机", "好"]
    # 城市 and 市场 tie on coverage, count and extent; the later end wins, 城 is left single.
    assert [t for _, _, t in seg.best_spans("城市场")] == ["城", "市场"]
    assert [t for _, _, t in seg.best_spans("三个手机x")] == ["三个", "手机"]


def test_best_path_matches_exhaustive_search():
    import itertools
    import random

    def exhaustive(cluster):
        best, best_key = None, None
        for r in range(1, len(cluster) + 1):
            for path in itertools.combinations(sorted(cluster), r):
                if any(path[i][1] > path[i + 1][0] for i in range(r - 1)):
                    continue
                lengths = [e - s for s, e in path]
                prod = 1
                for x in lengths:
                    prod *= x
                key = (sum(lengths), -r, path[-1][1] - path[0][0], path[-1][1], prod,
                       sum(x * (i + 1) for i, x in enumerate(lengths)))
                if best_key is None or key > best_key:
                    best, best_key = list(path), key
        return best

    rng = random.Random(7)
    for _ in range(500):
        cluster = sorted({(a, a + rng.randint(1, 4)) for a in (rng.randint(0, 8) for _ in range(rng.randint(1, 7)))})
        assert Segmenter._best(cluster) == exhaustive(cluster)


def test_tokenize_and_segment_against_python(spark, sf001):
    cur = _current(sf001)
    want = {(k, s, e, t, ty) for k, r in cur.items() if r["title"] for s, e, t, ty in latin_spans(r["title"])}
    got = {(r.record_key, r.start_off, r.end_off, r.term, r.type) for r in P.tokenize_latin_titles(spark, sf001).collect()}
    assert got == want
    seg = Segmenter()
    want = {(k, s, e, t) for k, r in cur.items() if r["title"] for s, e, t in seg.all_spans(r["title"])}
    got = {(r.record_key, r.start_off, r.end_off, r.term) for r in P.segment_all_cjk(spark, sf001).collect()}
    assert got == want


def test_analyze_against_python(spark, sf001):
    want = set()
    for k, r in _current(sf001).items():
        if not r["title"]:
            continue
        for pos, (_, _, t, _) in enumerate(latin_spans(r["title"]), 1):
            if t in P.STOP_WORDS:
                continue
            want.add((k, pos, t))
            if t in P.SYNONYMS:
                want.add((k, pos, P.SYNONYMS[t]))
    assert {(r.record_key, r.pos, r.term) for r in P.analyze_tokens(spark, sf001).collect()} == want


def _python_index(cur):
    post = {}
    for k, r in cur.items():
        for field in ("title", "body"):
            if r[field] is None:
                continue
            for pos, term, *_ in text_terms(r[field]):
                post.setdefault((field, term, k), []).append(pos)
        for i, item in enumerate(r["tags"] or [], 1):
            if item is not None:
                post.setdefault(("tags", item.lower(), k), []).append(i)
    return post


def test_index_against_python(spark, sf001):
    want = {key: (len(p), sorted(p)) for key, p in _python_index(_current(sf001)).items()}
    got = {(r.field, r.term, r.record_key): (r.tf, list(r.positions)) for r in P.build_search_index(spark, sf001).collect()}
    assert got == want


def test_keyword_search_equals_scan(spark, sf001):
    cur = _current(sf001)
    post = _python_index(cur)
    reqs = pq.read_table(f"{sf001}/search_requests.parquet").to_pylist()
    want = set()
    for q in reqs:
        if q["field"] not in ("title", "body"):
            continue
        terms = text_terms(q["query_text"])
        total = sum(len(t) for _, t, *_ in terms)
        longer = sum(len(t) for _, t, *_ in terms if len(t) > 1)
        if q["quick"] and longer * 2 > total:
            terms = [x for x in terms if len(x[1]) > 1]
        if not terms:
            continue
        for k in cur:
            ok = all((q["field"], t, k) in post for _, t, *_ in terms)
            # phrases: runs of adjacent single Chinese characters at consecutive doc positions
            runs, run = [], []
            for x in terms:
                if x[4] and run and run[-1][3] == x[2]:
                    run.append(x)
                else:
                    if len(run) > 1:
                        runs.append(run)
                    run = [x] if x[4] else []
            if len(run) > 1:
                runs.append(run)
            for ph in runs:
                starts = None
                for i, x in enumerate(ph):
                    s = {p - i for p in post.get((q["field"], x[1], k), [])}
                    starts = s if starts is None else starts & s
                ok = ok and bool(starts)
            if ok:
                want.add((q["query_id"], k))
    got = {(r.query_id, r.record_key) for r in P.search_keywords(spark, sf001).collect()}
    assert got == want


def test_boolean_and_delete_equal_scan(spark, sf001):
    post = _python_index(_current(sf001))
    keys = {k for (_, _, k) in post}
    has = lambda f, t: {k for (ff, tt, k) in post if ff == f and tt == t}
    want = (has("title", "cobalt") | has("body", "falcon")) - has("tags", "delta")
    assert {r.record_key for r in P.search_boolean(spark, sf001).collect()} == want
    cur = _current(sf001)
    falcon = {k for k, r in cur.items() if r["title"] and "falcon" in [t for _, _, t, _ in latin_spans(r["title"])]}
    assert {r.record_key for r in P.index_delete_by_query(spark, sf001).collect()} == set(cur) - falcon


def test_upsert_equals_building_at_once(spark, sf001):
    cur = _current(sf001)
    got = {r.record_key: (r.updated_at, r.title) for r in P.index_upsert(spark, sf001).collect()}
    assert got == {k: (r["updated_at"].replace(tzinfo=None), r["title"]) for k, r in cur.items()}


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletions_have_no_fixed_length(spark):
    variants = deletions(F.col("t"), 1)
    assert str(1 << 20) not in str(variants)
    assert set(spark.createDataFrame([("abca",)], "t string").select(variants).first()[0]) == {"abca", "bca", "aca", "aba", "abc"}


def test_suggest_equals_brute_force(spark, sf001):
    post = _python_index(_current(sf001))
    df = {}
    for (f, t, k) in post:
        if f == "body":
            df[t] = df.get(t, 0) + 1
    want = set()
    for q in pq.read_table(f"{sf001}/search_requests.parquet").to_pylist():
        toks = latin_spans(q["query_text"])
        if len(toks) != 1 or toks[0][2] in df:
            continue
        w = toks[0][2]
        cands = sorted((d, -n, t) for t, n in df.items() if 1 <= (d := _lev(w, t)) <= 2)
        for rank, (_, _, t) in enumerate(cands[:3], 1):
            want.add((q["query_id"], rank, t))
    assert {(r.query_id, r.rank, r.term) for r in P.suggest_terms(spark, sf001).collect()} == want


def _created_text(raw):
    """Expected created_date for a raw created string: first 19 chars as a timestamp or 8 digits as a date."""
    if raw is None:
        return None
    for text, layout in ((raw[:19], "%Y-%m-%d %H:%M:%S"), (raw, "%Y%m%d")):
        if layout == "%Y%m%d" and not (len(raw) == 8 and raw.isdigit()):
            continue
        if layout != "%Y%m%d" and len(text) != 19:
            continue
        try:
            return dt.datetime.strptime(text, layout).strftime("%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
    return None


def test_flatten_documents_against_python(spark, sf001):
    want = set()
    for k, r in _current(sf001).items():
        fields = [("title_t", r["title"]), ("body_t", r["body"]), ("created_date", _created_text(r["created"]))]
        fields += [(f"{c}_d", None if r[c] is None or r[c] != r[c] else str(r[c])) for c in ("price", "lat", "lon")]
        fields += [("tags_ms", t) for t in r["tags"] or []]
        fields += [(f"attrs_{a}_s", v) for a, v in (r["attrs"] or [])]
        want |= {(k, f, v) for f, v in fields if v not in (None, "")}
    got = [(x.record_key, x.field, x.value) for x in P.flatten_documents(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_spans_are_made_for_some_texts_at_a_time():
    texts = pd.Series(["red fox " * 1000, None, "a"] * 100)
    parts = list(text_postings_of.func(iter([texts])))
    assert sum(map(len, parts)) == len(texts) and max(map(len, parts)) < 60
    assert parts[0][0][0] == {"term": "red", "tf": 1000, "positions": list(range(1, 2001, 2))} and parts[0][1] is None


def test_ranked_search_shuffles_no_hits(spark, sf001):
    plan = P.search_ranked_topk(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(query_id#\d+L?, record_key#", plan)


def test_ranked_search_finds_phrases_in_titles(spark):
    docs = spark.createDataFrame([("a", "fox red fox", None, None), ("b", "fox fox red", None, None), ("c", "blue", "red", ["fox"])],
                                 "record_key string, title string, body string, tags array<string>")
    requests = spark.createDataFrame([(1, "title", "red fox", 3, False), (2, "title", "red", 1, False)], "query_id long, field string, query_text string, k int, quick boolean")
    found = {(r.query_id, r["rank"]): r for r in X.ranked_search(requests, docs, X.build_postings(docs)).collect()}
    assert [found[1, i].record_key for i in (1, 2, 3)] == ["a", "b", "c"] and len(found) == 4
    assert found[1, 1].score == pytest.approx(found[1, 2].score + 1)


def test_one_python_worker_serves_all_texts_of_a_document(spark):
    docs = spark.createDataFrame([("a", "x y", None, ["T"]), ("b", None, "z w z", None), ("c", None, None, None)], "record_key string, title string, body string, tags array<string>")
    postings = X.build_postings(docs)
    assert sorted(map(tuple, postings.collect())) == [
        ("body", "w", "b", 1, [2]), ("body", "z", "b", 2, [1, 3]), ("tags", "t", "a", 1, [1]), ("title", "x", "a", 1, [1]), ("title", "y", "a", 1, [2])]
    assert postings._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_tasks_keep_the_first_results_of_each_search():
    searches = pa.Table.from_pylist([{"query_id": 1, "k": 2, "terms": [{"term": "ant", "at": [1]}]},
                                     {"query_id": 2, "k": 3, "terms": [{"term": "ant", "at": [2]}, {"term": "bee", "at": [1]}, {"term": "cat", "at": [3]}]}])
    hit = lambda term, score, field=1, positions=None: {"term": term, "field": field, "score": score, "positions": positions}
    docs = [("a", [hit("ant", 1.0)]), ("b", [hit("ant", 2.0), hit("bee", 1.0)]), ("c", [hit("ant", 2.0), hit("ant", 1.0, 0, [5]), hit("bee", 1.0, 0, [4]), hit("cat", 1.0, 0, [6])]),
            ("d", [hit("ant", 2.0)]), ("e", [hit("ant", 2.0), hit("cat", 4.0)]), ("f", [hit("bee", 9.0), hit("cat", 9.0, 2)])]
    hits = pa.list_(pa.struct([("term", pa.string()), ("field", pa.int32()), ("score", pa.float64()), ("positions", pa.list_(pa.int32()))]))
    batches = [pa.RecordBatch.from_arrays([pa.array([d[0] for d in part]), pa.array([d[1] for d in part], hits)], names=["record_key", "hits"]) for part in (docs[:2], docs[2:5], docs[5:])]
    found = [tuple(row.values()) for batch in X.best_documents(searches, X.RankSpec())(iter(batches)) for row in batch.to_pylist()]
    # Document c has a phrase and hits in two fields; equal scores go by the key.
    assert [(q, k, round(s, 6)) for q, k, s in found] == [(1, "c", 2.1), (1, "b", 2.0), (2, "f", 9.9), (2, "e", 6.0), (2, "c", 4.2)]


def test_postings_of_many_texts_come_in_parts():
    texts = pa.array(["red fox " * 1000, None, "a"] * 100)
    parts = list(all_postings_of.func(iter([(texts, texts)])))
    assert sum(map(len, parts)) == len(texts) and max(map(len, parts)) < 30 and all(isinstance(p, pa.Array) for p in parts)
    assert parts[0][0].as_py()[2] == {"text": 1, "term": "red", "tf": 1000, "positions": list(range(1, 2001, 2))} and parts[0][1].as_py() == []
