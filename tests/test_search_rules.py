"""Facets, elevation rules, snippets, searches of crawled pages, nested records and decimal text, on small tables and against plain Python."""

from collections import Counter, defaultdict
from decimal import Decimal

from conftest import rows_of
from pyspark.sql import functions as F

from driftnet.operators import search as X
from driftnet.operators.text import marked_snippet, term_marks
from driftnet.plans import columns, pages, search


def test_facets_against_plain_counting(spark, sf001):
    matches = [(r.query_id, r.record_key) for r in search.search_keywords(spark, sf001).collect()]
    values = defaultdict(set)
    for r in search.flatten_documents(spark, sf001).collect():
        if r.field == "tags_ms" or r.field.startswith("attrs_"):
            values[r.record_key].add((r.field, r.value))
        elif r.field == "created_date":
            values[r.record_key].add(("created_month", r.value[:7]))
    want = Counter((q, *v) for q, key in matches for v in values[key])
    assert {tuple(r)[:3]: r.docs for r in search.search_facets(spark, sf001).collect()} == dict(want)


def test_matches_stay_where_the_documents_are(spark):
    """Hits grow with requests times documents, so nothing may be shuffled once the two have met."""
    docs = spark.createDataFrame([("a", "red fox", None, None), ("b", "fox 红狐", "red", None)], "record_key string, title string, body string, tags array<string>")
    requests = spark.createDataFrame([(1, "title", "fox", False), (2, "title", " FOX ", None), (3, "title", "狐红", False), (4, "title", "红狐", False)],
                                     "query_id long, field string, query_text string, quick boolean")
    one, members = X.distinct_searches(requests)
    found = X.for_requests(X.keyword_search(one, X.build_postings(docs), docs=docs.select("record_key", "body")), members)
    assert {tuple(r) for r in found.collect()} == {(1, "a", None), (1, "b", "red"), (2, "a", None), (2, "b", "red"), (4, "b", "red")}
    assert [r.query_id for r in one.orderBy("query_id").collect()] == [1, 3, 4]
    plan = X.keyword_search(one, X.build_postings(docs))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")]


def test_rules_pin_and_exclude_by_text(spark):
    requests = spark.createDataFrame([(1, "  Red Ｆox"), (2, "fox red"), (3, None)], "query_id long, query_text string")
    docs = spark.createDataFrame([(k,) for k in "abcde"], "record_key string")
    rules = spark.createDataFrame([(5, "red fox", "a", "pin"), (4, "RED FOX ", "b", "pin"), (9, "red fox", "b", "pin"), (6, "red fox", "c", "exclude"),
                                   (1, "red fox", "c", "pin"), (2, "red fox", "gone", "pin"), (3, "", "e", "pin")],
                                  "rule_id long, query_text string, record_key string, action string")
    ranked = spark.createDataFrame([(q, i, k) for q in (1, 2) for i, k in enumerate("cda", 1)], "query_id long, rank int, record_key string")
    got = X.elevate(ranked, X.elevation(rules, requests, docs)).collect()
    order = lambda q: [r.record_key for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
    assert order(1) == ["b", "a", "d"] and order(2) == ["c", "d", "a"]


def test_elevated_results(spark, sf001):
    got = search.elevate_results(spark, sf001).collect()
    assert any(r.pinned for r in got)
    assert len(got) == len({(r.query_id, r.record_key) for r in got}) == len({(r.query_id, r.rank) for r in got})


def test_snippets_mark_whole_terms():
    mark = lambda text, *terms, size=100: marked_snippet(text, term_marks(text), set(terms), size)
    assert mark("The company of MP", "mp") == "The company of <em>MP</em>"
    assert mark("Un Café noir, Café!", "cafe") == "Un <em>Café</em> noir, <em>Café</em>!"
    assert mark("ﬁne ＦＯＸ", "fox") == "ﬁne <em>ＦＯＸ</em>"
    assert mark("新手机数据", "手机", "数据") == "新<em>手机</em><em>数据</em>"
    assert mark("", "a") is None and mark("b", "a") is None
    long = mark("x " * 500 + "fox " + "y " * 500, "fox")
    assert "<em>fox</em>" in long and len(long) == 109


def test_every_hit_has_a_snippet(spark, sf001):
    rows = search.highlight_snippets(spark, sf001).collect()
    assert rows and all("<em>" in r.snippet for r in rows)


def test_doubles_as_decimal_text(spark):
    numbers = [0.0, -0.5, 1e-20, 1.234567890123e-10, -2.5e-300, 1e7, 12345678.9, -1.5e20, 1.7976931348623157e308, 123456789012345680.0, 0.001, 9.99e-4]
    for number, text in spark.createDataFrame([(n,) for n in numbers], "n double").select("n", search.decimal_text(F.col("n"))).collect():
        assert "E" not in text and "." in text and float(text) == number
        assert Decimal(text) == Decimal(repr(number))


def test_nested_table(spark, sf001):
    rows = columns.nest_dotted_columns(spark, sf001).collect()
    assert len({r.row_id for r in rows}) == len(rows) and all((r.record is None) != (r.error is None) for r in rows)


def test_flagged_links_are_fetched_in_the_same_round(spark, sf001):
    rows = rows_of(pages.fetch_and_parse_fused(spark, sf001).groupBy("depth").agg(F.count("*"), F.count_distinct("url")))
    assert len(rows) > 1 and all(n == urls for _, n, urls in rows)
