"""Search jobs over the records to index and the batch of search requests.

Current documents are the latest version of each record key, tombstones removed. The index
is written as sharded postings plus a document table; searches read it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.urls import canon_url
from driftnet.operators import html as H
from driftnet.operators import search as X
from driftnet.operators.crawl import latest_response
from driftnet.operators.text import segment_all, segment_best, snippets, tokenize_latin
from driftnet.plans.links import page_graph
from driftnet.session import use_utc, work_dir
from driftnet.sources.tables import read_table

UTC = dt.timezone.utc
# Stop words dropped from title tokens, and synonyms added at the same position.
STOP_WORDS = ["delta", "x", "mp"]
SYNONYMS = {"copper": "cu", "harbor": "port"}


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return X.current_documents(_read(spark, root, "index_records"))


def _index(spark: SparkSession, root: str, name: str):
    """Build and write the index of current documents; return (docs, postings) read back."""
    out = work_dir(spark, name)
    X.index_documents(_docs(spark, root), out)
    return X.read_index(spark, out)


def decimal_text(number: Column) -> Column:
    """A finite double as plain decimal text: its shortest digits, with the point moved to where the exponent puts it."""
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", i)
    sign, power = part(1), part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0\z", ""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~text.contains("E"), text).when(power < 0, small).otherwise(large)


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current documents as typed search fields: text, multi-valued tags, map keys, numbers, dates."""
    d = _docs(spark, root)
    num = lambda c: F.when(F.col(c).isNotNull() & ~F.isnan(c), decimal_text(F.col(c)))
    c19 = F.substring("created", 1, 19)
    created = F.coalesce(
        F.when(c19.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(c19, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.when(F.col("created").rlike(r"^\d{8}$"), F.try_to_timestamp(F.col("created"), F.lit("yyyyMMdd"))))
    pair = lambda field, value: F.struct(F.lit(field).alias("field"), value.alias("value"))
    pairs = F.array(
        pair("title_t", F.col("title")),
        pair("body_t", F.col("body")),
        pair("price_d", num("price")),
        pair("lat_d", num("lat")),
        pair("lon_d", num("lon")),
        pair("created_date", F.date_format(created, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
    )
    tags = F.transform(F.coalesce("tags", F.array().cast("array<string>")),
                       lambda t: F.struct(F.lit("tags_ms").alias("field"), t.alias("value")))
    attrs = F.transform(F.map_entries(F.coalesce("attrs", F.create_map().cast("map<string,string>"))),
                        lambda e: F.struct(F.concat(F.lit("attrs_"), e["key"], F.lit("_s")).alias("field"),
                                           e["value"].alias("value")))
    allf = F.concat(pairs, tags, attrs)
    return (d.select("record_key", F.inline(allf))
            .filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct())


def tokenize_latin_titles(spark: SparkSession, root: str) -> DataFrame:
    """Letter, digit and mixed tokens of current titles, with offsets into the folded title."""
    d = _docs(spark, root).filter(F.col("title").isNotNull())
    return d.select("record_key", F.inline(tokenize_latin(F.col("title"))))


def segment_all_cjk(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary word, numeral (with measure word) and uncovered Chinese character of titles."""
    d = _docs(spark, root).filter(F.col("title").isNotNull())
    return d.select("record_key", F.inline(segment_all(F.col("title"))))


def segment_best_cjk(spark: SparkSession, root: str) -> DataFrame:
    """One non-overlapping segmentation path per ambiguous span of each current title."""
    d = _docs(spark, root).filter(F.col("title").isNotNull())
    return d.select("record_key", F.inline(segment_best(F.col("title"))))


def analyze_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens with stop words removed (positions kept) and synonyms at the same position."""
    d = _docs(spark, root).filter(F.col("title").isNotNull())
    spans = d.select("record_key", F.posexplode(tokenize_latin(F.col("title"))).alias("i", "t"))
    pos = spans.select("record_key", (F.col("i") + 1).cast("int").alias("pos"), F.col("t.term").alias("term"))
    kept = pos.filter(~F.col("term").isin(STOP_WORDS))
    syn = F.create_map(*[x for k, v in SYNONYMS.items() for x in (F.lit(k), F.lit(v))])
    extra = kept.select("record_key", "pos", syn[F.col("term")].alias("term")).filter(F.col("term").isNotNull())
    return kept.unionByName(extra).distinct()


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings (tf, positions) of current documents' title, body and tags, in 8 shards."""
    _, postings = _index(spark, root, "build_search_index")
    return postings


def index_upsert(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=UTC)) -> DataFrame:
    """A base index of versions before `cut`, updated by the batch of later versions."""
    recs = _read(spark, root, "index_records")
    out = work_dir(spark, "index_upsert")
    base_docs = X.current_documents(recs.filter(F.col("updated_at") < F.lit(cut)))
    X.index_documents(base_docs, f"{out}/v1")
    batch = recs.filter(F.col("updated_at") >= F.lit(cut))
    cols = [c for c in batch.columns if c != "record_key"]
    latest = batch.groupBy("record_key").agg(F.max_by(F.struct(*cols), F.struct("updated_at", "body")).alias("_d")) \
        .select("record_key", "_d.*")
    docs, postings = X.upsert_documents(*X.read_index(spark, f"{out}/v1"),
                                        latest)
    X.write_index(docs, postings, f"{out}/v2")
    return spark.read.parquet(f"{out}/v2/docs").select("record_key", "updated_at", "title")


def index_delete_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Current documents left after removing those whose title has the term 'falcon'."""
    docs, postings = _index(spark, root, "index_delete_by_query")
    titles = docs.filter(F.col("title").isNotNull()).select("record_key", F.inline(tokenize_latin(F.col("title"))))
    matches = titles.filter(F.col("term") == "falcon").select("record_key").distinct()
    out = work_dir(spark, "index_delete_by_query_v2")
    kept_docs, kept_post = X.delete_documents(docs, postings, matches)
    X.write_index(kept_docs, kept_post, out)
    return spark.read.parquet(f"{out}/docs").select("record_key")


def search_term_range(spark: SparkSession, root: str) -> DataFrame:
    """Exact term (tags item 'cobalt') and lexicographic range (created in June 2025) searches."""
    docs, postings = _index(spark, root, "search_term_range")
    term = X.evaluate(X.Term("tags", "cobalt"), docs, postings).withColumn("query", F.lit("term"))
    rng = X.evaluate(X.Range("substring(created, 1, 10)", "2025-06-01", "2025-07-01"), docs, postings) \
        .withColumn("query", F.lit("range"))
    return term.unionByName(rng).select("query", "record_key")


def search_boolean(spark: SparkSession, root: str) -> DataFrame:
    """(title has 'cobalt' OR body has 'falcon') AND NOT tags has 'delta'."""
    docs, postings = _index(spark, root, "search_boolean")
    q = X.AndNot(X.Or((X.Term("title", "cobalt"), X.Term("body", "falcon"))), X.Term("tags", "delta"))
    return X.evaluate(q, docs, postings)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "search_requests")


def _text_requests(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).filter(F.col("field").isin("title", "body"))


def search_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding every query term of each title or body request."""
    _, postings = _index(spark, root, "search_keywords")
    searches, members = X.distinct_searches(_text_requests(spark, root))
    return X.for_requests(X.keyword_search(searches, postings), members)


def search_facets(spark: SparkSession, root: str) -> DataFrame:
    """How many matches of each title or body request have each tag, attribute value and month of creation."""
    fields = flatten_documents(spark, root)
    listed = fields.filter((F.col("field") == "tags_ms") | F.col("field").startswith("attrs_"))
    months = fields.filter("field = 'created_date'").select("record_key", F.lit("created_month").alias("field"), F.substring("value", 1, 7).alias("value"))
    facets = listed.unionByName(months).groupBy("record_key").agg(F.collect_set(F.struct("field", "value")).alias("facets"))
    _, postings = _index(spark, root, "search_facets")
    searches, members = X.distinct_searches(_text_requests(spark, root))
    matches = X.keyword_search(searches, postings, docs=facets).select("query_id", F.inline("facets"))
    return X.for_requests(matches.groupBy("query_id", "field", "value").agg(F.count("*").alias("docs")), members)


def search_ranked_topk(spark: SparkSession, root: str) -> DataFrame:
    """Top k documents per request over boosted title, body and tags (see RankSpec)."""
    docs, postings = _index(spark, root, "search_ranked_topk")
    return X.ranked_search(_requests(spark, root), docs, postings)


def suggest_terms(spark: SparkSession, root: str) -> DataFrame:
    """Up to 3 spelling suggestions for one-word requests whose word is not indexed in bodies."""
    _, postings = _index(spark, root, "suggest_terms")
    vocab = postings.filter(F.col("field") == "body").groupBy("term").agg(F.count("*").alias("df"))
    reqs = _requests(spark, root).select("query_id", tokenize_latin(F.col("query_text")).alias("t"))
    words = reqs.filter(F.size("t") == 1).select("query_id", F.try_element_at(F.col("t"), F.lit(1))["term"].alias("word"))
    unknown = words.join(vocab.select(F.col("term").alias("word")), "word", "left_anti")
    return X.suggest(unknown, vocab)


def highlight_snippets(spark: SparkSession, root: str) -> DataFrame:
    """About 100 characters around the first match of each keyword hit, query terms in <em>."""
    docs, postings = _index(spark, root, "highlight_snippets")
    searches, members = X.distinct_searches(_text_requests(spark, root))
    terms = X.query_terms(searches).groupBy("query_id", "field").agg(F.collect_set("term").alias("terms"))
    hits = X.keyword_search(searches, postings, docs=docs.select("record_key", "title", "body")).join(F.broadcast(terms), "query_id")
    text = F.when(F.col("field") == "title", F.col("title")).otherwise(F.col("body"))
    return X.for_requests(hits.select("query_id", "record_key", "field", snippets(text, F.col("terms")).alias("snippet")), members)


def elevate_results(spark: SparkSession, root: str) -> DataFrame:
    """Ranked results of every request after the rules that pin documents to a query text or exclude them."""
    docs, postings = _index(spark, root, "elevate_results")
    requests = _requests(spark, root)
    return X.elevate(X.ranked_search(requests, docs, postings), X.elevation(_read(spark, root, "elevation_rules"), requests, docs))


def search_near_points(spark: SparkSession, root: str) -> DataFrame:
    """Current documents within each request's radius, with the great-circle distance."""
    docs = _docs(spark, root).select("record_key", "lat", "lon")
    return X.near(_requests(spark, root), docs)


def page_index(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Postings of title and text of the latest successful page per canonical URL, and the pages; both stored."""
    pages = _read(spark, root, "fetched_pages")
    latest = latest_response(pages, only_ok=True)
    parsed = H.parse_pages(latest.drop("url").withColumnRenamed("curl", "url"))
    docs = parsed.join(latest.select("response_id", F.col("curl").alias("url"), "segment"), "response_id") \
        .select("url", "title", "text", "segment")
    out = work_dir(spark, name)
    postings = X.build_postings(docs, text_fields=("title", "text"), list_fields=(), key="url")
    X.write_index(docs.select("url", "title", "segment"), postings, out, key="url")
    docs, postings = X.read_index(spark, out)
    return postings, docs


def index_crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    """Postings of title and text of the latest successful page per canonical URL."""
    postings, _ = page_index(spark, root, "index_crawled_pages")
    return postings.select("field", "term", "url", F.col("tf").cast("long"), F.col("positions").cast("array<int>"))


def search_crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages that hold every word of each title or body request, those with the most links to them first."""
    postings, pages = page_index(spark, root, "search_crawled_pages")
    wanted = _requests(spark, root).withColumn("field", F.when(F.col("field") == "body", "text").when(F.col("field") == "title", "title"))
    wanted = wanted.filter(F.col("field").isNotNull())
    inlinks = page_graph(_read(spark, root, "fetched_pages")).groupBy("url").agg(F.count("*").alias("inlinks"))
    linked = pages.select("url", "title").join(inlinks, "url", "left").withColumn("inlinks", F.coalesce("inlinks", F.lit(0)))
    searches, members = X.distinct_searches(wanted)
    found = X.keyword_search(searches, postings, key="url", docs=linked)
    return X.first_results(found, wanted, members, "position", F.desc("inlinks"), F.asc("url")).select("query_id", "position", "url", "title", "inlinks")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_DOCS = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_key
                                ORDER BY updated_at DESC, body DESC NULLS LAST) AS rn FROM index_records)
             WHERE rn = 1 AND NOT coalesce(deleted, false))
"""

SEARCH_NEAR_SQL = CURRENT_DOCS + """
, d AS (SELECT q.query_id, c.record_key,
               2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(c.lat - q.lat) / 2), 2)
                 + cos(radians(q.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - q.lon) / 2), 2)))) AS distance_km,
               q.radius_km
        FROM search_requests q, cur c
        WHERE q.lat IS NOT NULL AND q.lon IS NOT NULL AND q.radius_km IS NOT NULL
          AND c.lat IS NOT NULL AND c.lon IS NOT NULL)
SELECT query_id, record_key, distance_km FROM d WHERE distance_km <= radius_km
"""

SEARCH_TERM_RANGE_SQL = CURRENT_DOCS + """
SELECT DISTINCT 'term' AS query, record_key FROM cur WHERE list_contains(list_transform(tags, lambda t: lower(t)), 'cobalt')
UNION ALL
SELECT 'range', record_key FROM cur WHERE left(created, 10) >= '2025-06-01' AND left(created, 10) < '2025-07-01'
"""
