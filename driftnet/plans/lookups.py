"""Lookup jobs: dictionary encoding, unseen URLs and fuzzy header-name matching."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.operators.columns import union_branch
from driftnet.plans.crawl import filter_unseen_urls
from driftnet.session import use_utc
from driftnet.sources.tables import read_table

# Standard HTTP header names that misspelled response headers are matched to, in order.
STANDARD_HEADERS = ["Content-Encoding", "Content-Language", "Content-Length", "Content-Location",
                    "Content-Disposition", "Content-MD5", "Content-Type", "Last-Modified", "Location"]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def dictionary(allow_lists: DataFrame, name: str) -> DataFrame:
    """Trimmed, lower-cased non-empty items of a named list -> 0-based position; a repeated
    item takes its last position."""
    items = allow_lists.filter(F.col("filter_name") == name).select(
        F.filter(F.transform(F.split("items", ";", -1), lambda x: F.lower(F.trim(x))), lambda x: x != "").alias("a"))
    return items.select(F.posexplode("a").alias("pos", "item")).groupBy("item").agg(F.max("pos").cast("int").alias("code"))


def dictionary_encode_procs(spark: SparkSession, root: str) -> DataFrame:
    """Process names of perf, proc and request records as positions in the 'component' list."""
    logs = _read(spark, root, "server_log")
    branch = union_branch(["perf", "proc", "request", "text", "kv"])
    proc = F.when(branch == "perf", F.col("perf.proc")).when(branch == "proc", F.col("proc.proc")) \
        .otherwise(F.col("request.proc"))
    rows = logs.filter(branch.isin("perf", "proc", "request")).select("log_id", F.lower(F.trim(proc)).alias("item"))
    codes = dictionary(_read(spark, root, "allow_lists"), "component")
    return rows.join(codes, "item", "left").select("log_id", "code")


def bloom_prefilter_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Archived URLs absent from the stored crawl URLs, exactly; Spark adds a Bloom filter to the join where one pays."""
    return filter_unseen_urls(spark, root)


def _norm(c):
    return F.lower(F.regexp_replace(c, r"[^\p{L}]", ""))


def canonical_header_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct response header name with its standard name (fuzzy) and entry count.

    Equal letters (ignoring case and other characters) map to that standard name; otherwise
    the closest standard by edit distance below len // 3, earlier on ties; else unchanged.
    Distances to the fixed list are column expressions, so no join is needed.
    """
    pages = _read(spark, root, "fetched_pages")
    names = pages.select(F.explode(F.map_keys("headers")).alias("name")).groupBy("name").agg(
        F.count("*").alias("entries"))
    n = _norm(F.col("name"))
    cands = F.array(*[F.struct(F.levenshtein(n, F.lit(re.sub("[^A-Za-z]", "", s).lower())).alias("d"),
                               F.lit(i).alias("i"), F.lit(s).alias("s")) for i, s in enumerate(STANDARD_HEADERS)])
    exact = F.filter(cands, lambda c: c["d"] == 0)
    near = F.array_sort(F.filter(cands, lambda c: c["d"] < F.floor(F.length(n) / 3)))
    pick = F.coalesce(F.try_element_at(exact, F.lit(1))["s"], F.try_element_at(near, F.lit(1))["s"], F.col("name"))
    return names.select("name", pick.alias("canonical"), "entries")


DICTIONARY_ENCODE_SQL = """
WITH d AS (SELECT item, max(pos) - 1 AS code FROM (
             SELECT unnest(l) AS item, generate_subscripts(l, 1) AS pos FROM (
               SELECT list_filter(list_transform(string_split(items, ';'), lambda x: lower(trim(x))), lambda x: x <> '') AS l
               FROM allow_lists WHERE filter_name = 'component')) GROUP BY item),
b AS (SELECT log_id, CASE WHEN perf IS NOT NULL THEN perf.proc WHEN proc IS NOT NULL THEN proc.proc
                          ELSE request.proc END AS proc
      FROM server_log WHERE perf IS NOT NULL OR proc IS NOT NULL OR request IS NOT NULL)
SELECT b.log_id, CAST(d.code AS INTEGER) AS code FROM b LEFT JOIN d ON lower(trim(b.proc)) = d.item
"""

CANONICAL_HEADERS_SQL = f"""
WITH n AS (SELECT k AS name, count(*)::BIGINT AS entries FROM (SELECT unnest(map_keys(headers)) AS k FROM fetched_pages)
           GROUP BY k),
s AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{s}')" for i, s in enumerate(STANDARD_HEADERS))}) t(i, s)),
c AS (SELECT n.name, n.entries, s.i, s.s,
             levenshtein(lower(regexp_replace(n.name, '[^a-zA-Z]', '', 'g')), lower(regexp_replace(s.s, '[^a-zA-Z]', '', 'g'))) AS d,
             length(regexp_replace(n.name, '[^a-zA-Z]', '', 'g')) AS len
      FROM n, s)
SELECT name, coalesce(arg_min(s, (d, i)) FILTER (WHERE d = 0 OR d < len // 3), name) AS canonical, any_value(entries) AS entries
FROM c GROUP BY name
"""

FILTER_UNSEEN_TRUTH_SQL = """
SELECT DISTINCT url FROM fetched_pages WHERE url NOT IN (SELECT url FROM crawl_db)
"""
