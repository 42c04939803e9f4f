"""The crawl state as keyed Avro files, in the record layout that MapReduce crawl jobs read and write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.session import use_utc, work_dir
from driftnet.sources.sinks import write_avro_pairs
from driftnet.sources.tables import read_table, scan_keyed

#: Numbers that the jobs know the states by; 0 is any other state.
STATUS_NUMBERS = {"db_unfetched": 1, "db_fetched": 2, "db_gone": 3, "db_redir_temp": 4, "db_redir_perm": 5, "db_notmodified": 6}
#: Metadata entry with the time at which a fetch list took the page.
LEASE = "_ngt_"
LONGEST_INTERVAL = 2**31 - 1

_TEXTS = ["null", {"type": "map", "values": "string"}]
#: Fields and types of the jobs' crawl record.
CRAWL_RECORD = {"type": "record", "name": "CrawlDatum", "fields": [
    {"name": "status", "type": "int"}, {"name": "fetchTime", "type": "long"}, {"name": "modifiedTime", "type": "long"},
    {"name": "fetchInterval", "type": "int"}, {"name": "retries", "type": "int"}, {"name": "score", "type": "float"},
    {"name": "signature", "type": ["null", {"type": "fixed", "name": "MD5", "size": 16}]},
    {"name": "extend", "type": _TEXTS}, {"name": "metaData", "type": _TEXTS}]}


def crawl_records(db: DataFrame) -> DataFrame:
    """url and the fields of CRAWL_RECORD of every row of the crawl state.

    A missing time is 0; a signature that isn't 16 bytes long is left out.
    """
    millis = lambda c: F.coalesce(F.unix_millis(c), F.lit(0))
    number: Column = F.coalesce(F.create_map(*[F.lit(x) for pair in STATUS_NUMBERS.items() for x in pair])[F.col("status")], F.lit(0))
    lease = F.create_map(F.lit(LEASE), F.unix_millis("leased_at").cast("string"))
    others = F.map_filter(F.coalesce("metadata", F.create_map().cast("map<string,string>")), lambda k, v: k != LEASE)
    return db.select(
        "url", number.alias("status"), millis("fetch_time").alias("fetchTime"), millis("modified_time").alias("modifiedTime"),
        F.least("fetch_interval", F.lit(LONGEST_INTERVAL)).cast("int").alias("fetchInterval"), "retries", "score",
        F.when(F.octet_length("signature") == 16, F.col("signature")).alias("signature"), "extend",
        F.when(F.col("leased_at").isNull(), F.col("metadata")).otherwise(F.map_concat(others, lease)).alias("metaData"))


def exchange_crawl_state(spark: SparkSession, root: str) -> DataFrame:
    """The crawl state as the written files hold it."""
    use_utc(spark)
    out = work_dir(spark, "exchange_crawl_state")
    write_avro_pairs(crawl_records(read_table(spark, root, "crawl_db")), "url", out, CRAWL_RECORD)
    names = {"fetchTime": "fetch_time", "modifiedTime": "modified_time", "fetchInterval": "fetch_interval", "metaData": "metadata"}
    return scan_keyed(spark, out).withColumnsRenamed(names)


EXCHANGE_SQL = """
SELECT url AS key, CASE status WHEN 'db_unfetched' THEN 1 WHEN 'db_fetched' THEN 2 WHEN 'db_gone' THEN 3 WHEN 'db_redir_temp' THEN 4
                               WHEN 'db_redir_perm' THEN 5 WHEN 'db_notmodified' THEN 6 ELSE 0 END AS status,
       coalesce(CAST(floor(epoch_us(fetch_time) / 1000) AS BIGINT), 0) AS fetch_time,
       coalesce(CAST(floor(epoch_us(modified_time) / 1000) AS BIGINT), 0) AS modified_time,
       least(fetch_interval, 2147483647)::INTEGER AS fetch_interval, retries, score,
       CASE WHEN octet_length(signature) = 16 THEN signature END AS signature, extend,
       CASE WHEN leased_at IS NULL THEN metadata
            ELSE map_concat(coalesce(metadata, MAP {}), MAP {'_ngt_': CAST(floor(epoch_us(leased_at) / 1000) AS BIGINT)::VARCHAR}) END AS metadata
FROM crawl_db
"""
