"""Hosts, known suffixes and registered domains, and the choice of a redirect's representative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.functions.urls import is_ipv4, url_host, url_path


def suffix_table(spark: SparkSession, suffixes: list[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in suffixes], "suffix string")


def host_suffixes(host: Column) -> Column:
    """Every '.'-led tail of a host: 'a.b.test' -> ['.b.test', '.test']."""
    parts = F.split(host, r"\.", -1)
    n = F.size(parts)
    return F.when(n > 1, F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                     lambda i: F.concat(F.lit("."), F.array_join(F.slice(parts, i, n), "."))))


def longest_suffix(df: DataFrame, host: str, suffixes: DataFrame, out: str = "suffix") -> DataFrame:
    """Longest listed suffix that `host` ends with (null when none).

    Distinct hosts explode into their tails, which equi-join the (size-checked, broadcast)
    suffix list; max_by keeps the longest. The per-host answer joins back on the host, where
    adaptive skew handling splits a host that holds a large share of the rows.
    """
    hosts = df.select(F.col(host).alias("_host")).filter(F.col("_host").isNotNull()).distinct()
    tails = hosts.select("_host", F.explode(host_suffixes(F.col("_host"))).alias("_tail"))
    hits = tails.join(suffixes.select(F.col("suffix").alias("_tail")), "_tail")
    best = hits.groupBy("_host").agg(F.max_by("_tail", F.length("_tail")).alias(out))
    return df.join(best, F.col(host) == F.col("_host"), "left").drop("_host")


def registered_domain(host: Column, suffix: Column) -> Column:
    """Longest suffix plus the one label before it; an IPv4 host is its own domain."""
    head = F.substring(host, F.lit(1), F.length(host) - F.length(suffix))
    label = F.substring_index(head, ".", -1)
    return (F.when(is_ipv4(host), host)
            .when(suffix.isNotNull() & (label != ""), F.concat(label, suffix)))


def attach_domains(df: DataFrame, url: str, suffixes: DataFrame) -> DataFrame:
    with_host = df.withColumn("host", url_host(F.col(url)))
    return (longest_suffix(with_host, "host", suffixes, "_suffix")
            .withColumn("domain", registered_domain(F.col("host"), F.col("_suffix"))).drop("_suffix"))


def _segments(path: Column) -> Column:
    return F.size(F.filter(F.split(path, "/", -1), lambda s: s != ""))


def choose_representative(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Representative of each redirect (source, target, code).

    Other or unknown domain: target. Permanent (301): source only when it is a root page.
    Temporary (302): the root page if exactly one is; two non-root pages on one host: fewer
    path segments, then shorter; otherwise fewer host labels. Ties keep the source.
    """
    s = attach_domains(pairs, "source", suffixes).withColumnRenamed("host", "_sh").withColumnRenamed("domain", "_sd")
    t = attach_domains(s, "target", suffixes).withColumnRenamed("host", "_th").withColumnRenamed("domain", "_td")
    src, tgt = F.col("source"), F.col("target")
    s_root, t_root = url_path(src) == "/", url_path(tgt) == "/"
    s_seg, t_seg = _segments(url_path(src)), _segments(url_path(tgt))
    s_lab, t_lab = F.size(F.split("_sh", r"\.")), F.size(F.split("_th", r"\."))
    by_labels = F.when(t_lab < s_lab, tgt).otherwise(src)
    same_host_pick = (F.when(t_seg < s_seg, tgt).when(t_seg > s_seg, src)
                      .when(F.length(tgt) < F.length(src), tgt).otherwise(src))
    temp = (F.when(s_root & ~t_root, src).when(t_root & ~s_root, tgt)
            .when(~s_root & ~t_root & (F.col("_sh") == F.col("_th")), same_host_pick)
            .otherwise(by_labels))
    rep = (F.when(F.col("_sd").isNull() | F.col("_td").isNull() | (F.col("_sd") != F.col("_td")), tgt)
           .when(F.col("code") == 301, F.when(s_root, src).otherwise(tgt))
           .otherwise(temp))
    return t.withColumn("representative", rep).drop("_sh", "_sd", "_th", "_td")
