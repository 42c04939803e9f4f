"""Column jobs: allow-list bucketing and filtering, union branches, copies, profiles, cleaning.

Allow-lists join like any table: adaptive execution broadcasts them when their real size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def allow_items(allow_lists: DataFrame, name: str, trim: bool = False, lower: bool = True) -> DataFrame:
    """Distinct items of every allow-list row named `name`, split on ';' (column `item`)."""
    item = F.explode(F.split(F.col("items"), ";", -1))
    items = allow_lists.filter(F.col("filter_name") == name).select(item.alias("item"))
    if trim:
        items = items.select(F.trim("item").alias("item"))
    if lower:
        items = items.select(F.lower("item").alias("item"))
    return items.filter(F.col("item") != "").distinct() if trim else items.distinct()


def bucket_other(df: DataFrame, col: str, items: DataFrame, out: str) -> DataFrame:
    """Values whose lower case is not a (lower-cased) item become 'other'; listed values keep their case."""
    listed = items.select(F.col("item").alias("_item"), F.lit(True).alias("_listed"))
    joined = df.join(listed, F.lower(F.col(col)) == F.col("_item"), "left")
    return (joined.withColumn(out, F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                              .when(F.col("_listed"), F.col(col)).otherwise(F.lit("other")))
            .drop("_item", "_listed"))


def filter_allowed(df: DataFrame, col: Column, items: DataFrame) -> DataFrame:
    """Rows whose value, lower-cased, is an item; no list keeps nothing."""
    listed = items.select(F.col("item").alias("_item"))
    return df.join(listed, F.lower(col) == F.col("_item"), "left_semi")


def union_branch(branches: list[str]) -> Column:
    """Name of the set branch among nullable branch columns (at most one is set)."""
    expr = F.lit(None).cast("string")
    for b in reversed(branches):
        expr = F.when(F.col(b).isNotNull(), F.lit(b)).otherwise(expr)
    return expr


def split_union(df: DataFrame, branches: list[str], id_cols: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per branch: the id columns plus the branch's own fields."""
    out = {}
    for b in branches:
        part = df.filter(F.col(b).isNotNull())
        field = df.schema[b].dataType
        cols = [F.col(f"{b}.{f.name}").alias(f.name) for f in field.fields] if isinstance(field, T.StructType) \
            else [F.col(b)]
        out[b] = part.select(*id_cols, *cols)
    return out


def comparable(df: DataFrame) -> list[Column]:
    """Columns in a groupable form: maps become their entry arrays (content and order kept)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append((F.map_entries(c) if isinstance(f.dataType, T.MapType) else c).alias(f.name))
    return cols


def duplicate_groups(df: DataFrame, id_col: str) -> DataFrame:
    """Groups of rows equal in every column with more than one member: id and copies.

    Rows are grouped by their id and a 96-bit fingerprint of all columns (two independent
    hashes of the row as JSON, which shows where nulls stand), so the shuffle carries ~20 bytes per row
    instead of the whole row; rows with equal fingerprints and ids are equal rows. Partial
    aggregation counts copies per task first, so a group holding a large share of all rows
    costs no more than any other.
    """
    row = F.to_json(F.struct(*comparable(df)), {"ignoreNullFields": "false"})
    fp = [F.xxhash64(row).alias("_h1"), F.hash(F.lit(0x2545F491), row).alias("_h2")]
    return (df.select(F.col(id_col), *fp).groupBy(id_col, "_h1", "_h2").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1).select(id_col, F.col("copies").cast("long")))


def profile_columns(df: DataFrame, partition: Column, name: str = "day") -> DataFrame:
    """Per partition: the row count (column '*') and the non-null count of every column, one pass."""
    aggs = [F.count("*").alias("*")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.groupBy(partition.alias(name)).agg(*aggs)
    names = ["*"] + df.columns
    stack = F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("long").alias("non_null"))
                               for n in names]))
    return wide.select(name, stack)


def head_by_key(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """First n rows in key order (a per-task top-n merged once, never a full sort)."""
    return df.orderBy(*keys).limit(n)


def fingerprint(df: DataFrame, cols: list[str], type_name: str) -> Column:
    """MD5 of the record's JSON form plus its type name: equal records give equal prints."""
    return F.md5(F.concat(F.to_json(F.struct(*[F.col(c) for c in cols])), F.lit(type_name)))


def header_value(headers: Column, name: str) -> Column:
    """Values of a string map whose key equals `name` ignoring case, in map order."""
    return F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name.lower()))


def first_usable(values: Column) -> Column:
    """First value that is not null, not '' and not 'unknown' (any case)."""
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull() & (v != "") & (F.lower(v) != "unknown")),
                            F.lit(1))


# Proxy headers that carry the original client address, in the order they are trusted.
CLIENT_IP_HEADERS = ["x-forwarded-for", "Proxy-Client-IP", "WL-Proxy-Client-IP"]


def resolve_client_ip(headers: Column, peer: Column) -> Column:
    """The client address: the first usable proxy header value, else the peer address."""
    candidates = [header_value(headers, h) for h in CLIENT_IP_HEADERS] + [F.array(peer)]
    return first_usable(F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in candidates]))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def lookup(probes: DataFrame, table: DataFrame, keys: list[str], values: list[str], order: str) -> DataFrame:
    """Values of `table` for each probe's keys, null when absent.

    A key stored more than once resolves to its row with the greatest `order` (the latest
    write wins); the de-duplication is a partial aggregation, so repeated keys cost nothing
    extra in the join.
    """
    latest = (table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
              .select(*keys, "_v.*"))
    return probes.join(latest, keys, "left")
