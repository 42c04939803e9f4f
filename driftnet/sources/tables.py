"""Readers: tables by name with declared schemas, text lines, mixed inputs, stored periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftnet.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a folder of tables, read with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_text(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of many text files as (path, line); Spark packs small files into few tasks."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def scan_multi(inputs: Iterable[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Each input is mapped by its own function to a common shape; the results feed one job."""
    mapped = [df.transform(fn) for df, fn in inputs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), mapped)


def scan_periods(spark: SparkSession, root: str, frequency: str, periods: Iterable[dt.datetime], schema: StructType) -> DataFrame:
    """Stored rows of one frequency with the given period_start, of all batches under `root`.

    The table's folders are batch=.../frequency=..., and rows lie in order of their period, so that the
    filter skips most of a file. A period that a batch doesn't have is simply absent. `batch` tells which
    one a row came from.
    """
    stored = (spark.read.schema(f"{schema.toDDL()}, batch long, frequency string").option("basePath", root)
              .parquet(f"{root}/batch=*/frequency={frequency}"))
    return stored.filter(F.col("period_start").isin([F.lit(p) for p in sorted(periods)])).drop("frequency")


# Avro's data source class; the short name "avro" is not registered in every deployment.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def scan_keyed(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Keyed Avro datasets of (key, value) records as flat columns: key, then the value's
    fields. Folders are searched recursively; sparse index files are skipped. A record that
    is not a pair gets a null key and keeps its fields."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (spark.read.format(AVRO).option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.avro").load(paths)
          .filter(~F.col("_metadata.file_name").startswith("index")))
    if "key" in df.columns and "value" in df.columns:
        value = df.schema["value"].dataType
        fields = [F.col(f"value.{f.name}").alias(f.name) for f in value.fields] if hasattr(value, "fields") \
            else [F.col("value")]
        return df.select("key", *fields)
    return df.select(F.lit(None).cast("string").alias("key"), "*")
