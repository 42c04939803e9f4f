"""Event streams written in a format that is chosen by name, and read back without loss."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Encoding:
    """A Spark file format with the options that make it give back what it was given."""
    format: str
    options: dict[str, str] = field(default_factory=dict)


#: json: one object per text line, binary columns in base64 (so line breaks and invalid UTF-8 survive), times with all microseconds.
ENCODINGS = {
    "json": Encoding("json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "compression": "gzip"}),
    "parquet": Encoding("parquet"),
}


def encoding(name: str) -> Encoding:
    if name not in ENCODINGS:
        raise ValueError(f"unknown format {name!r}; known: {', '.join(ENCODINGS)}")
    return ENCODINGS[name]


def write_encoded(stream: DataFrame, name: str, out: str, checkpoint: str) -> StreamingQuery:
    """Write what the stream has to `out` in the named format.

    The sink's log lists the files of each finished batch. So a query that starts again with its
    checkpoint goes on where it stopped, and a batch that is written twice counts once.
    """
    chosen = encoding(name)
    return (stream.writeStream.format(chosen.format).options(**chosen.options).option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_encoded(spark: SparkSession, name: str, out: str, schema: StructType) -> DataFrame:
    """The rows that write_encoded has written in the named format."""
    chosen = encoding(name)
    return spark.read.format(chosen.format).options(**chosen.options).schema(schema).load(out)
