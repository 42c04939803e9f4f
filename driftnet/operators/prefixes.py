"""The longest and the shortest of a table of prefixes that each text starts with.

Prefixes and texts are sorted together. What starts with a prefix then follows it without a gap, so one
pass with a stack of open prefixes knows all those of each text: the top is the longest, the bottom the
shortest. Tasks hold neighbouring ranges of the order. Prefixes that reach from one range into the next
are handed on: few, as all of them start the same text, the first of that range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.session import checkpoint_root


def open_prefixes(stack: list[str], text: str) -> list[str]:
    """Drop those from the stack that text doesn't start with."""
    while stack and not text.startswith(stack[-1]):
        stack.pop()
    return stack


def match_prefixes(texts: DataFrame, column: str, prefixes: DataFrame) -> DataFrame:
    """texts with columns `longest` and `shortest`: of the prefixes (one column), those that `column` starts with.

    Null if there is none. Texts are compared character by character, case included. Rows whose text is
    null are left out, and so are null prefixes.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    known = prefixes.select(F.col(prefixes.columns[0]).alias("key")).filter("key is not null").distinct()
    rows = texts.filter(F.col(column).isNotNull()).select(F.col(column).alias("key"), F.struct(*texts.columns).alias("row"))
    both = known.select("key", F.lit(None).cast(rows.schema["row"].dataType).alias("row")).unionByName(rows).withColumn("is_text", F.col("row").isNotNull())
    # The id lets a frequent text span several ranges. They are written once, so that both passes see the same.
    spread = both.withColumn("id", F.monotonically_increasing_id()).repartitionByRange("key", "is_text", "id")
    ranges = spread.drop("id").sortWithinPartitions("key", "is_text").checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, stack = None, None, []
        for batch in batches:
            for key, is_text in zip(batch.column("key").to_pylist(), batch.column("is_text").to_pylist()):
                first, last = key if first is None else first, key
                if not is_text:
                    open_prefixes(stack, key).append(key)
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "open": open_prefixes(stack, last)}],
                                             pa.schema([("part", pa.int32()), ("first", pa.string()), ("open", pa.list_(pa.string()))]))

    handed, reach = {}, []
    for part in sorted(ranges.select("key", "is_text").mapInArrow(ends, "part int, first string, open array<string>").collect()):
        handed[part.part] = [p for p in reach if part.first.startswith(p)]
        reach = handed[part.part] + part.open

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(handed.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            at, longest, shortest = [], [], []
            for i, (key, is_text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("is_text").to_pylist())):
                open_prefixes(stack, key)
                if is_text:
                    at.append(i)
                    longest.append(stack[-1] if stack else None)
                    shortest.append(stack[0] if stack else None)
                else:
                    stack.append(key)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(at, pa.int64())), pa.array(longest, pa.string()), pa.array(shortest, pa.string())],
                                             names=["row", "longest", "shortest"])

    found = ranges.mapInArrow(match, f"row {rows.schema['row'].dataType.simpleString()}, longest string, shortest string")
    return found.select("row.*", "longest", "shortest")
