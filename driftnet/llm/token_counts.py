"""Token counts of texts under a byte-level BPE vocabulary, without making the tokens.

A text is split into words by the vocabulary's pattern, and each word into bytes. The adjacent pair
with the lowest merge rank is merged until no pair has a rank; a heap names the next pair and a
linked list keeps the neighbours, so a word of n bytes takes n log n steps however long it is. A
text has as many tokens as it had bytes, less the merges. Special tokens that occur in a text count
as one token each, as the tokenizers library has it by default.

Null texts count as empty and have no tokens. Rows may repeat; each gets its count.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.tables import documents, text_slices, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
#: A model's context length in tokens.
LIMIT = 512

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words whose counts a task remembers at a time.
REMEMBERED = 400_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts tokens; as a dict it maps the words that it remembers to their numbers of tokens."""

    def __init__(self, vocabulary: str) -> None:
        """vocabulary: the content of a tokenizers JSON file with a byte-level BPE model."""
        super().__init__()
        data = json.loads(vocabulary)
        ids = {token: i for token, i in data["model"]["vocab"].items()}
        self.first = [0] * 256
        for symbol, byte in byte_symbols().items():
            self.first[byte] = ids[symbol]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in data.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)

    def merged(self, word: bytes) -> int:
        """Symbols that are left of a word when no pair of neighbours can be merged."""
        symbols, size, merges = [self.first[b] for b in word], len(word), self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= size or symbols[j] != b:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = new, -1
            left -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get((new, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1], new, symbols[k]))
            if (k := before[i]) >= 0 and (found := merges.get((symbols[k], new))):
                heapq.heappush(heap, (found[0], k, found[1], symbols[k], new))
        return left

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.merged(word.encode())
        return n

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


def token_count(spark: SparkSession, vocabulary: str) -> Callable[[Column], Column]:
    """A column function: the number of tokens of a text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for texts in columns:
            yield pa.array([counter.count(t or "") for part in text_slices(texts) for t in part.to_pylist()], pa.int64())

    return counted


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of docs."""
    counted = token_count(docs.sparkSession, vocabulary)
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), counted("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(documents(spark, sf_dir), tokenizer_file(VOCABULARY))
