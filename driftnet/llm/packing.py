"""Pack tokenised documents into training sequences of a fixed length, leaving little of them empty.

Documents become token ids with a separator after each; only those that are longer than a sequence
are cut. How to fill sequences depends on the pieces' lengths alone, and those have at most as many
values as a sequence has places. So the histogram of lengths goes to the driver, however many
documents there are, and the configuration linear program is solved over it: which combinations of
lengths to fill a sequence with, and how often. Multiplicative weights price the lengths, a knapsack
dynamic program finds the best combinations at those prices, and covered lengths get cheaper. The
solution is rounded down; what is left is filled in by largest fit.

The plan then says which sequence and place the n-th piece of each length takes. Spark numbers the
pieces of a length in parallel, in buckets, so a length that many copies share doesn't gather.

Null and empty texts consist of the separator alone. Rows may repeat: each row is packed.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.tables import documents, stored, text_slices, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
SEPARATOR = 1
SEQUENCE = 4096

#: Rounds of pricing, step of the weights, and how close to the best a combination must come.
ROUNDS, STEP, NEAR = 40, 0.2, 0.005
#: New words after which a task forgets those that it hasn't met since as many words ago.
REMEMBERED = 250_000
#: Characters that never join a letter before them to one token.
MARKS = string.punctuation.encode()
#: Matches words of the letters a to z and those of Latin-1, whose lower case and normal form are the same everywhere.
LATIN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch
#: The letters by which byte-level tokenizers write the bytes 0 to 255; white space stays as it is.
BYTE_LETTERS = "".join(map(chr, range(256))).translate({b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173]) if b != 32})
#: Bytes of text whose words are encoded at a time.
SLICE = 1 << 20
#: Buckets in which the pieces of a length are numbered, and rows for which there is one more.
BUCKETS, BUCKET_ROWS = 256, 10_000_000


class WordIds(dict):
    """Token ids of words (little-endian unsigned 32-bit numbers), as far as they are remembered.

    Most words of a large corpus occur once, a few again and again. So words come in two generations:
    when the younger one is full, it becomes the older one, and only words that are met again stay.
    """

    def __init__(self, tokenizer: str) -> None:
        """tokenizer: content of a tokenizers JSON file with an end-of-word suffix, for which white space parts words and case doesn't matter."""
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Words of Latin letters need no normalizing and no rules for parting them, which take as long as the merges.
        self.letters = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(tokenizer)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.special = [t["content"].encode() for t in json.loads(tokenizer)["added_tokens"]]
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        self[word] = found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def recall(self, words: set[bytes]) -> set[bytes]:
        """Take words over from the older generation; return those that neither knows."""
        new = set(filterfalse(self.__contains__, words))  # set operations would walk through all that is remembered
        known = list(filter(self.older.__contains__, new))
        self.update(zip(known, map(self.older.__getitem__, known)))
        return new.difference(known)

    def learn(self, words: set[bytes]) -> None:
        """Encode new words. Those of Latin letters go to the tokenizer in one text, which is much faster."""
        new = list(self.recall(words))
        stems = [w.rstrip(MARKS) for w in new]  # marks behind a word are a token of their own
        unknown = self.recall(set(stems))
        plain = [s for s in unknown if s.isalpha()]
        accented = [s for s in unknown if not s.isascii() and LATIN(s)]
        self.update(self.ids_of(plain + accented))
        for word, stem in zip(new, stems):
            if len(word) > len(stem) and stem in self:
                self[word] = self[stem] + self[word[len(stem):]]

    def ids_of(self, words: list[bytes]) -> Iterable[tuple[bytes, bytes]]:
        """Words of Latin letters with their ids; none if the tokenizer takes a letter for something else."""
        text = codecs.charmap_decode(b" ".join(words).decode().lower().encode(), "strict", BYTE_LETTERS)[0]
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        raw = ids.tobytes()
        return zip(words, [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]) if len(cuts) == len(words) + 1 else ()

    def words_of(self, text: str) -> list[bytes]:
        """The words of a text, with A to Z in lower case unless that makes up a special token."""
        raw = text.encode()
        lower = raw.lower()
        return (raw if any(s in lower for s in self.special) else lower).split()

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        parts = [self.words_of(t) for t in texts]
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        self.learn(set().union(*parts))
        return [b"".join(map(self.__getitem__, p)) + end for p in parts]


def token_ids(spark: SparkSession, tokenizer: str, separator: int = SEPARATOR) -> Callable[[Column], Column]:
    """A column function: the ids of a text and the separator, as little-endian unsigned 32-bit numbers."""
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    @F.arrow_udf("binary")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        worker = shared.value  # stays with the Python worker, so the words that one task learns serve the next
        if "words" not in worker:
            worker["words"] = WordIds(worker["tokenizer"])
        words, end = worker["words"], np.array([separator], "<u4").tobytes()
        for texts in columns:
            for part in text_slices(texts, SLICE):  # the ids of a whole batch would take more memory than its texts
                yield pa.array(words.encode([t or "" for t in part.to_pylist()], end), pa.binary())

    return encoded


def cut(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, separator: int = SEPARATOR) -> DataFrame:
    """doc_id, piece, start, length and ids of each piece of at most `size` tokens."""
    encoded = token_ids(docs.sparkSession, tokenizer, separator)
    places = F.sequence(F.lit(0), F.floor((F.octet_length("all") - 1) / F.lit(4 * size)).cast("int"))
    return (docs.select("doc_id", encoded("text").alias("all"))
            .select("doc_id", "all", F.explode(places).alias("piece"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"),
                    F.expr(f"substring(all, piece * {4 * size} + 1, {4 * size})").alias("ids"))
            .select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def best_fillings(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to `size`: the highest price that lengths can fill it with, and the last length used (0: leave a place empty)."""
    best, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        best[room], last[room] = best[room - 1], 0
        if n := fits[room]:
            values = best[room - lengths[:n]] + prices[:n]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], last[room] = values[i], lengths[i]
    return best, last


def combination(first: int, last: np.ndarray, size: int) -> tuple[int, ...]:
    """The best filling of a sequence that holds the length `first`."""
    found, room = [first], size - first
    while room > 0:
        if last[room]:
            found.append(int(last[room]))
        room -= max(1, last[room])
    return tuple(sorted(found, reverse=True))


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, size: int) -> dict[tuple[int, ...], float]:
    """How often to use which combination of lengths, by multiplicative weights."""
    prices, plan = lengths / size, {}
    place = {int(v): i for i, v in enumerate(lengths)}
    for _ in range(ROUNDS):
        best, last = best_fillings(lengths, prices, size)
        values = prices + best[size - lengths]
        covered = np.zeros(len(lengths))
        for i in np.flatnonzero(values >= (1 - NEAR) * values.max()):
            chosen = combination(int(lengths[i]), last, size)
            times = counts[i] / chosen.count(int(lengths[i]))
            plan[chosen] = plan.get(chosen, 0) + times / ROUNDS
            for v in chosen:
                covered[place[v]] += times
        # Of each length, its count is wanted: what is covered more often gets cheaper, the rest dearer.
        prices = prices * np.exp(-STEP * np.clip(covered / counts - 1, -1, 1) / np.sqrt(ROUNDS))
    return plan


def whole_plan(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and their numbers of uses that place every piece exactly once."""
    left = dict(zip(lengths.tolist(), counts.tolist()))
    plan: list[tuple[tuple[int, ...], int]] = []
    if not left:
        return plan

    def use(chosen: tuple[int, ...], most: float) -> None:
        times = int(min(most, *(left[v] // chosen.count(v) for v in set(chosen))))
        if times > 0:
            plan.append((chosen, times))
            for v in chosen:
                left[v] -= times

    for chosen, times in sorted(fractional_plan(lengths, counts, size).items(), key=lambda x: (size - sum(x[0]), -x[1], x[0])):
        use(chosen, times)
    rest = np.array(sorted(v for v, n in left.items() if n), np.int64)
    while len(rest):
        chosen, room = [], size
        while (i := int(np.searchsorted(rest, room, side="right")) - 1) >= 0:
            v = int(rest[i])
            more = min(room // v, left[v] - chosen.count(v))
            if more <= 0:
                smaller = [int(w) for w in rest[:i][::-1] if left[int(w)] > chosen.count(int(w))][:1]
                if not smaller:
                    break
                v, more = smaller[0], min(room // smaller[0], left[smaller[0]])
            chosen += [v] * more
            room -= more * v
        use(tuple(chosen), np.inf)
        rest = np.array([v for v in rest if left[int(v)]], np.int64)
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first piece of that length, pieces to a sequence, first sequence, offset; sorted."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, times in plan:
        offset = 0
        for v in sorted(set(chosen), reverse=True):
            n = chosen.count(v)
            rows.append((v, used.get(v, 0), n, sequence, offset))
            used[v] = used.get(v, 0) + n * times
            offset += n * v
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def numbered(pieces: DataFrame) -> DataFrame:
    """Add `number`: from 0, for the pieces of each length."""
    buckets = F.lit(max(BUCKETS, pieces.count() // BUCKET_ROWS))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), buckets))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return (pieces.withColumn("within", F.row_number().over(within)).join(firsts, ["length", "bucket"])
            .withColumn("number", F.col("first") + F.col("within") - 1).drop("bucket", "within", "first"))


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset to pieces, a stored table with doc_id, piece and length (1 to size)."""
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()
    table = slots(whole_plan(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), size))
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number, plan = length.to_numpy(), number.to_numpy(), shared.value
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        ends = np.searchsorted(plan[:, 0], length, side="right")
        starts = np.searchsorted(plan[:, 0], length, side="left")
        for i, (a, b) in enumerate(zip(starts, ends)):
            _, first, n, at, before = plan[a + np.searchsorted(plan[a:b, 1], number[i], side="right") - 1]
            k = number[i] - first
            sequence[i], offset[i] = at + k // n, before + k % n * length[i]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    return (numbered(pieces).withColumn("slot", placed("length", "number"))
            .select(*pieces.columns, "slot.sequence_id", "slot.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = cut(docs, tokenizer, size).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"), size)


def sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids."""
    pieces = stored(cut(docs, tokenizer, size), "pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pack(pieces, size).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of SEQUENCE tokens."""
    return pack_documents(documents(spark, sf_dir), tokenizer_file(TOKENIZER))
