"""Token ids of documents in binary files that trainers can read from any place.

Texts are encoded by a byte-level BPE tokenizer, with an end id after each, and written in ascending
order of doc_id. A file holds ids in blocks of a fixed number. Of each block, the lowest bytes of all
ids stand together, then the next bytes, and so on; each of these planes is compressed with zstandard
by itself. An index of the blocks at the end of the file leads to any id without reading what lies
before it, and a table of the documents follows.

    planes | documents (Arrow) | blocks (Arrow) | bytes of these two tables | FORMAT

Each task writes its own files, block by block, so memory doesn't depend on a file's size. The table
`index` in the same folder lists the files of the tasks that succeeded; files of lost attempts aren't
in it. The folder may be any that Spark and pyarrow's file systems both reach.

Null texts count as empty: they consist of the end id. Rows may repeat; each has its place, those of
one doc_id next to each other. Rows without doc_id come first.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.tables import documents, stored, text_slices, tokenizer_file
from driftnet.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END = 2

FORMAT = b"IDPLANE1"
#: Ids in a block; ids in a file, from which on the task begins another; ids that are read at a time.
BLOCK, FILE, STEP = 1 << 16, 1 << 27, 1 << 20
#: Words whose ids a task remembers at a time, and bytes of text that it encodes at a time.
REMEMBERED, SLICE = 700_000, 1 << 22

#: White space that a tokenizer doesn't split like the spaces and line ends between words.
LONG_SPACE = regex.compile(r"\s\s\s|\s\s\Z")
WORD = regex.compile(r"\n?\S+")


class WordIds(dict):
    """Token ids of words in little-endian bytes, as far as they are remembered.

    A word stands for itself with the space before it, or with the line end that it begins with.
    """

    def __init__(self, tokenizer: str) -> None:
        """tokenizer: content of a tokenizers JSON file with a byte-level BPE model."""
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.type = id_type(self.tokenizer.get_vocab_size())
        self.first = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space or line end
        self.first[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = len(self.ids("\n"))

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.ids(word if word[:1] == "\n" else f" {word}").tobytes()
        return found

    def learn(self, words: list[str]) -> None:
        """Encode new words in one text, which is much faster than one by one."""
        new = [w for w in words if w not in self and WORD.fullmatch(w)]
        ids = self.ids("".join([w if w[0] == "\n" else f" {w}" for w in new]))
        cuts = np.append(np.flatnonzero(self.first[ids]), len(ids)) * self.type.itemsize
        if len(cuts) == len(new) + 1:
            raw, cuts = ids.tobytes(), cuts.tolist()
            self.update(zip(new, [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]))

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text and the end id, as binary values."""
        texts = pc.fill_null(texts, "")
        apart = {i: t for i, t in enumerate(texts.to_pylist()) if LONG_SPACE.search(f"\n{t}") or any(s in t for s in self.special)}
        if apart:
            texts = pc.if_else(pa.array([i in apart for i in range(len(texts))]), "", texts)
        # Each text begins with a line end, so that its first word has none of a space; its tokens are left out again.
        lines = pc.replace_substring(pc.binary_join_element_wise("", texts, "\n"), "\n", " \n")
        words = pc.split_pattern(lines, " ")
        bounds, coded = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        different, place = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self) > REMEMBERED:
            self.clear()
        self.learn(different)
        ids = [self[w] for w in different]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.type.itemsize
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        sizes[bounds[:-1]] = 0  # what is before the line end that was put there
        starts[bounds[:-1] + 1] += self.line_end
        sizes[bounds[:-1] + 1] -= self.line_end
        ends = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(b"".join(ids), self.type)[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[bounds]
        ids, bounds = np.insert(ids, bounds[1:], end), (bounds + np.arange(len(bounds))) * self.type.itemsize
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])
        if apart:
            last = np.array([end], self.type).tobytes()
            found = pa.array([self.ids(apart[i]).tobytes() + last if i in apart else x for i, x in enumerate(found.to_pylist())], pa.binary())
        return found


def id_type(size: int) -> np.dtype:
    """The narrowest type for the ids of a vocabulary."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def token_ids(spark: SparkSession, tokenizer: str, end: int) -> Callable[[Column], Column]:
    """A column function: the ids of a text and the end id, in the vocabulary's narrowest type."""
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    @F.arrow_udf("binary")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        worker = shared.value  # stays with the Python worker, so the words that one task learns serve the next
        if "words" not in worker:
            worker["words"] = WordIds(worker["tokenizer"])
        words = worker["words"]
        for texts in columns:
            yield pa.concat_arrays([words.encode(part, end) for part in text_slices(texts, SLICE)] or [pa.array([], pa.binary())])

    return encoded


def table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes one file. Documents are added in batches: their ids one after another, and how many each has."""

    def __init__(self, out: pa.NativeFile, type: np.dtype) -> None:
        self.out, self.type, self.held, self.at, self.n_tokens = out, type, np.zeros(0, type), 0, 0
        self.blocks: list[list[int]] = []
        self.documents: list[pa.Table] = []

    def write_block(self, ids: np.ndarray) -> None:
        planes = [pa.compress(np.ascontiguousarray(plane), codec="zstd", asbytes=True) for plane in ids.view(np.uint8).reshape(len(ids), -1).T]
        self.blocks.append([self.at, *map(len, planes)])
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(pa.table({"doc_id": doc_ids, "n_tokens": pa.array(sizes, pa.int64())}))
        self.n_tokens += len(ids)
        ids = np.concatenate([self.held, ids])
        full = len(ids) - len(ids) % BLOCK
        for start in range(0, full, BLOCK):
            self.write_block(ids[start:start + BLOCK])
        self.held = ids[full:].copy()

    def close(self) -> None:
        if len(self.held):
            self.write_block(self.held)
        tables = [table_bytes(pa.concat_tables(self.documents)), table_bytes(pa.table({"place": pa.array(self.blocks, pa.list_(pa.int64()))}))]
        self.out.write(b"".join(tables) + np.array([*map(len, tables), self.n_tokens, self.type.itemsize], "<u8").tobytes() + FORMAT)
        self.out.close()


class TokenFile:
    """Reads ids from any place of a file: `documents` (doc_id, n_tokens), and `ids` from one place up to another."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, size = file, file.size()
        tail = file.read_at(40, size - 40)
        if tail[32:] != FORMAT:
            raise ValueError("not a file of token ids")
        documents, blocks, self.n_tokens, width = np.frombuffer(tail[:32], "<u8").tolist()
        self.type = np.dtype(f"<u{width}")
        self.documents = pa.ipc.open_stream(file.read_at(documents, size - 40 - blocks - documents)).read_all()
        self.blocks = pa.ipc.open_stream(file.read_at(blocks, size - 40 - blocks)).read_all()["place"].to_pylist()

    def block(self, number: int) -> np.ndarray:
        n, (at, *sizes) = min(BLOCK, self.n_tokens - number * BLOCK), self.blocks[number]
        data, cuts = self.file.read_at(sum(sizes), at), np.cumsum([0, *sizes])
        planes = [np.frombuffer(pa.decompress(data[a:b], n, codec="zstd"), np.uint8) for a, b in zip(cuts[:-1], cuts[1:])]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view(self.type).ravel()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from place `start` up to `end` as unsigned 32-bit numbers."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first = start // BLOCK
        return np.concatenate([self.block(i) for i in range(first, -(-end // BLOCK))])[start - first * BLOCK:end - first * BLOCK].astype("<u4")


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> None:
    """Write the token ids of docs (doc_id, text) into files in `folder`, which may not hold an index yet."""
    from tokenizers import Tokenizer
    type = id_type(Tokenizer.from_str(tokenizer).get_vocab_size())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        written, file = [], None
        for batch in batches:
            if file is None:
                name = f"{uuid.uuid4().hex}.ids"
                file = TokenFileWriter(system.open_output_stream(f"{path}/{name}"), type)
            raw = batch.column("ids").cast(pa.large_binary())
            bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
            file.add(batch.column("doc_id"), np.diff(bounds) // type.itemsize, np.frombuffer(raw.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view(type))
            if file.n_tokens >= FILE:
                file.close()
                written.append((name, file.n_tokens))
                file = None
        if file is not None:
            file.close()
            written.append((name, file.n_tokens))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"file": name, "part": part, "place": i, "n_tokens": n} for i, (name, n) in enumerate(written)],
                                         pa.schema([("file", pa.string()), ("part", pa.int32()), ("place", pa.int32()), ("n_tokens", pa.int64())]))

    ids = stored(docs.select("doc_id", token_ids(docs.sparkSession, tokenizer, end)("text").alias("ids")), "token-ids", "zstd")
    order = ["doc_id", F.xxhash64("ids")]  # the hash parts rows of one doc_id among tasks
    ids.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "file string, part int, place int, n_tokens long").write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (little-endian unsigned 32-bit numbers) of each document in `folder`."""
    index = spark.read.parquet(f"{folder}/index")
    before = F.sum("n_tokens").over(Window.orderBy("part", "place")) - F.col("n_tokens")  # a row a file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                with system.open_input_file(f"{path}/{name}") as opened:
                    file = TokenFile(opened)
                    bounds, first = np.append(0, np.cumsum(file.documents["n_tokens"].to_numpy())), 0
                    while first < len(bounds) - 1:
                        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + STEP, side="right")) - 1)
                        own = bounds[first:last + 1]
                        ids = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer((own - own[0]) * 4), pa.py_buffer(file.ids(int(own[0]), int(own[-1])))])
                        yield pa.RecordBatch.from_arrays([file.documents["doc_id"].slice(first, last - first).combine_chunks(), pa.array(before + own[:-1]), pa.array(np.diff(own)), ids.cast(pa.binary())],
                                                         names=["doc_id", "start", "n_tokens", "ids"])
                        first = last

    return index.select("file", before.alias("before")).repartition(max(1, index.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def written_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the token files, and a checksum of its ids, as read back from them."""
    folder = work_dir(spark, "token-files")
    write_tokens(documents(spark, sf_dir), tokenizer_file(TOKENIZER), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
