"""Tokenizers as small per-row helpers: Latin letter/digit/mixed spans after width, accent and
case folding, and dictionary segmentation of Chinese text (all words, and one best path).

They are pandas UDFs over Arrow batches and return arrays of spans; exploding, ranking,
joining and counting happen in Spark.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dictionary words, measure words and numeral characters of the Chinese segmenter.
CJK_WORDS = "手机 网络 数据 文件 服务 系统 用户 时间 价格 商品 市场 城市 公司 学校 音乐 图片 视频 电脑".split()
MEASURE_WORDS = "个 件 台 条 张 本 位 次 元 斤".split()
NUMERALS = "一二三四五六七八九十百千万"

_LETTERS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"[0-9]+(?:[.,][0-9]+)*")
_MIXED = re.compile(r"[a-z0-9]+(?:[#&+\-.@_][a-z0-9]+)*")
_CONNECTORS = set("#&+-.@_")


def fold(text: str) -> str:
    """NFKC (full-width to ASCII), accents removed (NFD, combining marks dropped), lower-cased."""
    if text.isascii():
        return text.lower()
    t = unicodedata.normalize("NFD", unicodedata.normalize("NFKC", text))
    if t.isascii():
        return t.lower()
    return _COMBINING.sub("", t).lower()


def _char_class(codes) -> str:
    """A regular-expression character class of the given ascending code points, as ranges."""
    parts, start, prev = [], None, None
    for c in codes:
        if start is not None and c == prev + 1:
            prev = c
            continue
        if start is not None:
            parts.append(f"{re.escape(chr(start))}-{re.escape(chr(prev))}")
        start = prev = c
    if start is not None:
        parts.append(f"{re.escape(chr(start))}-{re.escape(chr(prev))}")
    return "[" + "".join(parts) + "]"


# Every code point with a non-zero canonical combining class (the marks NFD splits off).
_COMBINING = re.compile(_char_class(c for c in range(0x110000) if unicodedata.combining(chr(c))))


_HAS_LETTER = re.compile(r"[a-z]")
_HAS_DIGIT = re.compile(r"[0-9]")


def span_type(term: str) -> str:
    has_l = _HAS_LETTER.search(term) is not None
    if not _CONNECTORS.isdisjoint(term) or (has_l and _HAS_DIGIT.search(term) is not None):
        return "mixed"
    return "letter" if has_l else "arabic"


def latin_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Distinct letter, digit and mixed spans of the folded text, sorted by (start, end)."""
    f = fold(text)
    spans = {m.span(): (m.group(0), "letter") for m in _LETTERS.finditer(f)}
    for m in _DIGITS.finditer(f):
        t = m.group(0)
        spans[m.span()] = (t, "mixed" if "." in t else "arabic")
    for m in _MIXED.finditer(f):
        k = m.span()
        if k not in spans:
            t = m.group(0)
            spans[k] = (t, span_type(t))
    return [(s, e, t, ty) for (s, e), (t, ty) in sorted(spans.items())]


# Code point ranges treated as Chinese characters.
CJK_RANGES = ((0x4E00, 0x9FFF), (0x3400, 0x4DBF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F))


_CJK_CHAR = re.compile("[" + "".join(f"{chr(lo)}-{chr(hi)}" for lo, hi in CJK_RANGES) + "]")


def is_cjk(c: str) -> bool:
    return _CJK_CHAR.match(c) is not None


class Segmenter:
    def __init__(self, words=CJK_WORDS, measures=MEASURE_WORDS, numerals=NUMERALS):
        self.words = set(words)
        self.max_len = max((len(w) for w in self.words), default=1)
        self.measures = set(measures)
        self.numerals = set(numerals)
        chars = set("".join(self.words)) | self.measures | self.numerals
        ranges = "".join(f"{chr(lo)}-{chr(hi)}" for lo, hi in CJK_RANGES)
        self._runs = re.compile("[" + ranges + "".join(re.escape(c) for c in sorted(chars)) + "]+")

    def all_spans(self, text: str) -> list[tuple[int, int, str]]:
        """Every dictionary word (overlaps too), numeral runs, numeral + measure word, and each
        CJK character no span covers, as distinct (start, end, term) sorted by (start, end).

        Only runs of Chinese or dictionary characters can hold a span, so the scan visits those
        runs and skips Latin text in one regular-expression step.
        """
        spans = set()
        for run in self._runs.finditer(text):
            lo, hi = run.span()
            found = set()
            for i in range(lo, hi):
                for j in range(i + 1, min(hi, i + self.max_len) + 1):
                    if text[i:j] in self.words:
                        found.add((i, j))
            i = lo
            while i < hi:
                if text[i] in self.numerals:
                    j = i
                    while j < hi and text[j] in self.numerals:
                        j += 1
                    found.add((i, j))
                    if j < hi and text[j] in self.measures:
                        found.add((i, j + 1))
                    i = j
                else:
                    i += 1
            covered = set()
            for s, e in found:
                covered.update(range(s, e))
            for i in range(lo, hi):
                if i not in covered and is_cjk(text[i]):
                    found.add((i, i + 1))
            spans |= found
        return [(s, e, text[s:e]) for s, e in sorted(spans)]

    def best_spans(self, text: str) -> list[tuple[int, int, str]]:
        """One non-overlapping path per cluster of overlapping spans, plus each CJK character of
        the cluster that the chosen path leaves uncovered, as a single-character token.

        Paths are compared by: more characters covered, fewer tokens, longer extent, later end,
        larger product of token lengths, larger position-weighted length (each token's length
        times its 1-based index).
        """
        spans = [(s, e) for s, e, _ in self.all_spans(text)]
        out = []
        cluster: list[tuple[int, int]] = []
        end = -1
        for s, e in spans + [(10 ** 9, 10 ** 9)]:
            if cluster and s >= end:
                path = self._best(cluster)
                covered = {i for a, b in path for i in range(a, b)}
                lo, hi = cluster[0][0], max(b for _, b in cluster)
                path += [(i, i + 1) for i in range(lo, hi) if i not in covered and is_cjk(text[i])]
                out += sorted(path)
                cluster, end = [], -1
            cluster.append((s, e))
            end = max(end, e)
        return [(s, e, text[s:e]) for s, e in out]

    @staticmethod
    def _best(cluster):
        """Best path of a cluster by dynamic programming instead of walking every path.

        Paths ending in the same span with the same token count and the same first start agree on
        extent and end, and extending them by one span adds the same length, multiplies the
        product by the same factor and adds the same position weight. Their order is kept by any
        extension, so one path per (last span, count, first start) state is enough and the result
        is exact.
        """
        if len(cluster) == 1:
            return list(cluster)
        cluster = sorted(cluster)
        states: dict[tuple[int, int, int], tuple[int, int, int, tuple]] = {}
        for j, (s, e) in enumerate(cluster):
            n = e - s
            cand = {(j, 1, s): (n, n, n, ((s, e),))}
            for (i, c, s0), (tot, prod, pw, path) in states.items():
                if cluster[i][1] <= s:
                    k = (j, c + 1, s0)
                    v = (tot + n, prod * n, pw + n * (c + 1), path + ((s, e),))
                    if k not in cand or v[:3] > cand[k][:3]:
                        cand[k] = v
            states.update(cand)

        def rank(item):
            (j, c, s0), (tot, prod, pw, _) = item
            return (tot, -c, cluster[j][1] - s0, cluster[j][1], prod, pw)

        return list(max(states.items(), key=rank)[1][3])


_SEG = Segmenter()

LATIN_SPANS = T.ArrayType(T.StructType([
    T.StructField("start_off", T.IntegerType()), T.StructField("end_off", T.IntegerType()),
    T.StructField("term", T.StringType()), T.StructField("type", T.StringType())]))
CJK_SPANS = T.ArrayType(T.StructType([
    T.StructField("start_off", T.IntegerType()), T.StructField("end_off", T.IntegerType()),
    T.StructField("term", T.StringType())]))
TERMS = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("term", T.StringType()),
    T.StructField("start_off", T.IntegerType()), T.StructField("end_off", T.IntegerType()),
    T.StructField("cjk_single", T.BooleanType())]))


# Characters whose spans are held at a time; as Python objects they take a few hundred times as many bytes.
SLICE = 1 << 17


def text_slices(texts: pd.Series, limit: int = SLICE) -> Iterator[pd.Series]:
    """Consecutive parts of a column of texts, each of at most `limit` characters or a single text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        more = len(text or "") + 1
        if i > start and size + more > limit:
            yield texts.iloc[start:i]
            start, size = i, 0
        size += more
    yield texts.iloc[start:]


def _spans_udf(fn, schema, keys):
    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for part in text_slices(texts):
                yield pd.Series([None if t is None else [dict(zip(keys, x)) for x in fn(t)] for t in part], dtype=object)
    return run


tokenize_latin = _spans_udf(latin_spans, LATIN_SPANS, ("start_off", "end_off", "term", "type"))
segment_all = _spans_udf(_SEG.all_spans, CJK_SPANS, ("start_off", "end_off", "term"))
segment_best = _spans_udf(_SEG.best_spans, CJK_SPANS, ("start_off", "end_off", "term"))


def text_terms(text: str) -> list[tuple[int, str, int, int, bool]]:
    """Index terms of a text: Latin spans and all Chinese spans, ranked 1.. by (start, end)."""
    spans = {(s, e): t for s, e, t, _ in latin_spans(text)}
    cjk = {(s, e): t for s, e, t in _SEG.all_spans(text)}
    for k, t in cjk.items():
        spans.setdefault(k, t)
    out = []
    for pos, ((s, e), t) in enumerate(sorted(spans.items()), 1):
        out.append((pos, t, s, e, e - s == 1 and (s, e) in cjk and is_cjk(t)))
    return out


index_terms = _spans_udf(text_terms, TERMS, ("pos", "term", "start_off", "end_off", "cjk_single"))


def term_postings(text: str) -> list[tuple[str, int, list[int]]]:
    """Postings of one text: each index term with its frequency and ascending positions."""
    positions: dict[str, list[int]] = {}
    for pos, term, _, _, _ in text_terms(text):
        positions.setdefault(term, []).append(pos)
    return [(t, len(p), p) for t, p in positions.items()]


POSTINGS = T.ArrayType(T.StructType([
    T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType()))]))
text_postings_of = _spans_udf(term_postings, POSTINGS, ("term", "tf", "positions"))


def postings_array(rows: list[tuple[str | None, ...]]) -> pa.Array:
    """Postings of the texts of each row, as a column. Objects for each posting would take many times the memory."""
    texts, terms, counts, positions, ends, bounds = [], [], [], [], [0], [0]
    for row in rows:
        for i, text in enumerate(row):
            for term, tf, at in term_postings(text) if text is not None else ():
                texts.append(i)
                terms.append(term)
                counts.append(tf)
                positions += at
                ends.append(len(positions))
        bounds.append(len(terms))
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(positions, pa.int32()))
    found = pa.StructArray.from_arrays([pa.array(texts, pa.int32()), pa.array(terms, pa.string()), pa.array(counts, pa.int64()), places], names=["text", "term", "tf", "positions"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("text", T.IntegerType()), *POSTINGS.elementType.fields])))
def all_postings_of(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Postings of several texts of a row, each with the number of its text (from 0).

    With a function call for each text, every task would keep a Python worker for each.
    """
    for columns in batches:
        sizes = sum(pc.fill_null(pc.utf8_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns).cumsum()
        start = 0
        while start < len(sizes):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE, side="right")))
            yield postings_array(list(zip(*[c.slice(start, end - start).to_pylist() for c in columns])))
            start = end


def term_marks(text: str) -> list[tuple[str, int, int]]:
    """Index terms of a text with their place in the text as it is written: (term, start, end).

    Latin terms are found in the folded text, where a letter can be longer or shorter than it was.
    """
    origin = range(len(text)) if text.isascii() else [i for i, c in enumerate(text) for _ in fold(c)]
    at = lambda place: origin[place] if place < len(origin) else len(text)
    return [(t, at(s), at(e)) for s, e, t, _ in latin_spans(text)] + [(t, s, e) for s, e, t in _SEG.all_spans(text)]


def marked_snippet(text: str, marks: list[tuple[str, int, int]], terms: set[str], size: int) -> str | None:
    """About `size` characters around the first of the terms, each in <em>; null when the text has none."""
    found: list[list[int]] = []
    for s, e in sorted((s, e) for t, s, e in marks if t in terms):
        if found and s < found[-1][1]:
            found[-1][1] = max(found[-1][1], e)
        else:
            found.append([s, e])
    if not found:
        return None
    done = max(0, found[0][0] - size // 3)
    end, parts = done + size, []
    for s, e in found:
        if s >= end:
            break
        parts += [text[done:s], "<em>", text[s:e], "</em>"]
        done = e
    return "".join(parts) + text[done:end]


def snippets(text: Column, terms: Column, size: int = 100) -> Column:
    """A column of marked_snippet; rows with one text are tokenized once when they follow each other."""
    @F.pandas_udf("string")
    def run(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        last, marks, out = None, [], []
        for t, w in zip(texts, wanted):
            if t is not None and t != last:
                last, marks = t, term_marks(t)
            out.append(None if t is None or w is None else marked_snippet(t, marks, set(w), size))
        return pd.Series(out, dtype=object)
    return run(text, terms)
