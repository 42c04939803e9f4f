"""Words that a text repeats over and over with a fixed period, such as loops of a generator or a scraper.

A run is a stretch of consecutive words in which words `period` places apart are equal, with no smaller
period, which no neighbouring word extends. Runs of at least SHORTEST words and REPEATS periods count.

They are found by internal pattern matching. A run with a period from B up to 2 B - 1 holds one of the
text's blocks of B words, for a power of two B, and the same words again one period later. So each
block looks up where it occurs in the window from B to 2 B - 1 words on. The occurrences are neighbours
in the suffix array, where a wavelet tree finds the next place from a given one on without listing the
others. Occurrences in such a window stand at equal distances, so the first, the last and their number
tell them all: up to two are candidate periods themselves; more mean that the block is periodic, and
then the period is how far apart the block's periodic stretch and the next one end, or begin. Each
candidate is extended to both sides as far as the words stay periodic.

All texts of a slice are searched at once, in steps that grow with n log n for n words. Texts in which
no eight words occur twice nearly in a row can't hold a run and are skipped. Memory: some 300 bytes a
word of the texts that are searched. Words are compared by 64-bit hashes that tell upper from lower case.

Words are runs without ASCII white space. Null texts and texts without words have no runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftnet.llm.shingles import BASE, mix
from driftnet.llm.tables import text_slices

SHORTEST, REPEATS = 24, 3
#: Words of the smallest blocks. Runs with a shorter period hold one too, as they have SHORTEST words.
LEAST = 8
#: Places of the table that tells which runs of LEAST words may occur twice.
PLACES = 1 << 20


class WaveletTree:
    """Numbers from 0 to len - 1 in some order; counts and finds those of any stretch by their size.

    Level by level, from the highest bit on, numbers without the bit go before those with it. A bit
    vector with counts per 64 bits tells where a stretch goes.
    """

    def __init__(self, numbers: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.bits = max(1, int(len(numbers)).bit_length())
        for bit in reversed(range(self.bits)):
            zero = (numbers >> bit) & 1 == 0
            packed = np.zeros(len(numbers) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(numbers) + 7) // 8] = np.packbits(zero, bitorder="little")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((packed, before, int(before[-1])))
            numbers = np.concatenate([numbers[zero], numbers[~zero]])

    @staticmethod
    def zeros(level: tuple[np.ndarray, np.ndarray, int], end: np.ndarray) -> np.ndarray:
        """Numbers without the level's bit before each end."""
        packed, before, _ = level
        word = end >> 6
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)))

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each stretch low:high are smaller than its limit."""
        count = np.where(limit >> self.bits > 0, high - low, 0)
        for bit, level in zip(reversed(range(self.bits)), self.levels):
            a, b, one = self.zeros(level, low), self.zeros(level, high), (limit >> bit) & 1 == 1
            count = count + np.where(one & (limit >> self.bits == 0), b - a, 0)
            low, high = np.where(one, level[2] + low - a, a), np.where(one, level[2] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of each stretch low:high that has `rank` smaller ones in it."""
        found = np.zeros(len(low), np.int64)
        for bit, level in zip(reversed(range(self.bits)), self.levels):
            a, b = self.zeros(level, low), self.zeros(level, high)
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, level[2] + low - a, a), np.where(one, level[2] + high - b, b)
        return found


class RepeatedWords:
    """The suffix array of a sequence of words, with the class of each stretch of 1, 2, 4, ... words.

    Equal stretches have one class: the place in the suffix array where suffixes begin that start with it.
    """

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.classes: list[np.ndarray] = []
        key = np.unique(words, return_inverse=True)[1]
        while True:
            order = np.argsort(key, kind="stable")
            new = np.append(True, key[order[1:]] != key[order[:-1]])
            starts = np.flatnonzero(new)
            place = np.zeros(n + 1, np.int64)
            place[order] = np.repeat(starts, np.diff(np.append(starts, n)))
            place[n] = -1
            self.classes.append(place)
            length = 1 << (len(self.classes) - 1)
            if len(starts) == n or length >= n:
                self.order = order
                return
            key = place[:n] * (n + 1) + place[np.minimum(np.arange(n) + length, n)] + 1

    def ends(self, level: int, first: np.ndarray) -> np.ndarray:
        """Where in the suffix array the stretches of a class of this level end."""
        starts = np.unique(self.classes[level][:-1])
        return np.append(starts, len(self.order))[np.searchsorted(starts, first) + 1]

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from i on are equal to those from j on."""
        i, j, start, n = i.copy(), j.copy(), i, len(self.order)
        for level in reversed(range(len(self.classes))):
            same = (self.classes[level][i] == self.classes[level][j]) & (j < n)
            i, j = i + (same << level), j + (same << level)
        return i - start

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before i are equal to those before j, which is greater."""
        i, j, start = i.copy(), j.copy(), i
        for level in reversed(range(len(self.classes))):
            fits = i >= 1 << level
            a, b = np.where(fits, i - (1 << level), 0), np.where(fits, j - (1 << level), 0)
            same = fits & (self.classes[level][a] == self.classes[level][b])
            i, j = i - (same << level), j - (same << level)
        return start - i


def candidates(text: RepeatedWords) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that hold all runs: words from the place on may be equal to those one period later."""
    n, tree, found = len(text.order), WaveletTree(text.order), []
    for level in range(LEAST.bit_length() - 1, len(text.classes)):
        size = 1 << level
        at = np.arange(0, n - size, size)
        low = text.classes[level][at]
        high = text.ends(level, low)
        at, low, high = (x[high - low > 1] for x in (at, low, high))
        if not len(at):
            continue
        before = tree.below(low, high, at + size)
        if size == LEAST:  # shorter periods: a block as long as the period first occurs again one period later
            near = tree.below(low, high, at + 1)
            some = near < before
            found.append((at[some], tree.smallest(low[some], high[some], near[some]) - at[some]))
        number = tree.below(low, high, at + 2 * size) - before
        at, low, high, before, number = (x[number > 0] for x in (at, low, high, before, number))
        first, last = tree.smallest(low, high, before), tree.smallest(low, high, before + number - 1)
        few = number <= 2
        found += [(at[few], first[few] - at[few]), (at[few], last[few] - at[few])]
        at, first, step = at[~few], first[~few], (last - first)[~few] // (number[~few] - 1)
        found += [(at, first + text.forward(first, first + step) - at - text.forward(at, at + step)),
                  (at, first - text.backward(first, first + step) - at + text.backward(at, at + step))]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = (np.concatenate(x) for x in zip(*found))
    return at[period > 0], period[period > 0]


def runs_of(words: np.ndarray) -> np.ndarray:
    """start, length and period of each run in a sequence of words, by start and then period."""
    if len(words) < SHORTEST:
        return np.zeros((0, 3), np.int64)
    text = RepeatedWords(words)
    at, period = candidates(text)
    fits = at + period < len(words)
    at, period = at[fits], period[fits]
    start, length = at - text.backward(at, at + period), text.forward(at, at + period) + period
    length += at - start
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]  # a multiple of the period has the same bounds
    runs = runs[smallest]
    return runs[np.lexsort(runs.T[[2, 0]])]


def may_repeat(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts can hold a run; words are hashes that differ between texts.

    In a run, all stretches of LEAST words but those of the last period occur again one period later.
    """
    n = len(words) - LEAST + 1
    if n < 1:
        return np.zeros(len(bounds) - 1, bool)
    stretch = np.zeros(n, np.uint64)
    for i in range(LEAST):
        stretch *= BASE
        stretch += words[i:i + n]
    place = (mix(stretch) & np.uint64(PLACES - 1)).astype(np.int64)
    again = np.append(0, np.cumsum(np.bincount(place, minlength=PLACES)[place] > 1))
    least = min(max(SHORTEST, REPEATS * q) - q for q in range(1, SHORTEST + 1)) - LEAST + 1
    rows = np.append(0, np.cumsum(again[least:] - again[:-least] == least))
    return np.diff(rows[np.minimum(bounds, len(rows) - 1)]) > 0


def periodic_runs() -> Callable[[Column], Column]:
    """A column function: n_words of a text, its runs, and `collapsed`: its words joined by single spaces, with one period left of each run."""
    def find(texts: list[bytes]) -> tuple[list[int], list[list[dict[str, int]]], list[str]]:
        words = [t.split() for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = np.append(0, np.cumsum(sizes))
        own = mix(np.arange(1, len(words) + 1, dtype=np.uint64))
        hashes = np.fromiter((hash(w) for own in words for w in own), np.int64, int(bounds[-1])).view(np.uint64)
        hashes = mix(hashes ^ np.repeat(own, sizes))
        searched = may_repeat(hashes, bounds)
        at = np.repeat(searched, sizes)
        runs = runs_of(hashes[at])
        text = np.searchsorted(bounds, np.flatnonzero(at)[runs[:, 0]], side="right") - 1
        starts = np.flatnonzero(at)[runs[:, 0]]
        found: list[list[dict[str, int]]] = [[] for _ in words]
        gone = np.zeros(bounds[-1] + 1, np.int64)
        for i, start, (_, length, period) in zip(text.tolist(), starts.tolist(), runs.tolist()):
            found[i].append({"start": start - int(bounds[i]), "length": length, "period": period})
            gone[start + period] += 1
            gone[start + length] -= 1
        kept = np.cumsum(gone) == 0
        left = [compress(w, kept[bounds[i]:bounds[i + 1]].tolist()) if found[i] else w for i, w in enumerate(words)]
        return sizes.tolist(), found, [b" ".join(w).decode() for w in left]

    kinds = {"n_words": pa.int64(), "runs": pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), "collapsed": pa.string()}

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [find([t or b"" for t in part.cast(pa.binary()).to_pylist()]) for part in text_slices(texts)]
            yield pa.StructArray.from_arrays([pa.array([x for part in parts for x in part[i]], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    return runs


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, compared exactly; the first of those that tie, null without runs."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.reduce(runs, none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
