"""Word shingles of whole batches of texts as 64-bit hashes, computed on the bytes of the batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from driftnet.llm.tables import flat_bytes

_random = np.random.default_rng(3)
#: A random number for each byte; capitals A-Z have those of their small letters.
LETTER = _random.integers(0, 1 << 63, 256, np.uint64)
LETTER[65:91] = LETTER[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


#: Bytes that are hashed at a time; they take about 40 times as much memory, whatever the length of a text.
WINDOW = 1 << 20
POWERS = np.cumprod(np.full(WINDOW, BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without white space, A-Z in lower case), and the bounds of each text in them.

    A word's hash is the sum of letter * BASE^(place in the word), so a word that reaches over the end
    of a window is added up from its parts.
    """
    data, bounds = flat_bytes(texts)
    found, at, total = [], np.zeros(len(bounds), np.int64), 0
    last, length = np.zeros(0, np.uint64), 0  # the last word so far, and its bytes up to this window
    for start in range(0, len(data), WINDOW):
        part = data[start:start + WINDOW]
        space = SPACE[part]
        after = np.append(start == 0 or SPACE[data[start - 1]], space[:-1])  # bytes that follow white space or a text's end
        low, high = np.searchsorted(bounds, [start, start + len(part)])
        after[bounds[low:high] - start] = True
        starts = np.flatnonzero(~space & after)
        at[low:high] = total + np.searchsorted(starts, bounds[low:high] - start)
        place = np.arange(len(part)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(part)]])))
        letters = LETTER[part] * POWERS[place]
        letters[space] = 0
        first = starts[0] if len(starts) else len(part)
        if len(last):
            last += letters[:first].sum(keepdims=True) * np.uint64(pow(int(BASE), length, 1 << 64))
            length += first
        if len(starts):
            sums = np.add.reduceat(letters, starts)
            found += [mix(last), mix(sums[:-1])]
            last, length, total = sums[-1:], len(part) - int(starts[-1]), total + len(starts)
    at[np.searchsorted(bounds, len(data)):] = total
    return np.concatenate([*found, mix(last)]), at


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the bounds of each text in them.

    A text with fewer words has one shingle, all of its words; one without words has none.
    """
    hashes, bounds = words(texts)
    counts = np.diff(bounds)
    runs, n = np.zeros(len(hashes), np.uint64), len(hashes)
    for i in range(min(size, n)):
        runs[:n - i] *= BASE
        runs[:n - i] += hashes[i:]
    keep = np.ones(len(hashes), bool)
    for i in range(1, size):  # runs that would reach into the next text
        keep[(bounds[1:] - i)[counts >= i]] = False
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[text])
        for word in hashes[bounds[text]:bounds[text + 1]]:
            value = (value * int(BASE) + int(word)) % (1 << 64)
        runs[bounds[text]], keep[bounds[text]] = value, True
    del hashes
    bounds = bounds - np.searchsorted(np.flatnonzero(~keep), bounds)
    runs = runs[keep]
    for start in range(0, len(runs), WINDOW):
        runs[start:start + WINDOW] = mix(runs[start:start + WINDOW])
    return runs, bounds
