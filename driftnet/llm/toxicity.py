"""Toxicity by a linear-chain conditional random field over the words of a text.

The field has two states, clean and toxic. A word speaks for a state by its identity and by its
beginnings of several lengths, so that inflected and compound forms count with their stem; transitions let neighbouring
words support each other. Labels are given for documents only, so the training words get theirs
from them: in a toxic document, those words and beginnings are toxic that toxic documents of the
sample hold far more often than clean ones (a log-likelihood ratio test).

Forward and backward passes give each word the exact probability of being toxic. A document is judged
by how many of its words are, so that a single word that only looks like toxic ones doesn't convict
it; the sample says how many are needed. Spans are the runs of words that are more likely toxic than
not.

The sample has at most TOXIC toxic and CLEAN clean documents. Null and empty texts score 0, as do all
texts when the sample lacks toxic documents. Scores depend on the text alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.tables import documents, labelled_sample, text_slices

TOXIC, CLEAN = 1500, 5000
#: Documents that score as much or more are toxic.
LIMIT = 0.3

#: Lengths of a word's beginnings that count besides the word itself.
STEMS = (4, 5, 6, 7)
#: Hashed features of words, and the fewest documents in which a feature can prove toxic.
FEATURES, FEWEST = 1 << 22, 4
#: Share of the toxic features that may be taken for such by chance.
MISTAKEN = 0.01
#: Training: words in a sequence, passes over the sample, step size and weight decay.
WINDOW, PASSES, STEP, DECAY = 64, 60, 0.5, 1e-4
#: Pairs of words whose marginals are held at a time.
PAIRS = 1 << 16
#: Words whose evidence a task remembers at a time.
REMEMBERED = 400_000

EDGES = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> tuple[int, ...]:
    """Hashed identity and beginnings of a word, case and outer punctuation aside."""
    word = EDGES.sub("", word.lower())
    return zlib.crc32(word.encode()) % FEATURES, *(zlib.crc32(f"{n}^{word[:n]}".encode()) % FEATURES for n in STEMS)


def messages(evidence: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of toxic over clean for every word: its own, from what comes before it, and from what comes after it.

    evidence: log-odds of toxic over clean that each word gives, for all texts in a row; bounds: where
    each text starts and ends; moves[a, b]: log-weight of going from state a to b. The recursions run
    over the places in a text, for all texts that are long enough at once.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    m, odds = np.exp(moves), np.exp(np.clip(evidence, -30, 30))
    before, after = np.ones(len(evidence)), np.ones(len(evidence))
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0)), side="left")  # texts longer than t
    for t, n in enumerate(active, 1):
        at = starts[:n] + t
        r = before[at - 1] * odds[at - 1]
        before[at] = (m[0, 1] + r * m[1, 1]) / (m[0, 0] + r * m[1, 0])
    ends = starts + sizes - 1
    for t, n in enumerate(active, 1):
        at = ends[:n] - t
        r = after[at + 1] * odds[at + 1]
        after[at] = (m[1, 0] + r * m[1, 1]) / (m[0, 0] + r * m[0, 1])
    return odds, before, after


def forward_backward(evidence: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for every word; see messages."""
    odds, before, after = messages(evidence, bounds, moves)
    total = odds * before * after
    return total / (1 + total)


def pair_marginals(up_to: np.ndarray, from_on: np.ndarray, moves: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Probability of each pair of states for the words at `second` and those before them: [state before, state, word].

    up_to and from_on: every word's own odds times those from what comes before it, or after it.
    """
    left, right, m = up_to[second - 1], from_on[second], np.exp(moves)
    joint = np.stack([np.full(len(second), m[0, 0]), m[0, 1] * right, m[1, 0] * left, m[1, 1] * left * right])
    return (joint / joint.sum(axis=0)).reshape(2, 2, -1)


@dataclass
class ToxicWords:
    """weights: log-odds of the features that the sample holds; bias: of any word; moves: log-weights between the states;
    judge: weights of what a document is judged by (see document_scores)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    judge: np.ndarray

    def __post_init__(self) -> None:
        self.weight = np.zeros(FEATURES, np.float32)
        self.weight[self.features] = self.weights

    def evidence(self, known: dict[str, float], words: list[str]) -> Iterator[float]:
        for word in words:
            if (found := known.get(word)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = found = sum(map(self.weight.item, word_features(word))) + self.bias
            yield found

    def marginals(self, texts: list[list[str]], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all words of all texts in a row, and the bounds of the texts."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        evidence = np.fromiter((e for t in texts for e in self.evidence(known, t)), np.float64, bounds[-1])
        return forward_backward(evidence, bounds, self.moves), bounds


def document_facts(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What documents are judged by: a constant, the logarithm of how many words are toxic, and that of how many there are.

    Words count by the square of their probability, so that many doubtful ones don't add up.
    """
    added = np.concatenate([[0], np.cumsum(p**2)])
    return np.stack([np.ones(len(bounds) - 1), np.log1p(np.maximum(0, np.diff(added[bounds]))), np.log1p(np.diff(bounds))], axis=1)


def document_scores(p: np.ndarray, bounds: np.ndarray, judge: np.ndarray) -> np.ndarray:
    """Probability that each document is toxic; 0 without words."""
    return np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-np.clip(document_facts(p, bounds) @ judge, -500, 500))), 0)


def fit_judge(p: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the documents' labels, by Newton steps with a slight pull towards 0."""
    facts, judge = document_facts(p, bounds), np.zeros(3)
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(facts @ judge, -30, 30)))
        judge = judge + np.linalg.solve((facts * (q * (1 - q))[:, None]).T @ facts + np.eye(3), facts.T @ (labels - q) - judge)
    return judge


def first_of_copies(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the texts that have half of their runs of five words, or more, before any other text of the sample."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(5, len(words))):
        runs[:len(runs) - i] = runs[:len(runs) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:].astype(np.uint64)
    _, first, place = np.unique(runs, return_index=True, return_inverse=True)
    own = text[first[place]] == text
    return np.bincount(text, own, len(bounds) - 1) >= 0.5 * np.bincount(text, minlength=len(bounds) - 1)


def toxic_features(places: np.ndarray, words: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Marks the features that speak for toxic documents beyond chance; near copies count once.

    The evidence that a feature needs grows with how many are tested and falls with how many pass, so that
    about MISTAKEN of those marked are so by chance (the procedure of Benjamini and Hochberg).
    """
    counted, counts = first_of_copies(words, bounds), np.zeros((2, places.max(initial=-1) + 1))
    for i in np.flatnonzero(counted):
        counts[labels[i], np.unique(places[np.unique(words[bounds[i]:bounds[i + 1]])])] += 1
    n = np.maximum(np.bincount(labels[counted], minlength=2), 1)[:, None]
    total = counts.sum(axis=0)
    ratio = 2 * (counts * np.log(np.where(counts > 0, counts / np.maximum(total * n / n.sum(), 1e-9), 1))).sum(axis=0)
    tested = total >= FEWEST
    toxic = tested & (counts[1] / n[1] > 5 * counts[0] / n[0])
    best = -np.sort(-ratio[toxic])
    passed = best[best >= 2 * np.log(tested.sum() / (MISTAKEN * np.arange(1, len(best) + 1)))]
    return toxic & (ratio >= passed.min(initial=np.inf))


def fit(sample: DataFrame) -> ToxicWords:
    """sample: text and label, as labelled_sample draws it. Texts are held as numbers of words, four bytes each."""
    rows = sample.toArrow()
    labels = rows.column("label").to_numpy().astype(int)
    nothing = ToxicWords(np.zeros(0, int), np.zeros(0), -30.0, np.zeros((2, 2)), np.array([-500.0, 0, 0]))
    if len(set(labels)) < 2:
        return nothing
    seen: dict[str, int] = {}
    texts = [np.array([seen.setdefault(w, len(seen)) for w in (t.as_py() or "").split()], np.int32) for t in rows.column("text")]
    del rows
    used, places = np.unique(np.array([word_features(w) for w in seen], np.int32).reshape(-1, 1 + len(STEMS)), return_inverse=True)
    places = places.reshape(-1, 1 + len(STEMS)).astype(np.int32)
    words, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    del seen, texts
    marked = toxic_features(places, words, bounds, labels)
    toxic = marked[places].any(axis=1)[words] & np.repeat(labels == 1, np.diff(bounds))
    if not toxic.any():
        return nothing
    field = train(used, places, words, toxic, bounds)
    p = forward_backward((field.weights[places].sum(axis=1) + field.bias)[words], bounds, field.moves)
    return replace(field, judge=fit_judge(p, bounds, labels))


def train(used: np.ndarray, places: np.ndarray, words: np.ndarray, toxic: np.ndarray, bounds: np.ndarray) -> ToxicWords:
    """The field for texts of words that are toxic or not; places[word] are those of its features in `used`.

    Maximise the likelihood of the words' labels by gradient steps, scaled by feature (AdaGrad).
    """
    cuts = np.unique(np.concatenate([bounds, np.arange(0, len(toxic), WINDOW)]))
    inner = np.ones(len(toxic), bool)
    inner[cuts[:-1]] = False  # words with a neighbour before them
    second = np.flatnonzero(inner)
    weights, bias, moves = np.zeros(len(used)), -4.0, np.zeros((2, 2))
    scale = [np.full(len(used), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    state = toxic.astype(int)
    seen_moves = np.bincount(2 * state[second - 1] + state[second], minlength=4).reshape(2, 2)
    for _ in range(PASSES):
        odds, before, after = messages((weights[places].sum(axis=1) + bias)[words], cuts, moves)
        total = odds * before * after
        up_to, from_on = odds * before, odds * after
        pairs = sum(pair_marginals(up_to, from_on, moves, second[i:i + PAIRS]).sum(axis=2) for i in range(0, len(second), PAIRS))
        error = toxic - total / (1 + total)
        steps = [np.bincount(places.ravel(), np.repeat(np.bincount(words, error, len(places)), places.shape[1]), len(used)) - DECAY * weights, error.sum(), seen_moves - pairs]
        for i, g in enumerate(steps):
            scale[i] = scale[i] + g**2
        weights = weights + STEP * steps[0] / np.sqrt(scale[0])
        bias += STEP * steps[1] / np.sqrt(scale[1])
        moves = np.clip(moves + 0.1 * STEP * steps[2] / np.sqrt(scale[2]), -3, 3)
    return ToxicWords(used, weights, float(bias), moves, np.zeros(3))


def toxicity(spark: SparkSession, model: ToxicWords) -> Callable[[Column], Column]:
    """A column function: `score` of a text, and its toxic `spans` with start and end in code points."""
    shared = spark.sparkContext.broadcast(astuple(model))

    @F.arrow_udf("score double, spans array<struct<start:int,end:int>>")
    def tagged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field, known = ToxicWords(*shared.value), {}
        for column in columns:
            scores, spans = [], []
            for part in text_slices(column):
                texts = [t or "" for t in part.to_pylist()]
                p, bounds = field.marginals([t.split() for t in texts], known)
                likely = np.concatenate([[0], np.cumsum(p >= 0.5)])
                scores += document_scores(p, bounds, field.judge).tolist()
                for i, text in enumerate(texts):
                    own = p[bounds[i]:bounds[i + 1]]
                    spans.append(toxic_spans(text, own >= 0.5) if likely[bounds[i + 1]] > likely[bounds[i]] else [])
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=["score", "spans"])

    return tagged


def toxic_spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Runs of toxic words, as code points from the start of the text."""
    spans: list[dict[str, int]] = []
    last = -2
    for i, word in enumerate(re.finditer(r"\S+", text)):
        if toxic[i]:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans


def held_out() -> Column:
    """A quarter of the documents, from whose labels nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its score, whether it is toxic (predicted = 1) and where."""
    docs = documents(spark, sf_dir)
    sample = labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic", ~held_out(), {0: CLEAN, 1: TOXIC})
    tagged = toxicity(spark, fit(sample))
    return (docs.select("doc_id", held_out().alias("held_out"), tagged("text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= LIMIT).cast("int").alias("predicted"), "found.spans"))
