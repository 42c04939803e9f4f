"""Quality, toxicity, token counts and language-model scores."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from made_up import docs_of, no_docs, odd_docs, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftnet.llm import language_model, quality, token_counts, toxicity
from driftnet.llm.tables import labelled_sample, tokenizer_file


def labels_of(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_quality_of_held_out_documents(spark):
    rng, texts, good = random.Random(1), [], []
    for i in range(400):  # every third text is spoiled in one of three ways
        text, bad = prose(i, 80), i % 3 == 0
        if bad:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join([text.split()[0]] * 80)][rng.randrange(3)]
        texts.append(text)
        good.append(int(not bad))
    docs = docs_of(spark, texts)
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.score_quality(docs, labels_of(spark, "quality", good)).alias("score")).collect()
    held = [r for r in scored if r.held_out]
    assert len(held) > 50 and np.mean([(r.score >= quality.GOOD) == good[r.doc_id] for r in held]) > 0.95


def test_quality_of_odd_rows(spark):
    odd, none = odd_docs(spark), no_docs(spark)
    for labels in (labels_of(spark, "quality", []), labels_of(spark, "quality", [1, None, 0, 1])):
        scores = {r.doc_id: r.score for r in odd.select("doc_id", quality.score_quality(odd, labels).alias("score")).collect()}
        assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2] == quality.NEUTRAL
    assert none.select(quality.score_quality(none, labels_of(spark, "quality", [1]))).count() == 0


def test_toxicity_of_held_out_documents_and_its_spans(spark):
    insults = ["blorg", "snerk", "fipple"]  # made up for the test
    texts, toxic = [], []
    for i in range(500):
        words = prose(i, 60).split()
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words.insert(7, insults[i % 3].title() + ",")
            words.insert(30, insults[(i + 1) % 3])
        texts.append(" ".join(words))
    docs = docs_of(spark, texts)
    sample = labelled_sample(docs, labels_of(spark, "toxic", toxic), "toxic", ~toxicity.held_out(), {0: 1000, 1: 1000})
    rows = docs.where(toxicity.held_out()).select("doc_id", toxicity.toxicity(spark, toxicity.fit(sample))("text").alias("t")).select("doc_id", "t.*").collect()
    assert all((r.score >= toxicity.LIMIT) == toxic[r.doc_id] for r in rows)
    for r in rows:
        assert {texts[r.doc_id][s.start:s.end].strip(",").lower() for s in r.spans} == set(re.findall("|".join(insults), texts[r.doc_id].lower()))


def test_marginals_match_all_state_sequences():
    rng = np.random.default_rng(1)
    sizes, moves = [4, 1, 0, 6], rng.normal(size=(2, 2))
    evidence, bounds = rng.normal(size=sum(sizes)), np.cumsum([0, *sizes])
    p = toxicity.forward_backward(evidence, bounds, moves)
    for a, b in itertools.pairwise(bounds):
        weights = {s: math.exp(sum(evidence[a + i] * x for i, x in enumerate(s)) + sum(moves[x, y] for x, y in itertools.pairwise(s)))
                   for s in itertools.product((0, 1), repeat=b - a)}
        for i in range(b - a):
            assert abs(p[a + i] - sum(w for s, w in weights.items() if s[i]) / sum(weights.values())) < 1e-9


def test_toxicity_of_odd_rows(spark):
    odd, none = odd_docs(spark), no_docs(spark)
    sample = labelled_sample(odd, labels_of(spark, "toxic", [0, 1, None, 1, 0]), "toxic", F.lit(True), {0: 5, 1: 5})
    tagged = toxicity.toxicity(spark, toxicity.fit(sample))
    assert all(0 <= r[0] <= 1 for r in odd.select(tagged("text").alias("t")).select("t.score").collect())
    assert none.select(tagged("text")).count() == 0


def test_token_counts_match_the_library(spark):
    tokenizer = tokenizer_file(token_counts.VOCABULARY)
    library, texts = Tokenizer.from_str(tokenizer), [None, "", "  a\n\n b", "It's 12 o'clock<|endoftext|>x", "a" * 3000, "漢字 ünï 🙂\x1c\x85 ", prose(1, 500)]
    for r in token_counts.count_tokens(docs_of(spark, texts), tokenizer, limit=10).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 10)
    assert token_counts.count_tokens(odd_docs(spark), tokenizer).count() == odd_docs(spark).count()
    assert token_counts.count_tokens(no_docs(spark), tokenizer).count() == 0


def test_language_model_matches_brute_force(monkeypatch, spark):
    monkeypatch.setattr(language_model, "BLOCK", 300)  # so that there are several blocks and buckets
    texts = [prose(i, 40, 50) for i in range(30)] + [None, "", "alone", "alone"]
    words = [(t or "").lower().split() for t in texts]
    single, total = Counter(w for t in words for w in t), sum(map(len, words))
    single["^"] = sum(map(bool, words))
    own = [Counter(zip(["^", *t], t)) for t in words]
    pairs = sum(own, Counter())
    rows = language_model.score_documents(docs_of(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        logs = [n * (math.log((pairs[p] - n) / single[p[0]]) if pairs[p] > n else math.log(language_model.BACKOFF * single[p[1]] / total)) for p, n in own[r.doc_id].items()]
        assert r.n_words == len(words[r.doc_id])
        assert r.score is None if not logs else abs(r.score - sum(logs) / r.n_words) < 1e-9
    assert language_model.score_documents(odd_docs(spark)).count() == odd_docs(spark).count()
    assert language_model.score_documents(no_docs(spark)).count() == 0


def test_rare_words_score_low_in_a_large_vocabulary(spark):
    # Made-up words, each in one text only, and more of them than 2^18.
    texts = [" ".join(f"w{i}x{j}" for j in range(3000)) for i in range(100)] + ["the same few words"] * 50
    scores = {r.doc_id: r.score for r in language_model.score_documents(docs_of(spark, texts)).collect()}
    alone = math.log(language_model.BACKOFF / (100 * 3000 + 50 * 4))
    assert all(abs(scores[i] - alone) < 1e-9 for i in range(100)) and min(scores[i] for i in range(100, 150)) > -2


def test_pair_marginals_match_all_state_sequences():
    rng = np.random.default_rng(5)
    evidence, moves = rng.normal(0, 2, 7), rng.normal(0, 1, (2, 2))
    bounds, second = np.array([0, 4, 4, 7]), np.array([1, 2, 3, 5, 6])
    want = np.zeros((2, 2, len(second)))
    for start, end in ((0, 4), (4, 7)):
        weight = {s: np.exp(evidence[start:end] @ s + sum(moves[a, b] for a, b in zip(s, s[1:]))) for s in itertools.product((0, 1), repeat=end - start)}
        for i, at in enumerate(second):
            if start < at < end:
                for s, w in weight.items():
                    want[s[at - start - 1], s[at - start], i] += w / sum(weight.values())
    odds, before, after = toxicity.messages(evidence, bounds, moves)
    assert np.allclose(toxicity.pair_marginals(odds * before, odds * after, moves, second), want)


def test_one_doubtful_word_is_not_enough():
    # Made-up probabilities: documents with many toxic words, and clean ones with one word that looks toxic.
    texts = [np.full(50, 1e-3) for _ in range(400)]
    for i, t in enumerate(texts):
        t[:5 if i % 4 == 0 else i % 2] = 0.95
    bounds, labels = np.arange(0, 401 * 50, 50), np.array([i % 4 == 0 for i in range(400)], int)
    scores = toxicity.document_scores(np.concatenate(texts), bounds, toxicity.fit_judge(np.concatenate(texts), bounds, labels))
    assert ((scores >= toxicity.LIMIT) == labels).all()
