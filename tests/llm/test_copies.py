"""Exact copies, near copies and shared passages against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from conftest import rows_of
from made_up import docs_of, no_docs, odd_docs, prose

from driftnet.llm import exact_dedup, ngram_join, shingles, substring_dedup


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def test_exact_copies_match_brute_force(spark):
    rng = random.Random(1)
    base = [prose(i, 30) for i in range(40)]
    texts = [t.replace(" ", rng.choice([" ", "  ", "\n"])) for t in base for _ in range(rng.choice([1, 2, 30]))] + [None, "", " "]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(squeezed(t), []).append(i)
    for row in exact_dedup.mark_copies(docs_of(spark, texts)).collect():
        group = groups[squeezed(texts[row.doc_id])]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(squeezed(texts[row.doc_id]).encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs_of(spark, texts)).collect()) == sorted(min(g, key=lambda i: (-len(texts[i] or ""), i)) for g in groups.values())


def test_exact_copies_of_odd_rows(spark):
    odd, none = odd_docs(spark), no_docs(spark)
    marked = exact_dedup.mark_copies(odd).collect()
    assert len(marked) == odd.count()
    left = exact_dedup.drop_copies(odd)
    assert left.columns == odd.columns
    ids = [r.doc_id for r in left.collect()]
    assert ids.count(6) == 1 and 5 in ids and 4 not in ids and 3 in ids and 2 not in ids  # the longest original stays
    assert exact_dedup.mark_copies(none).count() == exact_dedup.drop_copies(none).count() == 0


def brute_classes(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    least = list(range(len(texts)))
    changed = True
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_copies_match_brute_force(monkeypatch, spark, words, percent):
    monkeypatch.setattr(ngram_join, "FEW", 5)  # so that larger groups take the way of hot ones
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    rng, texts = random.Random(2), [None, "", "one", "ONE", "one two", "two one", "a b c d", "A b c d", "a b c d e"]
    for group in range(12):
        base = prose(group, rng.choice([6, 60, 200])).split()
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    assert rows_of(ngram_join.alike_documents(docs_of(spark, texts), words, percent)) == sorted(brute_classes(texts, words, percent), key=repr)


def test_near_copies_of_odd_rows(spark):
    odd, none = odd_docs(spark), no_docs(spark)
    assert ngram_join.alike_documents(odd).count() == odd.count()
    left = ngram_join.drop_alike(odd)
    assert left.columns == odd.columns
    ids = [r.doc_id for r in left.collect()]
    assert 5 not in ids and {1, 2, 3, 4, None} <= set(ids)
    assert ngram_join.drop_alike(none).count() == 0


def test_shingles_don_t_depend_on_neighbours():
    texts = ["a b c d e", "b c d", "", None, "a b c d e f"]
    together, bounds = shingles.shingles(pa.array(texts), 4)
    for i, text in enumerate(texts):
        alone, _ = shingles.shingles(pa.array([text], pa.string()), 4)
        assert together[bounds[i]:bounds[i + 1]].tolist() == alone.tolist()


def test_shared_passages_are_found_and_nothing_else(spark):
    passages = [prose(1000 + i, 60, 10**6) for i in range(20)]
    texts = [prose(i, 300, 10**6) for i in range(100)]
    for i, passage in enumerate(passages):  # each in two documents, at different places
        texts[2 * i] = texts[2 * i][:100] + " " + passage + " " + texts[2 * i][100:]
        texts[2 * i + 1] += "\n" + passage
    spans = substring_dedup.shared_spans(docs_of(spark, texts)).collect()
    assert {s.doc_id for s in spans} == set(range(40))
    assert {s.doc_id for s in spans if s.kept} == set(range(0, 40, 2))
    for s in spans:
        found = texts[s.doc_id].encode()[s.start:s.end].decode().strip()
        assert found[5:-5] in texts[s.doc_id ^ 1]


def test_short_pieces_shared_with_different_documents_are_no_passage(spark):
    texts = [prose(i, 100, 10**6) for i in range(10)]
    # Each piece is shorter than a passage, but together they cover the text that they are from.
    pieces = [f"{prose(10**6 + 1000 * i + at, 20, 10**6)}#{texts[i][at:at + 80]}#{prose(10**6 + 1000 * i + at + 1, 20, 10**6)}" for i in range(10) for at in range(0, 400, 10)]
    whole = f"{prose(99, 30, 10**6)} {texts[0][100:400]}"
    assert {s.doc_id for s in substring_dedup.shared_spans(docs_of(spark, texts + pieces)).collect()} == set()
    assert {s.doc_id for s in substring_dedup.shared_spans(docs_of(spark, [*texts, *pieces, whole])).collect()} == {0, 410}


def test_dropping_shared_passages_keeps_one_copy(spark):
    passage = prose(99, 200, 10**6)
    texts = [f"{prose(1, 80, 10**6)} {passage}", f"{passage} {prose(2, 80, 10**6)}", None, "short é"]
    left = {r.doc_id: r.text for r in substring_dedup.drop_shared_passages(docs_of(spark, texts)).collect()}
    assert left[0] == texts[0] and left[2] is None and left[3] == texts[3]
    assert len(left[1]) < len(texts[1]) - 0.8 * len(passage) and left[1].endswith(texts[1][-200:])


def test_shared_passages_of_odd_rows(spark):
    odd, none = odd_docs(spark), no_docs(spark)
    assert substring_dedup.shared_spans(odd).count() == 0
    assert substring_dedup.drop_shared_passages(odd).columns == odd.columns
    assert substring_dedup.shared_spans(none).count() == 0


def test_hashing_words_takes_bounded_memory_and_windows_change_nothing(monkeypatch):
    texts = pa.array(["one two", None, "", "  Three\nfour five ", "x" * 40 + " y", "six"])
    whole = [shingles.words(texts), shingles.shingles(texts, 2)]
    for window in (1, 3, 8):
        monkeypatch.setattr(shingles, "WINDOW", window)
        for got, want in zip([shingles.words(texts), shingles.shingles(texts, 2)], whole):
            assert all(np.array_equal(a, b) for a, b in zip(got, want))
    monkeypatch.undo()
    long = pa.array(["lorem ipsum dolor sit amet " * 2_400_000])  # 64 MB in one text
    tracemalloc.start()
    hashes, bounds = shingles.shingles(long, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 12_000_000 - 4 and list(bounds) == [0, len(hashes)] and len(np.unique(hashes)) == 5
    assert most < 300_000_000


def test_sketches_never_hide_common_shingles():
    rng = np.random.default_rng(1)
    for _ in range(300):
        pool = rng.integers(0, 1 << 63, 3000, np.uint64)
        a, b = (np.unique(rng.choice(pool[:rng.integers(1, 3000)], rng.integers(1, 2000))) for _ in range(2))
        assert ngram_join.most_common(ngram_join.sketch(a), ngram_join.sketch(b), len(a) + len(b)) >= len(np.intersect1d(a, b))
    a, b = rng.integers(0, 1 << 63, (2, 1000), np.uint64)
    assert ngram_join.most_common(ngram_join.sketch(a), ngram_join.sketch(b), 2000) < 850  # and they tell strangers apart


def test_common_passages_do_not_chain_documents(spark, monkeypatch):
    passages = [prose(1000 + i, 20) for i in range(40)]
    texts = [f"{a} {b}" for i, a in enumerate(passages) for b in passages[:i]]  # each passage is in 39 documents, none of them alike
    texts.append(texts[-1] + " end")
    compared, full_sets = [], ngram_join.full_sets
    monkeypatch.setattr(ngram_join, "full_sets", lambda docs, words: compared.append(docs.count()) or full_sets(docs, words))
    found = ngram_join.alike_documents(docs_of(spark, texts)).where("doc_id != component_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(len(texts) - 1, len(texts) - 2)]
    assert compared[0] < 20


def test_prefixes_are_shuffled_once(spark, monkeypatch):
    plans, stored = {}, ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or stored(df, name))
    texts = [prose(i, 40) for i in range(5)] * 2
    found = ngram_join.alike_documents(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 5 for i in range(10)}
    assert plans["shared-prefix-grams"].count("Exchange hashpartitioning") == 1
