"""Token files, whitened embeddings and periodic runs against the library, numpy and brute force."""

import random

import numpy as np
import pyarrow as pa
from made_up import docs_of, no_docs, odd_docs, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftnet.llm import periodic_runs, token_files, whitening
from driftnet.llm.tables import tokenizer_file
from driftnet.session import work_dir


def test_words_have_the_ids_of_the_library():
    tokenizer = tokenizer_file(token_files.TOKENIZER)
    library, words, rng = Tokenizer.from_str(tokenizer), token_files.WordIds(tokenizer), random.Random(1)
    parts = ["a", "the", " word", "word", "'s", "'", " ", " ", "\n", "\n\n", "\t", "\r", "　", "\xa0", "\x1c", "é", "漢", "23", "!", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)] + [None]
    ids = words.encode(pa.array(texts), 2).to_pylist()
    for text, own in zip(texts, ids):
        assert np.frombuffer(own, words.type).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_give_back_all_ids_in_order(monkeypatch, spark):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    monkeypatch.setattr(token_files, "FILE", 5000)
    tokenizer = tokenizer_file(token_files.TOKENIZER)
    library = Tokenizer.from_str(tokenizer)
    same = [(77, "the same", None, None, None)] * 300  # one id with most of the rows
    docs = odd_docs(spark).select("doc_id", "text").union(spark.createDataFrame(same, docs_of(spark, []).schema).select("doc_id", "text"))
    folder = work_dir(spark, "test-token-files")
    token_files.write_tokens(docs, tokenizer, folder)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    place = 0
    for r in rows:
        assert r.start == place and len(r.ids) == 4 * r.n_tokens
        place += r.n_tokens
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    want = sorted((r.doc_id or -1, np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect())
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in rows) == want


def test_ids_from_the_middle_of_a_file(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    for kind in ("<u2", "<u4"):
        ids, out = np.random.default_rng(1).integers(0, 50_000, 1000).astype(kind), pa.BufferOutputStream()
        writer = token_files.TokenFileWriter(out, np.dtype(kind))
        for start in range(0, 1000, 250):
            writer.add(pa.array([start, None]), np.array([250, 0]), ids[start:start + 250])
        writer.close()
        file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
        assert file.n_tokens == 1000 and file.documents["doc_id"].to_pylist()[:2] == [0, None]
        for a, b in [(0, 0), (0, 1000), (63, 65), (64, 128), (999, 1000), (100, 731)]:
            assert file.ids(a, b).tolist() == ids[a:b].tolist()


def test_no_token_files(spark):
    folder = work_dir(spark, "test-token-files")
    token_files.write_tokens(no_docs(spark), tokenizer_file(token_files.TOKENIZER), folder)
    assert token_files.read_tokens(spark, folder).count() == 0


def vectors_of(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<long>")


def test_whitening_matches_the_covariance_of_different_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 10**6
    x[:, 5] = x[:, 0] + x[:, 1]  # one direction in which no vector differs from the others
    rows = [*x.tolist(), *[x[0].tolist()] * 200, None, [1, None, 3, 4, 5, 6], [1, 2], []]
    got = whitening.whiten(vectors_of(spark, rows), 16).collect()
    n, sums = 300, x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    want = centred @ vectors / np.sqrt(values)
    assert len(got) == 5 * 500 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    table = np.zeros((500, 5))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(rows[r.vec_id], sums))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
    signs = np.sign((table[:300] * want).sum(axis=0))
    assert np.abs(table[:300] * signs - want).max() < 1e-7 and (table[300:] == table[0]).all()


def test_whitening_without_differences(spark):
    assert whitening.whiten(vectors_of(spark, [])).count() == 0
    assert whitening.whiten(vectors_of(spark, [None, [1, None]])).count() == 0
    assert whitening.whiten(vectors_of(spark, [[1, 2], [1, 2]])).count() == 0
    two = whitening.whiten(vectors_of(spark, [[1, 2], [3, 2]])).collect()
    assert sorted(round(r.whitened, 9) for r in two) == [-1, 1] and {r.explained for r in two} == {1}


def test_quantised(spark):
    df = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf")],), ([None],), (None,), ([],)], "e array<float>")
    assert [r[0] for r in df.select(whitening.quantised(F.col("e"), 64, 100)).collect()] == [[132, 99], None, None, None, None, []]


def plain_runs(words):
    """All runs by trying each period."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if (length := i + period - start) >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n):
    a, b = "a", "ab"
    for _ in range(n):
        a, b = b, b + a
    return list(b)


def test_runs_match_brute_force():
    rng, total = random.Random(1), 0
    cases = [[], ["a"] * 23, ["a"] * 24, fibonacci(11), fibonacci(7) * 4]
    for _ in range(500):
        words = []
        for _ in range(rng.randrange(6)):
            words += (rng.choices("abc", k=rng.randrange(1, 30)) * rng.randrange(1, 9))[:rng.randrange(1, 150)]
        cases.append(words)
    for words in cases:
        want = plain_runs(words)
        total += len(want)
        assert [tuple(r) for r in periodic_runs.runs_of(np.array([ord(w) for w in words], np.uint64)).tolist()] == want
    assert total > 500


def test_runs_of_texts(spark):
    loop = "one two three four five " * 9
    texts = [loop, "Lead in. " + loop + "and\nout " + "x " * 30, prose(1, 3000), None, "", " \n", "a " * 23, loop, "y" * 3000, "ab　c " * 24]
    rows = {r.doc_id: r.found for r in docs_of(spark, texts).select("doc_id", periodic_runs.periodic_runs()("text").alias("found")).collect()}
    assert [tuple(r) for r in rows[0].runs] == [tuple(r) for r in rows[7].runs] == [(0, 45, 5)] and rows[0].collapsed == "one two three four five"
    assert [tuple(r) for r in rows[1].runs] == [(2, 45, 5), (49, 30, 1)] and rows[1].collapsed == "Lead in. one two three four five and out x"
    assert rows[2].runs == [] and rows[2].collapsed == " ".join(texts[2].split()) and rows[2].n_words == 3000
    assert all(rows[i].runs == [] and rows[i].n_words == 0 and rows[i].collapsed == "" for i in (3, 4, 5))
    assert rows[6].runs == [] and rows[8].runs == [] and [tuple(r) for r in rows[9].runs] == [(0, 24, 1)]


def test_runs_of_odd_rows_and_the_strongest(spark):
    found = periodic_runs.periodic_runs()("text").alias("found")
    rows = odd_docs(spark).select("doc_id", found).select("doc_id", periodic_runs.strongest(F.col("found.runs")).alias("best")).collect()
    assert len(rows) == 13 and {r.doc_id: tuple(r.best) for r in rows if r.best} == {9: (0, 4000, 1), 10: (1, 89, 3)}
    assert no_docs(spark).select(found).count() == 0
    tied = spark.sql("select array(named_struct('start', 0L, 'length', 30L, 'period', 10L), named_struct('start', 9L, 'length', 31L, 'period', 10L), named_struct('start', 50L, 'length', 62L, 'period', 20L)) r")
    assert tied.select(periodic_runs.strongest(F.col("r"))).first()[0].start == 9


def test_packing_words_are_encoded_as_by_the_library(monkeypatch):
    """Marks, capitals and letters outside ASCII, with so few words remembered that they are forgotten in between."""
    from driftnet.llm import packing
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    words = packing.WordIds(tokenizer_file(packing.TOKENIZER))
    kinds = ["Harbor", "harbor,***", "Größe.$$$", "ÍGA!!", "it's", "'story", "a<|endoftext|>", "x_y", "555-01", "***", "ﬁn", "ét́", "ΣΑΣ.", "İx", "数据,"]  # made up
    texts = ["", *kinds, *[" ".join(f"{k} w{i} {chr(97 + i)}{k}?!" for k in kinds) for i in range(9)], *kinds]
    wanted = [words.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    found = [ids for i in range(0, len(texts), 3) for ids in words.encode(texts[i:i + 3], b"\1\0\0\0")]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted
    assert len(words.older) < 200


def test_packing_encodes_a_word_once_whatever_marks_follow(monkeypatch):
    from driftnet.llm import packing
    words, asked = packing.WordIds(tokenizer_file(packing.TOKENIZER)), []
    ids_of = packing.WordIds.ids_of
    monkeypatch.setattr(packing.WordIds, "ids_of", lambda self, *given: asked.extend(given[-1]) or ids_of(self, *given))
    texts = ["Été fox", "fox, été. FOX! ÉTÉ?", "straße × ª"]
    found = [words.encode([t], b"")[0] for t in texts]
    assert found == [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert asked.count(b"fox") == 1
