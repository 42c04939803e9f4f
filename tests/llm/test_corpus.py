"""Near-duplicate embeddings, mixing, packing and the whole pipeline."""

import os
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
from conftest import DATA_DIR
from made_up import docs_of, no_docs, odd_docs, prose
from tokenizers import Tokenizer

from driftnet.llm import embedding_dedup, mixing, packing
from driftnet.llm.tables import stored, tokenizer_file

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def test_near_duplicate_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + rng.normal(size=32) * 0.1).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(60)]  # equal vectors
    nan = float("nan")
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [nan, *[1.0] * 31], 0), (903, [None, *[1.0] * 31], 0), (904, rows[0][1], None), (905, [], 0), (906, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embedding_dedup.mark_near_duplicates(spark.createDataFrame(rows + odd, EMBEDDINGS)).collect()}
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= embedding_dedup.COSINE) & (label[:, None] == label[None, :]) & ~np.eye(len(rows), dtype=bool)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.97 * near.sum()
    for i in range(len(rows)):
        assert found[i].kept == (found[i].component_id == i) and label[found[i].component_id] == label[i]
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert embedding_dedup.mark_near_duplicates(spark.createDataFrame([], EMBEDDINGS)).count() == 0


def test_mix_meets_its_target_shares(spark):
    texts = [prose(i, 20) for i in range(3000)]
    docs = docs_of(spark, texts)
    mix = mixing.mix_sources(docs, {"src0": 3, "src1": 1}, volume=2).collect()
    size = Counter()
    for r in mix:
        size[r.source] += len(r.text) + 1
    total = sum(len(t) + 1 for t in texts)
    assert set(size) == {"src0", "src1"} and abs(size["src0"] / sum(size.values()) - 0.75) < 0.03 and abs(sum(size.values()) / total - 2) < 0.1
    times = Counter(r.doc_id for r in mix if r.source == "src0")
    rate = sum(times.values()) / 1000  # a Poisson distribution's variance is its mean
    assert abs(np.var([times[i] for i in range(0, 3000, 3)]) / rate - 1) < 0.15
    assert sorted(mix) == sorted(mixing.mix_sources(docs, {"src0": 3, "src1": 1}, volume=2).collect())
    assert [r.doc_id for r in mix] != sorted(r.doc_id for r in mix)


def test_mix_of_odd_rows(spark):
    odd = odd_docs(spark)
    assert mixing.mix_sources(odd, volume=20).columns == odd.columns
    assert None in {r.source for r in mixing.mix_sources(odd, volume=20).collect()}
    assert mixing.mix_sources(no_docs(spark)).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    tokenizer, size = tokenizer_file(packing.TOKENIZER), 64
    library = Tokenizer.from_str(tokenizer)
    texts = [prose(i, n) for i, n in enumerate([1, 2, 3, 5, 8, 13, 21] * 20)] + [None, "", prose(7, 400), "It's ÜNÏ, 漢字!! x.,<|endoftext|>"]
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.SEPARATOR] for i, t in enumerate(texts)}
    docs = docs_of(spark, texts)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(docs, tokenizer, size).collect()}
    rows, got, filled = packing.pack_documents(docs, tokenizer, size).collect(), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id])
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        got[r.doc_id] += ids
        filled[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for places in filled.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist() and sum(n for _, n in places) <= size
    assert Counter(i for s in packed.values() for i in s.tolist()) == Counter(i for ids in want.values() for i in ids)
    assert len(filled) == len(packed) <= 1.03 * sum(map(len, want.values())) / size + 1


def test_packing_of_odd_rows(spark):
    tokenizer = tokenizer_file(packing.TOKENIZER)
    assert packing.pack_documents(odd_docs(spark), tokenizer).where("piece = 0").count() == odd_docs(spark).count()
    assert packing.pack_documents(no_docs(spark), tokenizer).count() == 0


def test_pipeline_keeps_columns_and_works_on_odd_rows(spark):
    folder, docs = os.path.join(DATA_DIR, "sf0.001"), odd_docs(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == odd_docs(spark).columns, name
    assert corpus_pipeline.run(spark, folder).count() > 50
