import numpy as np
import pandas as pd
import pytest

from tablewright.plans import retrieval


def _brute(d, query_filter, k=4):
    e = pd.read_parquet(f"{d}/embeddings.parquet")
    vecs = {}
    for r in e.itertuples():
        v = r.embedding
        if v is None or any(x is None for x in v):
            continue
        a = np.asarray(v, dtype=np.float64)
        if not np.isfinite(a).all() or np.linalg.norm(a) == 0:
            continue
        vecs[r.vec_id] = a
    out = {}
    for r in e.itertuples():
        if not query_filter(r) or r.vec_id not in vecs:
            continue
        q = vecs[r.vec_id]
        scored = []
        for vid, a in vecs.items():
            if len(a) != len(q):
                continue
            scored.append((-(q @ a) / (np.linalg.norm(q) * np.linalg.norm(a)), vid))
        scored.sort()
        out[r.vec_id] = [(vid, -s) for s, vid in scored[:k]]
    return out


def test_exact_search_brute_force(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        expected = _brute(d, lambda r: r.label == 0)
        got = {}
        for r in retrieval.vector_similarity_search(spark, d).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert set(got) == set(expected)
        for q, rows in got.items():
            rows.sort()
            assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
            assert [x[1] for x in rows] == [v for v, _ in expected[q]]
            assert np.allclose([x[2] for x in rows], [s for _, s in expected[q]])


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_search_recall(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    expected = _brute(d, lambda r: True)
    got = {}
    for r in retrieval.vector_similarity_search_approx(spark, d).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    recalls = []
    for q, exp in expected.items():
        rows = sorted(got.get(q, []))
        assert len(rows) <= 4
        found = {v for _, v, _ in rows}
        recalls.append(len(found & {v for v, _ in exp}) / len(exp))
        truth = dict((v, s) for v, s in _brute_pairs(d, q, [v for _, v, _ in rows]))
        for _, v, s in rows:
            assert abs(truth[v] - s) < 1e-9
    assert sum(recalls) / len(recalls) >= 0.9


def _brute_pairs(d, q, ids, cache={}):
    if d not in cache:
        e = pd.read_parquet(f"{d}/embeddings.parquet")
        cache[d] = {r.vec_id: np.asarray(r.embedding, dtype=np.float64) for r in e.itertuples()}
    vecs = cache[d]
    a = vecs[q]
    return [(v, float(a @ vecs[v] / (np.linalg.norm(a) * np.linalg.norm(vecs[v])))) for v in ids]
