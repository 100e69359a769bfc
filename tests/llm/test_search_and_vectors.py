"""Ranked search, nearest vectors and whitening against plain versions of themselves."""

import collections
import math
import re

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import nearest, ranked_search, whitening
from shelfwise.llm.ranked_search import Grid
from shelfwise.llm.vectors import finite
from tests.llm.made_up import documents, odd_documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def ranked(docs, items, k):
    """Every document scored for every item, one after the other."""
    counts = [(d, collections.Counter(terms(t))) for d, t in docs]
    texts, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = collections.Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * texts // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(terms(text)) if c[w])
            if score:
                scores.append((-score, d is None, d))
        out += [(item, i, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    vocabulary = [*words(4, 40), "É", "é", "x1", "ABC", "abc", "日本"]
    rnd = np.random.default_rng(3)
    texts = [" ".join(rnd.choice(vocabulary, rnd.integers(0, 60))) for _ in range(300)] + ["abc abc"] * 15 + [None, "", "- !"]
    items = [(1, "Abc, É"), (2, " ".join(vocabulary)), (3, None), (None, texts[7]), (5, "nowhere"), (6, texts[9]), (6, "x1")]
    monkeypatch.setattr(ranked_search, "SEARCH_TERMS", 60)
    docs = documents(spark, *texts).repartition(7)
    index = ranked_search.build_index(docs)
    assert index.blocks.count() > 5
    got = ranked_search.search(index, spark.createDataFrame(items, "item_id int, text string"), 7).collect()
    assert sorted(map(tuple, got), key=str) == ranked([(r.doc_id, r.text) for r in docs.collect()], items, 7)


def test_search_in_odd_and_empty_documents(spark):
    docs, items = odd_documents(spark), [(1, "é"), (2, words(1, 60)[5]), (3, words(2, 5000)[4999])]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = ranked_search.search(ranked_search.build_index(docs), table).collect()
    assert sorted(map(tuple, got), key=str) == ranked([(r.doc_id, r.text) for r in docs.collect()], items, 10)
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), table).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), table.limit(0)).count() == 0


def test_a_grid_survives_packing():
    rnd = np.random.default_rng(1)
    cells = np.unique(rnd.integers(0, 37 * 90, 500))
    grid = Grid.build(cells // 90, cells % 90, rnd.integers(1, 99, len(cells)))
    back = Grid.unpack(*grid.pack())
    for a, b in zip(grid.quarters + grid.maxima, back.quarters + back.maxima, strict=True):
        assert (a == b).all()
    one = Grid.build(np.array([0]), np.array([0]), np.array([5]))
    assert [m.tolist() for m in Grid.unpack(*one.pack()).maxima] == [[5], [5]]


VECTORS = "vec_id bigint, embedding array<float>, id int, v string, block int, x int"


def vector_table(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0, "v", 1, 2)
                                  for i, v in rows], VECTORS)


ODD_VECTORS = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [1.0] * 7 + [None]), (9005, [1.0] * 7 + [math.nan]),
               (9006, [math.inf] * 8), (9007, [1.0] * 3), (None, [1.0] * 8)]


def test_nearest_vectors_are_found(spark, monkeypatch):
    rnd = np.random.default_rng(8)
    values = rnd.normal(size=(900, 8)).astype(np.float32) * rnd.choice([0.5, 1, 2], (900, 1)).astype(np.float32)
    values[500:560] = values[500]  # copies, more than the neighbours asked for
    df = vector_table(spark, [*enumerate(values.tolist()), *ODD_VECTORS])
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 2000)
    monkeypatch.setattr(nearest, "QUERY_VALUES", 400)
    got = collections.defaultdict(list)
    for r in nearest.nearest(df, df.where("vec_id % 10 = 0 OR vec_id > 9000"), 15).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 10))
    products = values.astype(float) @ values.astype(float).T
    found = 0
    for q, rows in got.items():
        rows.sort()
        assert [r for r, _, _ in rows] == list(range(1, 16))
        assert all(math.isclose(s, products[q, i], abs_tol=1e-12) for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        best = np.lexsort((np.arange(900), -products[q].round(10)))
        found += len({i for _, i, _ in rows} & set(best[best != q][:15].tolist()))
    assert found >= 0.95 * 15 * len(got)
    few = nearest.nearest(df.where("vec_id < 4"), df.where("vec_id = 0"), 15).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert nearest.nearest(df.limit(0), df, 15).count() == 0


def whole(df):
    return df.withColumn("whole", F.when(finite("embedding"), F.transform("embedding", lambda c: F.floor(c * 64) + 1_000_000)))


def test_whitening_matches_an_eigendecomposition(spark):
    rnd = np.random.default_rng(2)
    values = (rnd.normal(size=(300, 8)) @ np.diag([9, 7, 5, 4, 3, 2, 1, 1])).tolist()
    # Of the odd vectors, the one of zeros is as good as any here.
    df = whole(vector_table(spark, [*enumerate(values + values[:40]), *ODD_VECTORS]).repartition(3)).where("vec_id IS NOT NULL")
    fit = whitening.fit_whitening(df, "whole", 5)
    x = np.floor(np.array(values + values[:40] + [[0] * 8], np.float32) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    eigenvalues, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ axes[:, :2:-1] / np.sqrt(eigenvalues[:2:-1])
    rows = sorted(whitening.with_whitened(df, "whole", fit, "vec_id").collect(), key=lambda r: r.vec_id)
    assert fit.n == n and (fit.sums == sums).all() and fit.identity_error < 1e-9
    assert np.allclose(fit.eigenvalues, eigenvalues[:2:-1]) and math.isclose(fit.total, eigenvalues.sum())
    assert [r.deviation for r in rows] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-6)


def test_whitening_of_dependent_dimensions(spark):
    rnd = np.random.default_rng(2)
    base = rnd.integers(-500, 500, (60, 3))
    x = np.concatenate([base, base[:, :1] * 2, np.full((60, 1), 7)], axis=1) + 1_000_000
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id int, whole array<bigint>")
    fit = whitening.fit_whitening(df, "whole", 16)
    eigenvalues = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fit.eigenvalues, eigenvalues[:3]) and fit.identity_error < 1e-6
    assert math.isclose(fit.total, eigenvalues.sum(), rel_tol=1e-9)
    same = whitening.fit_whitening(df.where("id = 1"), "whole", 16)
    assert same.n == 1 and not len(same.eigenvalues)
    assert whitening.fit_whitening(df.limit(0), "whole", 16) is None
