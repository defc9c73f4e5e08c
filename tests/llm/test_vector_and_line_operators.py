"""Whitening, clustering and line removal on small rows, against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tolk.llm import repeated_lines, whitening, zone_clusters

# Columns whose names the operators use inside.
CLASHING = ("id", "x", "v", "key", "text2", "gone", "place", "low", "ids", "component", "h", "a", "count")


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({c: F.lit(1) for c in CLASHING})


def odd_vectors(length: int) -> list:
    """Missing, broken and differently long vectors."""
    return [None, [], [0.5] * (length - 1) + [None], [0.5] * (length - 1) + [float("nan")],
            [float("inf")] + [0.5] * (length - 1), [3e38] * length, [0.25] * (length + 1)]


def fixed_point(v) -> list[int]:
    return np.floor(np.asarray(v, np.float32).astype(float) * 64).astype(np.int64).tolist()


@pytest.mark.parametrize("offset", [0.0, 90000.0])
def test_whitening_equals_the_covariance_by_hand(spark, offset):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) + offset).astype(np.float32)
    good[7] = good[3]
    rows = [(k % 70, v.tolist()) for k, v in enumerate(good)] + [(500 + k, v) for k, v in enumerate(odd_vectors(6))]
    got = whitening.whiten(vector_table(spark, rows), components=4).collect()

    x = np.array([fixed_point(v) for v in good]) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 4 and {r.n for r in got} == {n}
    white = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    for c in range(4):
        own = [r for r in got if r.component == c + 1]
        assert own[0].explained == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
        wanted = sorted(zip((np.arange(n) % 70).tolist(), deviations.tolist(), white[:, c].tolist()))
        for sign in (1, -1):
            found = sorted((r.vec_id, int(r.deviation), sign * r.whitened) for r in own)
            if np.allclose([f[2] for f in found], [w[2] for w in wanted], atol=1e-7):
                break
        else:
            pytest.fail(f"component {c + 1} differs")
        assert [f[:2] for f in found] == [w[:2] for w in wanted]
    assert got[0].identity_error < 1e-9


def test_whitening_without_spread(spark):
    same = whitening.whiten(vector_table(spark, [(k, [0.5, 0.25]) for k in range(3)])).collect()
    assert {(r.component, r.whitened, int(r.deviation), r.identity_error) for r in same} == {(1, None, 0, None), (2, None, 0, None)}
    line = whitening.whiten(vector_table(spark, [(k, [float(k), 2.0 * k]) for k in range(5)])).collect()
    assert {r.component for r in line if r.whitened is None} == {2}
    assert whitening.whiten(vector_table(spark, [(1, None)])).count() == 0


def clusters_by_hand(rows, k: int, rounds: int, length: int):
    """The same rule in plain Python: id and vector pairs to (id, cluster, distance) and the final centroids."""
    kept = [(i, fixed_point(v)) for i, v in rows if v and len(v) == length and None not in v and np.isfinite(v).all() and max(v) < 2**54]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(members[n]) for col in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return sorted((i, n, d) for i, v in kept for d, n in [nearest(v)]), centroids


@pytest.mark.parametrize("size,length", [(0.5, 5), (2.0**40, 5), (0.5, 64)])
def test_clusters_equal_plain_comparison(spark, monkeypatch, size, length):
    monkeypatch.setattr(zone_clusters, "BLOCK", 16)
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(6, length)) * size
    rows = [(k % 190, (middles[k % 6] + rng.normal(size=length) * size / 9).tolist()) for k in range(200)]
    rows += [(900 + k, rows[0][1]) for k in range(60)] + [(2000 + k, v) for k, v in enumerate(odd_vectors(length))]
    got = zone_clusters.cluster_vectors(vector_table(spark, rows), dimensions=length, clusters=7).collect()
    wanted, centroids = clusters_by_hand(rows, 7, 3, length)
    largest = 2**63 - 1
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == [(i, n, min(d, largest)) for i, n, d in wanted]
    inertia = collections.Counter()
    for _, n, d in wanted:
        inertia[n] += d
    assert all(r.cluster_inertia == min(inertia[r.cluster], largest) and r.inertia == min(sum(inertia.values()), largest) for r in got)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r.centroid_sha256 == digest[r.cluster] for r in got)


def test_clusters_of_few_or_no_vectors(spark):
    few = zone_clusters.cluster_vectors(vector_table(spark, [(None, [1.0]), (2, [5.0])]), dimensions=1).collect()
    assert {(r.vec_id, r.distance) for r in few} == {(None, 0), (2, 0)}
    none = zone_clusters.cluster_vectors(vector_table(spark, [(1, None)]))
    assert none.count() == 0 and none.columns == list(few[0].asDict())


def test_hilbert_neighbours_touch():
    for dims, bits in [(2, 3), (3, 2)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        order = np.lexsort(zone_clusters.hilbert_keys(cells, bits).T[::-1])
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_box_bounds_keep_every_nearest_centroid():
    rng = np.random.default_rng(3)
    for _ in range(50):
        x, centroids = rng.integers(-20, 20, (30, 3)), rng.integers(-60, 60, (9, 3))
        x = x // rng.integers(1, 12)
        nearest = np.square(x[:, None] - centroids).sum(axis=2)
        able = zone_clusters.candidates(x.min(axis=0), x.max(axis=0), centroids)
        assert set(np.flatnonzero((nearest == nearest.min(axis=1, keepdims=True)).any(axis=0))) <= set(able)


def lines_by_hand(texts: list, least_documents: int):
    lower = {k: k + 32 for k in range(65, 91)}
    documents = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(" \t\n\x0b\f\r").translate(lower) for line in d] for d in documents]
    counts = collections.Counter(k for own in keys for k in set(own) if k)
    out = []
    for lines, own in zip(documents, keys):
        kept = [line for line, k in zip(lines, own) if counts[k] < least_documents]
        out.append(("\n".join(kept) if kept else None, len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    pool = ["Cookies", " cookies\t", "COOKIES", "É", "é", "", "  ", "\x0b", "a", "b ", "c\r", "Zürich", "ZÜRICH", "\x85a", "long " * 3000]
    texts = [None, "", "\n", "cookies", "cookies\ncookies"] + ["a\nonce"] * 3
    texts += ["\n".join(rng.choices([*pool, f"own {k}"], k=rng.randrange(1, 9))) for k in range(60)]
    rows = [(None if k % 9 == 0 else k % 50, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in CLASHING})
    for least in (2, 10):
        got = repeated_lines.drop_repeated_lines(docs, least_documents=least).collect()
        wanted = [(i, *r) for (i, _), r in zip(rows, lines_by_hand(texts, least))]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))


def test_repeated_lines_of_an_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], "doc_id string, text string")).count() == 0
