"""Operators on vectors against plain numpy versions, over small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingpulse.llm import queries
from listingpulse.llm.hard_negatives import Mining, exact_products, mine_hard_negatives, primes_for, residues
from listingpulse.llm.nearest import build_index, find_neighbours, fit_hashing, probe_order, search
from listingpulse.llm.vectors import usable
from listingpulse.llm.whitening import bidiagonal, fit_whitening, identity_error, right_vectors, squared_singular_values, whiten

SCHEMA = "vec_id long, vector array<double>, extra string"
NAN, INF = float("nan"), float("inf")
ODD = [[None], [1.0, None, 2.0, 3.0], [NAN] * 4, [INF, 0.0, 0.0, 0.0], [], [1.0, 2.0]]


def frame(spark, rows, vectors_first=()):
    return spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in enumerate(rows)] + list(vectors_first), SCHEMA)


def test_usable_leaves_out_incomplete_and_oddly_long_vectors(spark):
    rows = frame(spark, np.ones((3, 4)), [(10 + i, v, None) for i, v in enumerate(ODD)] + [(99, None, None)])
    assert sorted(r.vec_id for r in usable(rows).collect()) == [0, 1, 2]
    assert usable(rows.limit(0)).count() == 0


@pytest.mark.parametrize("made", [
    np.eye(6), np.ones((5, 5)), np.diag([1, 1e-4, 1e-9, 0.0]), np.zeros((3, 3)), np.array([[3.0]]),
    np.diag(np.abs(np.arange(-10, 11.0)) + 0.1) + np.diag(np.ones(20), 1),  # pairs of almost equal values
    np.random.default_rng(1).standard_normal((30, 30)), np.tile(np.arange(4.0), (4, 1)),
])
def test_singular_values_and_vectors(made):
    diagonal, above, right = bidiagonal(made)
    squares = squared_singular_values(diagonal, above)
    expected = np.linalg.svd(made, compute_uv=False)
    largest = max(expected[0], 1e-9)
    assert np.allclose(np.sqrt(squares), expected, atol=1e-13 * largest)
    vectors = right @ right_vectors(diagonal, above, squares)
    assert np.abs(vectors.T @ vectors - np.eye(len(made))).max() < 1e-12
    assert np.abs(made.T @ (made @ vectors) - vectors * squares).max() < 1e-12 * largest**2


def test_small_singular_values_keep_their_digits():
    squares = squared_singular_values(np.array([1.0, 1e-5, 1e-10]), np.array([1e-3, 1e-9]))
    # The product of all is the determinant's square.
    assert np.isclose(np.sqrt(np.prod(squares)), 1e-15, rtol=1e-14)


def test_whitening_equals_the_covariance_way(spark):
    draw = np.random.default_rng(3)
    x = np.floor(64 * draw.standard_normal((200, 5)) @ draw.standard_normal((5, 5))) + 1e6
    x[50:90] = x[0]  # repeated rows count each time
    rows = frame(spark, x).selectExpr("vec_id", "transform(vector, c -> cast(c as long)) vector", "extra as whitened")
    fitted = fit_whitening(rows, 3)
    apart = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(x))
    assert np.allclose(fitted.variances, values[::-1][:3], rtol=1e-12) and np.isclose(fitted.total, values.sum())
    expected = apart @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    out = whiten(rows, fitted)
    assert out.columns == ["vec_id", "vector", "whitened"]
    found = np.array([r.whitened for r in out.orderBy("vec_id").collect()])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-10)
    assert identity_error(rows, fitted) < 1e-12


def test_whitening_without_variance(spark):
    for made in (np.zeros((0, 3)), np.ones((1, 3)), np.ones((7, 3))):
        rows = frame(spark, made)
        fitted = fit_whitening(rows, 2)
        assert fitted.n == len(made) and len(fitted.variances) == 0 and identity_error(rows, fitted) == 0
        assert all(r.whitened == [] for r in whiten(rows, fitted).collect())


def test_products_from_residues_are_exact():
    draw = np.random.default_rng(5)
    for size in (3, 1000, 100_000):
        a, b = draw.integers(-size, size + 1, (7, 2500)), draw.integers(-size, size + 1, (9, 2500))
        a[0] = b[0] = size  # the largest score there can be
        a[1] = -size
        primes = primes_for(2500 * size**2)
        split = lambda m: [residues(m, p) for p in primes]
        assert (exact_products(split(a), split(b), primes) == a @ b.T).all()
    with pytest.raises(ValueError):
        primes_for(2**62)


def plain_hard_negatives(rows, anchors, how):
    found = set()
    for a, own, x in anchors:
        scored = sorted((-int(np.dot(x, y)), i, label) for i, label, y in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == own][: how.positives]:
            close = [(n, j) for n, j, label in scored if label != own and how.low * -p <= 100 * -n <= how.high * -p]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(close[: how.negatives], 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark):
    draw = np.random.default_rng(7)
    made = draw.integers(-3, 9, (300, 6))  # few values, so many ties
    made[100:200] = made[100]
    rows = [(int(i), int(draw.integers(3)), made[i].tolist()) for i in range(300)]
    table = spark.createDataFrame([*rows, (None, 1, made[0].tolist()), (900, None, made[0].tolist())], "vec_id long, label int, vector array<long>")
    how = Mining(positives=3, negatives=4)
    found = mine_hard_negatives(table.withColumn("anchor_id", F.lit("clash")), table.where("vec_id % 10 = 0"), how)
    assert sorted(map(tuple, found.collect())) == sorted(plain_hard_negatives(rows, [r for r in rows if r[0] % 10 == 0], how))
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mine_hard_negatives(table, table.limit(0)).count() == 0


def test_probes_come_in_order_and_never_cross_both_borders():
    order = probe_order(5, 200)
    sets = [frozenset(i for i in row if i < 10) for row in order.tolist()]
    assert len(set(sets)) == len(sets) == 200 and sets[0] == frozenset() and sets[1] == {0}
    assert not any(i in s and 9 - i in s for s in sets for i in s)


def test_neighbours_have_true_distances_and_high_recall(spark):
    draw = np.random.default_rng(9)
    made = draw.standard_normal((3000, 16))
    made[500:1500] = made[500] + draw.standard_normal((1000, 16)) * 0.001  # a third lies in one bucket
    made[40:60] = made[40]
    rows = frame(spark, made)
    hit = 0
    found = {}
    for r in find_neighbours(rows, rows.where("vec_id % 20 = 0"), most=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    for q in range(0, 3000, 20):
        far = np.sqrt(((made - made[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(3000), far]) if i != q][:5]
        assert found[q] == sorted(found[q]) and all(np.isclose(d, far[i]) for d, i in found[q])
        hit += len({i for _, i in found[q]} & set(best))
    assert hit >= 0.9 * 150 * 5
    assert [i for _, i in found[40]] == [41, 42, 43, 44, 45]


def test_neighbours_in_tiny_tables(spark):
    rows = frame(spark, [[0, 1], [0, 1], [1, 0]], [(None, [1.0, 1.0], None)])
    found = find_neighbours(rows, rows).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert find_neighbours(rows.limit(1), rows.limit(1)).count() == 0
    assert find_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_an_index_serves_many_searches(spark):
    rows = frame(spark, np.random.default_rng(2).standard_normal((400, 4)))
    hashing = fit_hashing(rows)
    assert hashing.recall >= 0.97
    index = build_index(rows, hashing)
    assert index.count() == 400
    for some in ("vec_id < 3", "vec_id = 7"):
        asked = rows.where(some)
        assert search(index, asked, hashing, 1).count() == asked.count()


def test_queries_over_embeddings(spark, data_root):
    """The rows with missing vectors or labels are left out; everything else has its full result."""
    for folder in ("sf0.01", "odd"):
        source = queries.table(spark, f"{data_root}/{folder}", "embeddings")
        complete = source.where("embedding is not null and forall(embedding, x -> x is not null)")
        n, asked = complete.count(), complete.where("vec_id % 100 = 0").count()
        assert queries.whitened_embeddings(spark, f"{data_root}/{folder}").count() == 32 * n
        assert queries.nearest_embeddings(spark, f"{data_root}/{folder}").count() == 10 * asked
        limits = "rank between 1 and 10 and 30 * positive_score <= 100 * negative_score and 100 * negative_score <= 90 * positive_score"
        hard = queries.hard_negatives(spark, f"{data_root}/{folder}")
        assert hard.where(f"not ({limits})").count() == 0 and hard.count() > 0
