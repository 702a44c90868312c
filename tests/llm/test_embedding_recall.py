"""Recall of embedding links where vectors vary in a few directions only."""

import numpy as np

from ledgerline.llm.embedding_dedup import CELL_ROWS, MultiIndex, codewords, linked_vectors, nearest_cells, visits_until


def test_links_along_few_directions_are_found(spark):
    rng = np.random.default_rng(8)
    scale = np.r_[np.full(5, 1.0), np.full(43, 0.01)]
    vectors = (rng.normal(size=(12_000, 48)) * scale).astype(np.float32)
    frame = spark.createDataFrame([(v.tolist(), i) for i, v in enumerate(vectors)], "embedding array<float>, vec_id bigint")
    got = {r.vec_id: r.n_links for r in linked_vectors(frame, least_cosine=0.97).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    asked = range(0, len(unit), 10)
    linked = [(unit @ unit[i] >= 0.97).sum() - 1 for i in asked]
    assert all(got[i] <= n for i, n in zip(asked, linked))
    assert np.mean([got[i] / n for i, n in zip(asked, linked) if n]) >= 0.97


def test_cells_stay_small_in_large_tables():
    for rows in (10**5, 10**8, 10**11):
        assert CELL_ROWS / 2 < rows / codewords(rows) ** 2 < CELL_ROWS * 2


def test_visits_until_a_cell_count_the_nearer_ones():
    rng = np.random.default_rng(1)
    rows, books = rng.normal(size=(50, 6)), (rng.normal(size=(7, 3)), rng.normal(size=(7, 3)))
    cells = rng.integers(0, 49, 50)
    far = [[((r[:3] - a) ** 2).sum() + ((r[3:] - b) ** 2).sum() for a in books[0] for b in books[1]] for r in rows]
    want = np.array([sum(d < f[c] - 1e-12 for d in f) + 1 for f, c in zip(far, cells)])
    assert np.abs(visits_until(rows, cells, books) - want).max() <= 1
    visited = nearest_cells(rows, MultiIndex(6, books, 49))
    assert (np.take_along_axis(np.array(far), visited, 1).argsort(1, kind="stable") == np.arange(49)).mean() > 0.99
