"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id int, shard int"


def nearest(spark, rows, asked, **options):
    frame = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], SCHEMA)
    found = neighbours.nearest_neighbours(frame.repartition(3), frame.where(frame.vec_id.isin(asked)), **options).collect()
    return {q: sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) for q in asked}


def test_most_true_neighbours_are_found_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_GROWTH", 12)  # several shards
    rng = np.random.default_rng(4)
    made = rng.standard_normal((3000, 24)).astype(np.float32)
    made[2000:2400] = made[7] + rng.standard_normal((400, 24)) * 0.01  # a tight group
    rows, asked = [(i, v.tolist()) for i, v in enumerate(made)], [*range(0, 3000, 50), 7, 2399]
    got = nearest(spark, rows, asked)
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in asked:
        cosines = unit @ unit[q]
        order = [i for i in np.argsort(-cosines) if i != q][:5]
        assert [rank for rank, _, _ in got[q]] == [1, 2, 3, 4, 5]
        assert [s for *_, s in got[q]] == sorted((s for *_, s in got[q]), reverse=True)
        assert np.allclose([s for *_, s in got[q]], [cosines[i] for _, i, _ in got[q]], rtol=0, atol=1e-12)
        hits += len(set(order) & {i for _, i, _ in got[q]})
    assert hits >= 0.95 * 5 * len(asked)


def test_copies_odd_vectors_and_small_tables(spark):
    one, two = [1.0, 0.0, 1.0], [0.0, 1.0, 0.5]
    rows = [(i, one) for i in (50, 3, 9, 4, 8, 7, 100, 3)] + [(60, two), (61, [1.0, 0.0])]
    odd = [(200, None), (250, [0.0] * 3), (300, [float("nan")] * 3), (350, [None, 1.0, 1.0]), (None, one)]
    got = nearest(spark, rows + odd, [50, 100, 4, 60, 61, 200, 250, 300, 350])
    assert [i for _, i, _ in got[50]] == [i for _, i, _ in got[100]] == [3, 4, 7, 8, 9]
    assert [i for _, i, _ in got[4]] == [3, 7, 8, 9, 50] and [i for _, i, _ in got[60]] == [3, 4, 7, 8, 9]
    assert not any(got[q] for q in (61, 200, 250, 300, 350))
    assert [i for _, i, _ in nearest(spark, [(1, one), (2, two), (50, one)], [50])[50]] == [1, 2]
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, empty).count() == 0


def test_every_vector_of_a_layer_has_links_within_the_layer():
    rows = np.random.default_rng(0).standard_normal((700, 8)).astype(np.float32)
    links = neighbours.link_layer(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    assert links.max() < 700 and (links[:, 0] >= 0).all() and not (links == np.arange(700)[:, None]).any()
    assert all(len(set(r[r >= 0])) == (r >= 0).sum() for r in links)
    assert (neighbours.link_layer(rows[:1]) == -1).all()
