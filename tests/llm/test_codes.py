"""Vector codes against a direct reading of their definition."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerflow.llm import codes


def expected(rows, parts, entries, rounds):
    kept = [(i, np.floor(np.array(v, dtype=float) * 256).astype(int).tolist(), label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign(v, p):
        return min((far(cut(v, p), e), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in kept:
            for p in range(parts):
                members[p, assign(v, p)[1]].append(cut(v, p))
        for (p, i), found in members.items():
            books[p][i] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out, by_label = [], defaultdict(int)
    for i, v, label in kept:
        found = [assign(v, p) for p in range(parts)]
        out.append((i, "".join("%02x" % e for _, e in found), sum(d for d, _ in found), label))
        by_label[label] += out[-1][2]
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("leaves", [1, 7, codes.LEAVES])
def test_a_trie_finds_the_nearest_entries_slice_by_slice(monkeypatch, leaves):
    monkeypatch.setattr(codes, "LEAVES", leaves)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 4, (500, 4)), rng.integers(-4, 4, (9, 4))
    distinct, weight, leaf, nearest, distance = codes.nearest_entries(parts, entries)
    far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (nearest[leaf] == far.argmin(axis=1)).all() and (distance[leaf] == far.min(axis=1)).all()
    assert (distinct[leaf] == parts).all() and (weight == np.unique(parts, axis=0, return_counts=True)[1]).all()


def test_codes_equal_their_definition(spark):
    rng = np.random.default_rng(3)
    # Few distinct values, so that parts repeat and share beginnings.
    rows = [(i, (rng.integers(-3, 4, 8) / 256 * rng.choice([1, 1, 40])).tolist(), None if i % 5 == 0 else int(i % 3)) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(60)]
    odd = [(-1, None, 0), (-2, [None] * 8, 0), (-3, [float("nan")] * 8, 0), (-4, [float("inf")] + [0.0] * 7, 0)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, error int, code string")
    got = codes.compress(frame.repartition(5), parts=4, entries=10)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 4, 10, 2)
    few = frame.where("vec_id < 3")
    assert sorted(tuple(r) for r in codes.compress(few, parts=2).collect()) == expected(rows[:3], 2, 64, 2)
    assert codes.compress(frame.limit(0)).count() == 0


def test_components_too_large_for_exact_sums_are_refused():
    import pyarrow as pa

    with pytest.raises(ValueError, match="too large"):
        codes.whole_numbers(pa.array([[1e30]]), 1)
