"""Graph jobs against union-find, breadth-first search and dense power iteration."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np

from ledgerflow.operators import graph as G


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_components_match_union_find(spark):
    random.seed(8)
    nodes = [f"n{i:02d}" for i in range(40)]
    pairs = [(random.choice(nodes), random.choice(nodes)) for _ in range(30)] + [("n05", "n05"), ("z9", "z9")]
    pairs += [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]  # a long path: many rounds for label propagation
    got = {r.vertex: r.component for r in G.connected_components(_edges(spark, pairs)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in {x for p in pairs for x in p}:
        members[find(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    assert got == want


def test_hops_match_bfs(spark):
    pairs = [("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "g"), ("g", "h"), ("x", "s"), ("b", "a")]
    seeds = spark.createDataFrame([("s",)], "vertex string")
    got = {r.vertex: r.hops for r in G.hop_distances(_edges(spark, pairs), seeds, 6).collect()}
    dist, queue = {"s": 0}, deque(["s"])
    adj = defaultdict(list)
    for a, b in pairs:
        adj[a].append(b)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == {v: d for v, d in dist.items() if d <= 6}


def test_pagerank_matches_power_iteration(spark):
    random.seed(9)
    nodes = [f"v{i}" for i in range(12)]
    weights = defaultdict(float)
    for _ in range(40):
        weights[(random.choice(nodes[:9]), random.choice(nodes))] += 1.0
    df = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src string, dst string, w double")
    got = {r.vertex: r.rank for r in G.pagerank(df).collect()}
    present = sorted({x for k in weights for x in k})
    idx = {v: i for i, v in enumerate(present)}
    n = len(present)
    out = defaultdict(float)
    for (a, _), w in weights.items():
        out[a] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.zeros(n)
        dangling = sum(rank[idx[v]] for v in present if out[v] == 0)
        for (a, b), w in weights.items():
            nxt[idx[b]] += rank[idx[a]] * w / out[a]
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - rank).sum() < 1e-13:
            rank = nxt
            break
        rank = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in present:
        assert abs(got[v] - rank[idx[v]]) < 1e-9


def test_pagerank_rounds_carry_no_names(spark, monkeypatch):
    kept, cut = [], G._cut
    monkeypatch.setattr(G, "_cut", lambda df: kept.append(df.dtypes) or cut(df))
    G.pagerank(spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 1.0)], "src string, dst string, w double"))
    assert len(kept) > 3 and sum("string" in dict(columns).values() for columns in kept) == 1


def test_graph_jobs_on_real_transfers(spark, data_root):
    import os

    from ledgerflow.constants import ZERO_ADDRESS
    from ledgerflow.plans import graph, stored

    folder = os.path.join(data_root, "sf0.01")
    t = stored.transfers(spark, folder).select("from_address", "to_address").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in t:
        if ZERO_ADDRESS in (r.from_address, r.to_address):
            continue
        a, b = find(r.from_address), find(r.to_address)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(vs), len(vs)) for vs in members.values() for v in vs}
    got = {r.address: (r.component, r.size) for r in graph.transfer_graph_components(spark, folder).collect()}
    assert got == want
    adj = defaultdict(set)
    for r in t:
        adj[r.from_address].add(r.to_address)
    seeds = {r.to_address for r in t if r.from_address == ZERO_ADDRESS}
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    hops = {r.address: r.hops for r in graph.hop_distance(spark, folder).collect()}
    assert hops == {v: d for v, d in dist.items() if d <= 6}


def test_pagerank_on_real_transfers(spark, data_root):
    import os

    from ledgerflow.plans import graph, stored

    folder = os.path.join(data_root, "sf0.01")
    t = stored.transfers(spark, folder).select("from_address", "to_address").collect()
    nodes = sorted({r.from_address for r in t} | {r.to_address for r in t})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in t:
        w[idx[r.from_address], idx[r.to_address]] += 1.0
    out = w.sum(axis=1)
    share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    rank = np.full(n, 1.0 / n)
    for _ in range(5000):
        nxt = 0.15 / n + 0.85 * (rank @ share + rank[out == 0].sum() / n)
        done = np.abs(nxt - rank).sum() < 1e-14
        rank = nxt
        if done:
            break
    got = {r.address: r.rank for r in graph.address_pagerank(spark, folder).collect()}
    assert len(got) == n
    assert max(abs(got[v] - rank[idx[v]]) for v in nodes) < 1e-9
