"""Sketch-based jobs stay within their stated error bounds on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pandas as pd

from ledgerflow.plans import stored, topic


def test_holder_counts_and_quantiles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = stored.transfers(spark, folder).toPandas()
    est = {r.contract_address: r for r in stored.approx_holder_counts(spark, folder).collect()}
    quant = {r.contract_address: r for r in stored.approx_amount_quantiles(spark, folder).collect()}
    for c, g in exact.groupby("contract_address"):
        n_recv = g.to_address.str.lower().nunique()
        assert est[c].transfers == len(g)
        assert abs(est[c].receivers_est - n_recv) <= max(0.05 * n_recv, 2 if n_recv < 40 else 0)
        xs = sorted(float(int(a)) for a in g.amount)
        n = len(xs)
        for q, got in ((0.5, quant[c].p50), (0.9, quant[c].p90), (0.99, quant[c].p99)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_distinct_logs_estimate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    row = topic.approx_distinct_logs(spark, folder).first()
    raw = pd.read_parquet(os.path.join(folder, "raw_events.parquet"))
    assert row.messages > 0
    unique = topic.unique_logs(spark, folder).count()
    stored_hits = topic.load_counts(spark, folder).first().already_stored
    exact = unique + stored_hits
    assert abs(row.keys_est - exact) <= 0.02 * exact
    assert len(raw) > 0


def test_amount_outliers_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = stored.transfers(spark, folder).toPandas()
    t = t[t.amount != "0"].copy()
    t["x"] = [math.log10(float(int(a))) for a in t.amount]
    want = {}
    for c, g in t.groupby("contract_address"):
        xs = sorted(g.x)
        m = xs[math.ceil(len(xs) / 2) - 1]
        devs = sorted(abs(x - m) for x in g.x)
        mad = devs[math.ceil(len(devs) / 2) - 1]
        if mad == 0:
            continue
        for i, x in zip(g.id, g.x):
            score = (x - m) / mad
            if abs(score) > 5:
                want[i] = score
    got = {r.id: r.score for r in stored.transfer_amount_outliers(spark, folder).collect()}
    assert set(got) == set(want)
    for i in got:
        assert abs(got[i] - want[i]) < 1e-6 * max(1.0, abs(want[i]))
