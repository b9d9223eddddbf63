"""Transfer analytics, scans and order statistics against brute-force Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.operators import analytics as A
from ledgerflow.operators.scan import max_before, running_sums
from ledgerflow.operators.stats import lower_median
from tests.helpers import addr

SCHEMA = (
    "id bigint, contract_address string, block_number bigint, transaction_hash string, log_index int, "
    "from_address string, to_address string, amount string"
)


@pytest.fixture(scope="module")
def sample(spark):
    random.seed(21)
    holders = [ZERO_ADDRESS] + [addr(i) for i in range(1, 15)]
    rows = []
    for i in range(600):
        contract = random.choice(["0xc1", "0xc1", "0xc1", "0xc2", "0xc3"])  # one hot contract
        amount = random.choice([0, 1, random.getrandbits(64), random.getrandbits(256), 2**256 - 1])
        rows.append((i, contract, random.randint(1, 40) * 37, f"0xt{i // 3}", i % 3,
                     random.choice(holders), random.choice(holders), str(amount)))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_balances_and_history(sample):
    rows, df = sample
    want = defaultdict(int)
    for _, c, _, _, _, f, t, a in rows:
        want[(c, t)] += int(a)
        want[(c, f)] -= int(a)
    got = {(r.contract_address, r.holder): int(r.balance) for r in A.token_balances(df).collect()}
    assert got == dict(want)
    hist = A.balance_history(df).collect()
    last = {}
    for r in sorted(hist, key=lambda r: r.block_number):
        last[(r.contract_address, r.holder)] = int(r.balance)
    assert last == dict(want)


def test_supply_volume_and_pairs(sample):
    rows, df = sample
    supply = {r.contract_address: r for r in A.token_supply(df).collect()}
    volume = {r.contract_address: r for r in A.contract_volume(df).collect()}
    for c in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == c]
        minted = sum(int(r[7]) for r in mine if r[5] == ZERO_ADDRESS)
        burned = sum(int(r[7]) for r in mine if r[6] == ZERO_ADDRESS)
        assert (int(supply[c].minted), int(supply[c].burned), int(supply[c].supply)) == (minted, burned, minted - burned)
        assert int(volume[c].volume) == sum(int(r[7]) for r in mine)
        assert volume[c].senders == len({r[5] for r in mine})
        assert (volume[c].first_block, volume[c].last_block) == (min(r[2] for r in mine), max(r[2] for r in mine))
    pairs = {(r.contract_address, r.from_address, r.to_address): int(r.total) for r in A.counterparty_pairs(df).collect()}
    want = defaultdict(int)
    for r in rows:
        want[(r[1], r[5], r[6])] += int(r[7])
    assert pairs == dict(want)


def test_top_senders_and_largest(sample):
    rows, df = sample
    top = A.top_senders(df, 3).collect()
    for c in {r[1] for r in rows}:
        sent = defaultdict(int)
        for r in rows:
            if r[1] == c:
                sent[r[5]] += int(r[7])
        ranked = sorted(sent.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        got = sorted((r.rank, r.sender, int(r.sent)) for r in top if r.contract_address == c)
        assert got == [(i + 1, s, v) for i, (s, v) in enumerate(ranked)]
    big = A.largest_transfers(df, 5).collect()
    for c in {r[1] for r in rows}:
        ranked = sorted((r for r in rows if r[1] == c), key=lambda r: (-int(r[7]), r[0]))[:5]
        got = sorted((r.rank, r.id) for r in big if r.contract_address == c)
        assert got == [(i + 1, r[0]) for i, r in enumerate(ranked)]


def test_address_activity(sample):
    rows, df = sample
    got = {r.address: r for r in A.address_activity(df).collect()}
    for a in {r[5] for r in rows} | {r[6] for r in rows}:
        mine = [r for r in rows if a in (r[5], r[6])]
        others = {r[6] if r[5] == a else r[5] for r in mine} | {r[5] for r in mine if r[6] == a}
        others.discard(a)
        assert got[a].sent == sum(1 for r in mine if r[5] == a)
        assert got[a].received == sum(1 for r in mine if r[6] == a)
        assert got[a].counterparties == len(others)


def test_block_windows(sample):
    rows, df = sample
    got = {(r.contract_address, r.window_start): (r.transfers, int(r.volume)) for r in A.block_window_volume(df).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        w = want[(r[1], r[2] - r[2] % 300)]
        w[0] += 1
        w[1] += int(r[7])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_blocked_scans_match_brute_force(spark):
    random.seed(3)
    rows = [(g, o, random.randint(0, 1000)) for g in ("x", "y") for o in random.sample(range(200), 120)]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = {(r.g, r.o): r.m for r in max_before(df, ["g"], "o", "v", "m", width=16).collect()}
    run = {(r.g, r.o): r.v_run for r in running_sums(df, ["g"], "o", ["v"], width=16).collect()}
    for g, o, _ in rows:
        before = [v for gg, oo, v in rows if gg == g and oo < o]
        assert got[(g, o)] == (max(before) if before else None)
        assert run[(g, o)] == sum(v for gg, oo, v in rows if gg == g and oo <= o)


def test_lower_median(spark):
    random.seed(4)
    rows = [(g, float(random.choice([1.5, 2.25, random.random() * 10]))) for g in "abc" for _ in range(random.randint(1, 60))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in lower_median(df, ["g"], "x", "m").collect()}
    for g in "abc":
        xs = sorted(x for gg, x in rows if gg == g)
        assert got[g] == xs[math.ceil(len(xs) / 2) - 1]


def test_holder_concentration(sample):
    rows, df = sample
    bal = defaultdict(int)
    for _, c, _, _, _, f, t, a in rows:
        bal[(c, t)] += int(a)
        bal[(c, f)] -= int(a)
    got = {r.contract_address: r for r in A.holder_concentration(df, 3).collect()}
    for c in {r[1] for r in rows}:
        pos = sorted(((v, h) for (cc, h), v in bal.items() if cc == c and v > 0), key=lambda x: (-x[0], x[1]))
        if not pos:
            assert c not in got
            continue
        total, held = sum(v for v, _ in pos), sum(v for v, _ in pos[:3])
        assert (got[c].holders, int(got[c].positive_supply), int(got[c].top_held)) == (len(pos), total, held)
