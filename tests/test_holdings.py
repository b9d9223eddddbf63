"""Lots, holding weights, funding roots and streamed balances against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.operators import graph, holdings
from ledgerflow.plans import stored, topic
from ledgerflow.operators.analytics import token_balances
from ledgerflow.operators.decode import transfers as decode
from tests.helpers import addr, log
from tests.test_exchanges_and_archive import SCHEMA


def some_transfers(seed=3, count=500):
    """Made-up transfers: few holders, repeated and very large amounts, unreadable blocks (0)."""
    rnd = random.Random(seed)
    people = [ZERO_ADDRESS, *(addr(i) for i in range(1, 6))]
    return [
        (i, "0xc%d" % rnd.randrange(2), rnd.choice([0, *range(90, 140)]), "0xt%d" % i, rnd.randrange(4), rnd.choice(people), rnd.choice(people),
         str(rnd.choice([0, 3, 5, 5, 8, 2**256 - 1])))
        for i in range(count)
    ]


def lots_of(rows):
    queues, want = defaultdict(deque), set()
    for id_, contract, *_, sender, recipient, amount in sorted(rows, key=lambda r: (r[2], r[4], r[0])):
        left = int(amount)
        if sender == recipient:
            continue
        queue = queues[contract, sender]
        while left and queue and sender != ZERO_ADDRESS:
            source, there = queue.popleft()
            used = min(left, there)
            left -= used
            want.add((contract, sender, id_, source, str(used)))
            if there > used:
                queue.appendleft((source, there - used))
        if left and sender != ZERO_ADDRESS:
            want.add((contract, sender, id_, None, str(left)))
        if int(amount):
            queues[contract, recipient].append((id_, int(amount)))
    return want


def test_lots_are_spent_first_in_first_out(spark):
    rows = some_transfers()
    got = [tuple(r) for r in holdings.transfer_lots(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = lots_of(rows)
    assert len(got) == len(want) and set(got) == want
    assert any(r[3] is None for r in want) and len(want) > 300


def test_lots_of_the_stored_table(spark, small_dir):
    rows = [tuple(r) for r in stored.transfers(spark, small_dir).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    got = [tuple(r) for r in stored.transfer_lots(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == lots_of(rows)


def test_weights_add_up_balances_block_by_block(spark):
    rows = some_transfers(seed=4)
    first, last = min(r[2] for r in rows if r[2]), max(r[2] for r in rows)
    balances, weights = Counter(), Counter()
    for block in range(first, last + 1):
        for _, contract, at, _, _, sender, recipient, amount in rows:
            if max(at, first) == block:
                balances[contract, sender] -= int(amount)
                balances[contract, recipient] += int(amount)
        for key, balance in balances.items():
            weights[key] += max(balance, 0)
    want = {key: weight for key, weight in weights.items() if weight and key[1] != ZERO_ADDRESS}
    got = holdings.holding_weights(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.contract_address, r.holder): int(r.weight) for r in got} == want and len(got) == len(want) > 3
    for contract in {r.contract_address for r in got}:
        total = sum(w for (c, _), w in want.items() if c == contract)
        for r in got:
            if r.contract_address == contract:
                assert abs(r.share - want[contract, r.holder] / total) < 1e-12


def test_no_transfers_give_no_lots_weights_or_roots(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (holdings.transfer_lots, holdings.holding_weights, graph.funding_roots):
        assert job(none).isEmpty()


def test_funding_is_traced_to_its_origin(spark):
    rnd = random.Random(5)
    chain = [(i, "0xc", i, "0xt", 0, addr(i), addr(i + 1), "1") for i in range(1, 70)]
    noise = [(i, "0xc", rnd.randrange(200), "0xt", 0, addr(rnd.randrange(60, 160)), addr(rnd.choice([0, *range(71, 160)])), rnd.choice("012")) for i in range(100, 400)]
    first = {}
    for id_, _, block, _, index, sender, recipient, amount in sorted(chain + noise, key=lambda r: (r[2], r[4], r[0])):
        if amount != "0" and sender != recipient and ZERO_ADDRESS not in (sender, recipient):
            first.setdefault(recipient, ((block, index, id_), sender))
    want = {}
    for address, (at, funder) in sorted(first.items(), key=lambda f: f[1][0]):
        known = funder in first and first[funder][0] < at
        root, depth = (want[funder][1], want[funder][2] + 1) if known else (funder, 1)
        want[address] = (funder, root, depth)
    sizes = Counter(root for _, root, _ in want.values())
    got = graph.funding_roots(spark.createDataFrame(chain + noise, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(a, f, r, d, sizes[r]) for a, (f, r, d) in want.items()} and len(got) == len(want)
    assert max(depth for _, _, depth in want.values()) >= 69
