"""Token exchanges and related contracts against plain Python; the topic archive over several batches."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.operators import analytics
from tests.helpers import  addr

SCHEMA = "id long, contract_address string, block_number long, transaction_hash string, log_index int, from_address string, to_address string, amount string"


def random_transfers():
    rnd = random.Random(8)
    people = [ZERO_ADDRESS, *(addr(i) for i in range(1, 7))]
    amounts = [0, 5, 5, 7, 2**255]
    return [
        (i, "0xc%d" % rnd.randrange(5), rnd.choice([0, i]), "0xt%d" % rnd.randrange(150), i, rnd.choice(people), rnd.choice(people), str(rnd.choice(amounts)))
        for i in range(400)
    ]


def test_exchanges_are_one_token_less_and_one_more(spark):
    rows = random_transfers()
    nets, blocks = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for _, contract, block, tx, _, sender, recipient, amount in rows:
        nets[tx, sender][contract] -= int(amount)
        nets[tx, recipient][contract] += int(amount)
        blocks[tx] = max(blocks[tx], block)
    want = set()
    for (tx, who), tokens in nets.items():
        less, more = [c for c, n in tokens.items() if n < 0], [c for c, n in tokens.items() if n > 0]
        if who != ZERO_ADDRESS and len(less) == len(more) == 1:
            want.add((tx, who, blocks[tx], less[0], str(-tokens[less[0]]), more[0], str(tokens[more[0]])))
    got = analytics.token_exchanges(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want


def test_related_contracts_share_the_most_users(spark):
    rows = random_transfers()[:14]
    users = defaultdict(set)
    for _, contract, *_, sender, recipient, _ in rows:
        users[contract] |= {sender, recipient} - {ZERO_ADDRESS}
    watched = ["0xc0", "0xc1", "0xsilent"]
    want = set()
    for one in watched:
        shared = sorted((-len(users[one] & users[c]), c) for c in list(users) if c not in watched and users[one] & users[c])
        want |= {(one, rank, c, -n, len(users[c])) for rank, (n, c) in enumerate(shared[:2], 1)}
    listed = spark.createDataFrame([(w, "a") for w in watched], "contract_address string, label string")
    got = analytics.related_contracts(spark.createDataFrame(rows, SCHEMA), listed, k=2).collect()
    assert {tuple(r) for r in got} == want and want
