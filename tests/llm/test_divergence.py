"""Distances between sources against a direct reading of their definition."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least, top):
    langs, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        langs[lang or ""][source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = Counter()
        for counts in sources.values():
            whole.update({t: counts[t] for t in kept})

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("per_bucket", [100, divergence.TERMS_PER_BUCKET])
def test_distances_and_terms_equal_their_definition(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(divergence, "TERMS_PER_BUCKET", per_bucket)
    rnd = random.Random(1)
    words = ["w" + "".join(rnd.choices("abcÄé漢", k=3)) for _ in range(300)]
    rows = []
    for _ in range(300):
        source = rnd.choice(["a", "b", "", None, "é", "z"])
        chosen = words[: rnd.choice([40, 300])]
        rows.append((" ".join(rnd.choices(chosen, k=rnd.randrange(60))).title() + "1_2 x", rnd.choice(["en", "de", None]), source))
    rows += rows[:20] + [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), ("Word " * 5000, "en", "long")]
    frame = spark.createDataFrame([(*r, 0, 1) for r in rows], "text string, lang string, source string, term int, total int")
    got = {tuple(r) for r in divergence.source_divergence(frame, 4, 3).collect()}
    assert got == expected(rows, 4, 3)
    assert divergence.source_divergence(frame.limit(0)).count() == 0
