"""Web archives as an exact round trip; near-duplicate vectors against brute force."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vectors, warc
from ledgerflow.llm.storage import fresh_folder


def test_archives_round_trip(spark):
    same = "<p>" + "é" * 80
    rows = [(5, "http://a/ b", same), (2, None, same), (9, "u", same), (3, "u", None), (4, "u", ""), (7, "u", "short"), (8, "u", "short")]
    pages = spark.createDataFrame([(*r, 1) for r in rows] + [(None, "u", "x", 1)], "page_id long, url string, html string, digest int")
    folder = fresh_folder(spark)
    archives = warc.write_archives(pages.repartition(3), folder, "2020-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert len(got) == 8
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == same and i != 2
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].payload == (None if revisit else payload)


def test_broken_archives_are_noticed():
    member = warc.record_member(1, "u", b"text", hashlib.sha256(b"text").hexdigest(), None, False, "2020-01-01T00:00:00Z")
    assert [warc.read_record(m)["payload"] for m in warc.members(io.BytesIO(member * 3))] == [b"text"] * 3
    with pytest.raises(warc.BrokenArchive):
        list(warc.members(io.BytesIO(member[:-9])))
    text = next(warc.members(io.BytesIO(member)))
    with pytest.raises(warc.BrokenArchive):
        warc.read_record(text.replace(b"text\r\n\r\n", b"tExt\r\n\r\n"))


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((120, 16))
    made = [c + rng.standard_normal(16) * 0.1 for c in centres for _ in range(int(rng.integers(1, 5)))]
    made += [centres[0] + rng.standard_normal(16) * 0.12 for _ in range(150)] + [made[3]] * 4
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    odd = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [None] * 16, 0), (9005, [1.0], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, kept int")).collect()}
    unit = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(made))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_lone_pairs_are_found_at_every_size(spark):
    assert vectors.passes_needed(20_000_000, 0.9, 24, 0.99) > vectors.passes_needed(14_000, 0.9, 24, 0.99) > 12
    rng = np.random.default_rng(4)
    one, other = (rng.standard_normal((3000, 32)) for _ in range(2))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - 0.901**2) / np.linalg.norm(other, axis=1, keepdims=True)
    pairs = np.concatenate([one, 0.901 * one + other])
    # Few neighbours stand for many vectors; copies of one vector must not take their places.
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*pairs, *[pairs[0]] * 500])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicates(made, neighbours=2).collect()}
    assert sum(got[i + 3000].component_id == i for i in range(3000)) >= 0.98 * 3000
    assert got[0].n_links >= 500 and {got[i].component_id for i in range(6000, 6500)} == {0}


def test_neighbours_meet_across_partitions(spark):
    made = spark.createDataFrame([(i, [1.0, i * 1e-9]) for i in range(300)], "id long, vector array<double>").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = {(r.src, r.dst) for r in vectors.similar_pairs(made, 0.9, 1, 5).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = [r.id for r in made.orderBy(F.xxhash64("id")).collect()]  # all of them share a code
    assert {(order[i], order[i + step]) for step in range(1, 6) for i in range(300 - step)} <= pairs
