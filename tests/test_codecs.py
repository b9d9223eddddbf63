"""Hex and 256-bit codecs against Python's own integer arithmetic."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import bignum as B
from ledgerflow.functions import hexcodec as H
from ledgerflow.functions.sqlfuncs import register_decoders


def expected_amount(raw):
    if raw is None or raw in ("", "0x"):
        return None
    rest = raw[2:]
    if not re.fullmatch(r"(?:[0-9a-fA-F]{2}){32,}", rest):
        return None
    return str(int(rest[:64], 16))


EDGE_PAYLOADS = [
    None, "", "0x", "0x01", "0x" + "f" * 63, "0x" + "g" * 64, "0x" + "0" * 64 + "\n", "1x" + "0" * 63 + "7",
    "0x" + "0" * 64, "0x" + "0" * 49 + "de0b6b3a7640000", "0x" + "0" * 47 + "10000000000000000",
    "0x" + "f" * 64, "0x" + "F" * 64 + "ab" * 32, "0x" + "ab" * 31 + "a",
]


def test_uint256_edges_and_random(spark):
    random.seed(11)
    values = [0, 1, 2**32, 2**64, 10**38, 2**255, 2**256 - 1] + [random.getrandbits(256) for _ in range(500)]
    payloads = EDGE_PAYLOADS + ["0x%064x" % v for v in values] + ["0x%064X" % v + "00" * 32 for v in values[:50]]
    df = spark.createDataFrame([(p,) for p in payloads], "raw string")
    got = H.with_uint256(df, "raw", "amount").collect()
    assert len(got) == len(payloads)
    for row in got:
        assert row.amount == expected_amount(row.raw), row.raw


def test_sql_form_matches_chain_form(spark):
    payloads = EDGE_PAYLOADS + ["0x%064x" % (3**k) for k in range(0, 160, 7)]
    df = spark.createDataFrame([(p,) for p in payloads], "raw string")
    register_decoders(spark)
    df.createOrReplaceTempView("payloads")
    sql = {r.raw: r.a for r in spark.sql("SELECT raw, decode_uint256(raw) AS a FROM payloads").collect()}
    for row in H.with_uint256(df, "raw", "amount").collect():
        assert sql[row.raw] == row.amount


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=20))
def test_uint256_property(spark, values):
    df = spark.createDataFrame([("0x%064x" % v,) for v in values], "raw string")
    got = sorted(int(r.amount) for r in H.with_uint256(df, "raw", "amount").collect())
    assert got == sorted(values)


def test_hex_quantities(spark):
    # Block number and log index of malformed and boundary hex inputs.
    cases = {
        "0x0": (0, 0), "0xFF": (255, 255), "0x" + "0" * 62 + "ff": (255, 255), None: (None, 0), "": (None, 0),
        "0x": (None, 0), "0x80000000": (2147483648, None), "0x7fffffffffffffff": (2**63 - 1, None),
        "0x8000000000000000": (None, None), "0x10000000000000000": (None, None), "0xzz": (None, None),
        "12345": (None, None), "0x1f\n": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    for row in df.select("h", H.block_number("h").alias("b"), H.log_index("h").alias("i")).collect():
        assert (row.b, row.i) == cases[row.h], row.h


def test_address_topics(spark):
    word = "0x" + "0" * 24 + "AbCd" * 10
    rows = [(None,), ("",), ("0x" + "1" * 39,), ("0x" + "a" * 40,), (word,)]
    df = spark.createDataFrame(rows, "t string")
    got = {r.t: r.a for r in df.select("t", H.decode_address_topic("t").alias("a")).collect()}
    assert got[None] is None and got[""] is None and got["0x" + "1" * 39] is None
    assert got["0x" + "a" * 40] == "0x" + "a" * 40
    assert got[word] == "0x" + "AbCd" * 10
    packed = spark.createDataFrame([("s," + word + ",x",)], "topics string")
    row = packed.select(H.topic_address("topics", 2).alias("f"), H.topic_address("topics", 3).alias("t")).first()
    assert row.f == "0x" + "AbCd" * 10 and row.t is None


def test_exact_signed_sums(spark):
    random.seed(5)
    data = [(random.choice("abcd"), random.getrandbits(random.choice([1, 64, 256])), random.choice([1, -1]))
            for _ in range(2000)]
    data += [("e", 10**26, -1), ("e", 1, 1), ("f", 0, 1), ("g", 2**256 - 1, 1), ("g", 2**256 - 1, 1)]
    df = spark.createDataFrame([(k, str(v), s) for k, v, s in data], "k string, a string, s int")
    agg = df.groupBy("k").agg(*B.sum_limbs(B.amount_limbs(F.col("a"), F.col("s")), "x"))
    got = {r.k: r.t for r in agg.select("k", B.limbs_to_text([F.col(f"x{i}") for i in range(3)]).alias("t")).collect()}
    want = {}
    for k, v, s in data:
        want[k] = want.get(k, 0) + s * v
    assert got == {k: str(v) for k, v in want.items()}
