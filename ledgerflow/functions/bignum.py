"""Exact sums of 256-bit amounts with Spark's built-in aggregates.

Spark decimals stop at 38 digits, while token amounts reach 78 and their sums
more. An amount (base-10 text) is therefore cut into three 26-digit limbs; each
limb is summed on its own as ``DECIMAL(38,0)``, which holds the sum of 10**12
limbs without overflow. The limb sums are ordinary aggregates, so Spark combines
them map-side before any shuffle and a hot key never gathers its rows in one
task. One carry pass after the aggregate turns the three sums back into exact,
signed base-10 text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_DIGITS = 26
LIMBS = 3
_WIDTH = LIMB_DIGITS * LIMBS


def _base() -> Column:
    return F.lit(str(10**LIMB_DIGITS)).cast("decimal(38,0)")


def amount_limbs(amount: Column, sign: Column | int = 1) -> list[Column]:
    """Limbs of a non-negative base-10 amount, least significant first.

    ``sign`` (+1 or -1, a literal or a column) is applied to every limb, so a
    sum over signed limbs is the signed sum of the amounts.
    """
    padded = F.lpad(amount, _WIDTH, "0")
    out = []
    for k in range(LIMBS):
        start = _WIDTH - LIMB_DIGITS * (k + 1) + 1
        limb = F.substring(padded, start, LIMB_DIGITS).cast("decimal(38,0)")
        if isinstance(sign, int):
            out.append(limb if sign == 1 else -limb)
        else:
            out.append(limb * sign.cast("decimal(38,0)"))
    return out


def sum_limbs(limbs: list[Column], prefix: str) -> list[Column]:
    """Aggregate expressions summing each limb; alias ``{prefix}0..2``."""
    return [F.sum(limb).cast("decimal(38,0)").alias(f"{prefix}{k}") for k, limb in enumerate(limbs)]


def _carry(sums: list[Column]) -> tuple[Column, Column, Column]:
    """Carry signed limb sums into (top, mid, low) with 0 <= mid, low < 10**26."""
    s0, s1, s2 = sums
    _BASE = _base()
    d0 = F.pmod(s0, _BASE)
    # The differences are exact multiples of the base, so the division is exact.
    c1 = (s1 + ((s0 - d0) / _BASE).cast("decimal(38,0)")).cast("decimal(38,0)")
    d1 = F.pmod(c1, _BASE)
    c2 = s2 + ((c1 - d1) / _BASE).cast("decimal(38,0)")
    return c2.cast("decimal(38,0)"), d1.cast("decimal(38,0)"), d0.cast("decimal(38,0)")


def _pad(c: Column) -> Column:
    return F.lpad(c.cast("string"), LIMB_DIGITS, "0")


def _digits(top: Column, mid: Column, low: Column) -> Column:
    pad = _pad
    return (
        F.when(top != 0, F.concat(top.cast("string"), pad(mid), pad(low)))
        .when(mid != 0, F.concat(mid.cast("string"), pad(low)))
        .otherwise(low.cast("string"))
    )


def limbs_to_text(sums: list[Column]) -> Column:
    """Exact base-10 text of a signed limb sum: no leading zeros, '-' when negative."""
    top, mid, low = _carry(sums)
    ntop, nmid, nlow = _carry([-s for s in sums])
    return F.when(top < 0, F.concat(F.lit("-"), _digits(ntop, nmid, nlow))).otherwise(
        _digits(top, mid, low)
    )


def limbs_order_key(sums: list[Column]) -> list[Column]:
    """Columns that order non-negative limb sums numerically: (top, mid, low)."""
    return list(_carry(sums))


def amount_order_key(amount: Column) -> list[Column]:
    """Columns that order non-negative base-10 texts without leading zeros numerically."""
    return [F.length(amount), amount]
