"""Keeping one row per log key, against a batch and against all stored history.

Per-key choice is an aggregate (``min`` over a struct led by the ordering
columns), not a window: Spark combines it map-side, so a key delivered millions
of times never lands whole in one task. The anti-join against stored keys
broadcasts the batch's keys only when a count proves them small; otherwise both
sides shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import LOG_KEY

# Batches with at most this many distinct keys are matched against the stored
# table by broadcasting their keys (about 100 bytes each), so the stored table
# is scanned but never shuffled.
BROADCAST_KEY_LIMIT = 1_000_000


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple (ties by the other columns)."""
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return df.groupBy(*key).agg(F.min(packed).alias("_first")).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    ).select(*df.columns)


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; stops counting past the bound."""
    return df.limit(rows + 1).count() <= rows


def drop_stored_keys(
    candidates: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = LOG_KEY,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    known_rows: int | None = None,
) -> DataFrame:
    """Rows of ``candidates`` whose key is not in ``stored``.

    When the candidates are proven small, the stored keys are semi-joined
    against their broadcast keys (a scan of two columns, no shuffle of the
    stored side) and the few matches are then anti-joined away. Otherwise a
    shuffled anti-join runs, with adaptive execution splitting skewed keys.

    All stored history is checked. ``known_rows`` passes an exact row count of
    ``candidates`` when the caller already has one.
    """
    stored_keys = stored.select(*key)
    small = known_rows <= broadcast_limit if known_rows is not None else has_at_most(candidates, broadcast_limit)
    if small:
        cand_keys = candidates.select(*key)
        matched = stored_keys.join(F.broadcast(cand_keys), list(key), "left_semi")
        return candidates.join(F.broadcast(matched), list(key), "left_anti")
    return candidates.join(stored_keys, list(key), "left_anti")
