"""Log filters by contract address and by positional topics.

These are the filters a node applies to a log subscription, restated as
Spark predicates so they run on any batch or stream. Address matching ignores
case; an empty filter keeps everything. Topic filters are positional: AND
across positions, OR within a position's list, and a null position matches
anything. A log with fewer topics than a constrained position does not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_small

TopicFilter = Sequence[str | Sequence[str] | None]


def address_predicate(address: str | Sequence[str] | None, column: str = "contract_address") -> Column:
    """Predicate for an address or address list; None, '' and [] keep every log."""
    if address is None or address == "" or (not isinstance(address, str) and len(address) == 0):
        return F.lit(True)
    wanted = [address] if isinstance(address, str) else list(address)
    return F.lower(F.col(column)).isin([a.lower() for a in wanted])


def filter_by_watchlist(logs: DataFrame, watched: DataFrame, column: str = "contract_address") -> DataFrame:
    """Logs whose address (any case) is on the watch list; an empty list keeps every log.

    The watch list is semi-joined with a size-checked broadcast, so the logs
    are never shuffled.
    """
    watch = (
        watched.where(F.col("contract_address").isNotNull())
        .select(F.lower("contract_address").alias("_watch"))
        .distinct()
    )
    if watch.isEmpty():
        return logs
    keyed = logs.withColumn("_watch", F.lower(F.col(column)))
    return join_small(keyed, watch, ["_watch"], "left_semi").drop("_watch")


def topic_predicate(topics: TopicFilter | None, column: str = "topics") -> Column:
    """Predicate for a positional topic filter over an array-of-topics column."""
    if not topics:
        return F.lit(True)
    cond = F.lit(True)
    for pos, wanted in enumerate(topics, start=1):
        if wanted is None:
            continue
        options = [wanted] if isinstance(wanted, str) else list(wanted)
        value = F.lower(F.try_element_at(F.col(column), F.lit(pos)))
        cond = cond & F.coalesce(value.isin([o.lower() for o in options]), F.lit(False))
    return cond


def filter_logs(
    logs: DataFrame,
    address: str | Sequence[str] | None = None,
    topics: TopicFilter | None = None,
    address_column: str = "address",
    topics_column: str = "topics",
) -> DataFrame:
    """Logs matching an address filter and a positional topic filter (parsed-message columns)."""
    return logs.where(address_predicate(address, address_column) & topic_predicate(topics, topics_column))
