"""Running (prefix) aggregates that stay parallel inside one huge group.

A window partitioned by a group runs each group in a single task, which breaks
when one topic partition or one holder carries a third of all rows. These scans
cut the ordering column into fixed-width blocks: a window over the small table
of per-block totals gives each block its starting value, and a window inside
each block (bounded by the block width) finishes the job. Both windows are
keyed by (group, block), so no task sees more than one block of one group.

Where no integer orders the rows, :func:`in_order` numbers them first; the parts
of its sort then serve as blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import materialize

# Numbers that in_order leaves to each part of its sort.
PART = 1 << 33


def in_order(df: DataFrame, by: Sequence[str], out: str) -> DataFrame:
    """Write ``df`` sorted by the columns ``by`` and add ``out``: an increasing number, unique but with gaps.

    The sort cuts the rows into even parts whatever their groups. Scans over the
    result take ``width=PART``, so that each part is one block.
    """
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    return materialize(ordered.withColumn(out, F.monotonically_increasing_id()))


def max_before(
    df: DataFrame, group: Sequence[str], order: str, value: str, out: str, width: int = 1 << 20
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a smaller ``order``.

    ``order`` must be an integer, unique within the group (such as an offset).
    NULL for the first row of a group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / width))
    per_block = blocked.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    prior = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select(*group, "_blk", F.max("_bmax").over(prior).alias("_start"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(inner))
    joined = local.join(starts, [*group, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_start", "_local")).drop("_blk", "_start", "_local")


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    width: int = 1 << 16,
) -> DataFrame:
    """Add ``{v}_run`` for each ``v`` in ``values``: the sum over rows of the group up to this ``order``.

    ``order`` must be an integer unique within the group (aggregate first when it
    is not). Sums are inclusive of the current row. ``values`` are decimals or
    integers; totals stay exact.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / width))
    per_block = blocked.groupBy(*group, "_blk").agg(*[F.sum(v).alias(f"_b_{v}") for v in values])
    prior = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select(
        *group, "_blk", *[F.coalesce(F.sum(f"_b_{v}").over(prior), F.lit(0)).alias(f"_s_{v}") for v in values]
    )
    inner = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.select("*", *[F.sum(v).over(inner).alias(f"_l_{v}") for v in values])
    joined = local.join(starts, [*group, "_blk"], "left")
    return joined.select(
        *df.columns, *[(F.col(f"_s_{v}") + F.col(f"_l_{v}")).alias(f"{v}_run") for v in values]
    )


def next_after(df: DataFrame, group: Sequence[str], order: str, out: str, width: int = 1 << 16) -> DataFrame:
    """Add ``out``: the next larger ``order`` in the group, NULL in its last row.

    ``order`` must be an integer unique within the group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / width))
    per_block = blocked.groupBy(*group, "_blk").agg(F.min(order).alias("_first"))
    blocks = Window.partitionBy(*group).orderBy("_blk")
    following = per_block.select(*group, "_blk", F.lead("_first").over(blocks).alias("_following"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order)
    local = blocked.withColumn("_next", F.lead(order).over(inner))
    joined = local.join(following, [*group, "_blk"], "left")
    return joined.select(*df.columns, F.coalesce("_next", "_following").alias(out))
