"""Order statistics per group without gathering a group in one task.

An exact lower median of a group normally needs the whole group sorted in one
place. Here it is found by selection over a histogram: counts per (group, bin)
are aggregated map-side, a running count over the bins (at most a few hundred
thousand per group) finds the bin holding the wanted rank, and only the
distinct values of that one bin, with their counts, are ranked to find the
exact value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_small, materialize


def kth_smallest(
    df: DataFrame, group: Sequence[str], value: str, ks: DataFrame, out: str, bins_per_unit: int = 1000
) -> DataFrame:
    """Per group, the ``k``-th smallest (1-based) ``value``.

    ``ks`` holds one row per group with column ``k``. Values are doubles; bins
    have width ``1 / bins_per_unit``.
    """
    g = list(group)
    binned = df.select(*g, value, F.floor(F.col(value) * bins_per_unit).alias("_bin"))
    per_bin = binned.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = join_small(per_bin, materialize(ks), g).withColumn("_cum", F.sum("_n").over(upto))
    target = materialize(
        cum.where((F.col("_cum") >= F.col("k")) & (F.col("_cum") - F.col("_n") < F.col("k"))).select(
            *g, "_bin", (F.col("k") - (F.col("_cum") - F.col("_n"))).alias("_rank_in_bin")
        )
    )
    in_bin = join_small(binned, target.select(*g, "_bin"), [*g, "_bin"], "left_semi").groupBy(
        *g, "_bin", value
    ).agg(F.count(F.lit(1)).alias("_vn"))
    within = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = join_small(in_bin.withColumn("_vcum", F.sum("_vn").over(within)), target, [*g, "_bin"])
    pick = ranked.where(
        (F.col("_vcum") >= F.col("_rank_in_bin")) & (F.col("_vcum") - F.col("_vn") < F.col("_rank_in_bin"))
    )
    return pick.select(*g, F.col(value).alias(out))


def lower_median(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group, the ceil(n/2)-th smallest ``value``."""
    g = list(group)
    ks = df.groupBy(*g).agg(F.ceil(F.count(F.lit(1)) / 2).cast("bigint").alias("k"))
    return kth_smallest(df, g, value, ks, out)
