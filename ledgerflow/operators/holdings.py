"""What holders own over time: received amounts matched to sent ones, and balances weighted by duration.

Inputs are the rows of :func:`ledgerflow.operators.decode.transfers`. A holder
may have a third of all transfers, so nothing here gathers a holder's rows in
one task: everything that depends on earlier rows is a blocked scan of
:mod:`ledgerflow.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.functions.bignum import LIMB_DIGITS, LIMBS, amount_limbs, limbs_order_key, limbs_to_text
from ledgerflow.operators.analytics import holder_legs
from ledgerflow.operators.joins import join_small, materialize
from ledgerflow.operators.scan import PART, in_order, max_before, next_after, running_sums

HOLDING = ("contract_address", "holder")
LOG_ORDER = ("block_number", "log_index", "id")
_LIMB = range(LIMBS)
# Totals can pass 78 digits, so their highest limb may fill a decimal.
TOP_DIGITS = 38
NOTHING = "0" * (TOP_DIGITS + LIMB_DIGITS * (LIMBS - 1))


def _number(sums: list[Column]) -> Column:
    """A limb sum as digits of one width, which compare as the number does; a negative sum gives 0."""
    top, *rest = limbs_order_key(sums)
    digits = [F.lpad(top.cast("string"), TOP_DIGITS, "0"), *[F.lpad(part.cast("string"), LIMB_DIGITS, "0") for part in rest]]
    return F.when(top < 0, F.lit(NOTHING)).otherwise(F.concat(*digits))


def _limbs(number: str) -> list[Column]:
    """The limbs of such digits, least significant first."""
    cuts = [(1, TOP_DIGITS), *[(TOP_DIGITS + LIMB_DIGITS * k + 1, LIMB_DIGITS) for k in range(LIMBS - 1)]]
    return [F.substring(F.col(number), at, width).cast("decimal(38,0)") for at, width in reversed(cuts)]


def _minus(a: str, b: str) -> list[Column]:
    return [x - y for x, y in zip(_limbs(a), _limbs(b))]


def _spending(transfers: DataFrame) -> DataFrame:
    """Each leg of the transfers as a stretch [start, end) of all that its holder received.

    What a holder received lies end to end in the order of arrival. Spending moves
    along it and never passes what has arrived by then; ``missing`` is the part of a
    sent amount that found nothing to spend, as two totals to subtract. With R received and S sent up to a
    row, the amount missing so far is the largest S - R up to it, or 0.
    """
    # Amounts of 0 leave empty stretches. A filter on them here would be merged with the decoding of amounts.
    moved = transfers.where(F.col("from_address") != F.col("to_address"))
    legs = F.array(
        F.struct(F.col("to_address").alias("holder"), F.lit(False).alias("sent")),
        F.struct(F.col("from_address").alias("holder"), F.lit(True).alias("sent")),
    )
    sides = moved.select("contract_address", *LOG_ORDER, "amount", F.inline(legs)).where(F.col("holder") != ZERO_ADDRESS)
    ordered = in_order(sides, [*HOLDING, *LOG_ORDER, "sent"], "pos")

    amount = amount_limbs(F.col("amount"))
    nothing = F.lit(0).cast("decimal(38,0)")
    split = ordered.select(
        *HOLDING, "id", "sent", "pos",
        *[v.alias(f"v{k}") for k, v in enumerate(amount)],
        *[F.when(~F.col("sent"), v).otherwise(nothing).alias(f"r{k}") for k, v in enumerate(amount)],
        *[F.when(F.col("sent"), v).otherwise(nothing).alias(f"s{k}") for k, v in enumerate(amount)],
    )
    run = running_sums(split, HOLDING, "pos", [f"{side}{k}" for side in "rs" for k in _LIMB], width=PART)
    received = [F.col(f"r{k}_run") for k in _LIMB]
    sent = [F.col(f"s{k}_run") for k in _LIMB]
    own = [F.col(f"v{k}") for k in _LIMB]
    ends = [F.when(F.col("sent"), s).otherwise(r) for s, r in zip(sent, received)]
    totals = run.select(
        *HOLDING, "id", "sent", "pos",
        _number([s - r for s, r in zip(sent, received)]).alias("lack"),
        *[(end - v).alias(f"start{k}") for k, (end, v) in enumerate(zip(ends, own))],
        *[end.alias(f"end{k}") for k, end in enumerate(ends)],
    )
    lacking = max_before(totals, HOLDING, "pos", "lack", "lacked", width=PART)
    # Written here, since the carries of all columns together are too much code for one stage.
    missed = materialize(lacking.withColumns({"lacked": F.coalesce("lacked", F.lit(NOTHING)), "lack": F.greatest("lacked", "lack")}))

    def stretch(edge: str, skipped: str) -> Column:
        skips = [F.when(F.col("sent"), limb).otherwise(nothing) for limb in _limbs(skipped)]
        return _number([F.col(f"{edge}{k}") - skip for k, skip in enumerate(skips)])

    return missed.select(
        *HOLDING, "id", "sent",
        stretch("start", "lacked").alias("start"),
        stretch("end", "lack").alias("end"),
        F.when(F.col("sent") & (F.col("lacked") < F.col("lack")), F.struct("lack", "lacked")).alias("missing"),
    )


def transfer_lots(transfers: DataFrame) -> DataFrame:
    """The received amounts that every sent amount spends, first in, first out.

    One row per sending and receiving transfer that share an amount, and one with a
    null ``in_id`` for what the stored history does not explain. Receipts and
    expenses each cover the received total without gaps, so at every start of one
    the latest receipt and the latest expense overlap up to the nearer end.
    """
    stretches = materialize(_spending(transfers))
    edges = in_order(stretches.where(F.col("start") < F.col("end")), [*HOLDING, "start", "sent"], "pos")
    stretch = F.struct("start", "end", "id")
    sides = edges.select(
        *HOLDING, "start", "pos",
        F.when(~F.col("sent"), stretch).alias("receipt"),
        F.when(F.col("sent"), stretch).alias("expense"),
    )
    for side in ("receipt", "expense"):
        sides = max_before(sides, HOLDING, "pos", side, "earlier", width=PART)
        sides = sides.withColumn(side, F.coalesce(side, "earlier")).drop("earlier")
    shared = sides.withColumn("end", F.least("receipt.end", "expense.end")).where(
        F.col("receipt").isNotNull() & F.col("expense").isNotNull() & (F.col("start") < F.col("end"))
    )
    sourced = shared.select(
        *HOLDING,
        F.col("expense.id").alias("out_id"),
        F.col("receipt.id").alias("in_id"),
        limbs_to_text(_minus("end", "start")).alias("amount"),
    )
    unexplained = stretches.where(F.col("missing").isNotNull()).select(
        *HOLDING,
        F.col("id").alias("out_id"),
        F.lit(None).cast("bigint").alias("in_id"),
        limbs_to_text(_minus("missing.lack", "missing.lacked")).alias("amount"),
    )
    return sourced.unionByName(unexplained)


# Weights are summed in limbs of 18 digits: a holder's durations add up to at most the
# whole period, a 64-bit number, so no sum can pass 38 digits.
WEIGHT_DIGITS = 18
WEIGHT_LIMBS = 5


def _weight_text(sums: list[Column]) -> Column:
    """Base-10 text of non-negative sums of limbs, least significant first."""
    base = F.lit(10**WEIGHT_DIGITS).cast("decimal(38,0)")

    def carry(done: Column, limb: Column) -> Column:
        total = (limb + done["over"]).cast("decimal(38,0)")
        digit = total % base
        return F.struct(
            ((total - digit) / base).cast("decimal(38,0)").alias("over"),
            F.concat(F.lpad(digit.cast("decimal(38,0)").cast("string"), WEIGHT_DIGITS, "0"), done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("over"), F.lit("").alias("text"))
    return F.aggregate(F.array(*sums), start, carry, lambda end: F.ltrim(F.concat(end["over"].cast("string"), end["text"]), F.lit("0")))


def holding_weights(transfers: DataFrame) -> DataFrame:
    """Every holder's balance summed over all blocks of the period, and its share of the contract's total.

    The period runs from the smallest positive to the largest block of all transfers.
    Block 0 stands for an unreadable number; its transfers count from the start. A
    negative balance counts as 0, and holders without weight have no row.
    """
    blocks = F.col("block_number")
    first, last = transfers.agg(F.min(F.when(blocks > 0, blocks)), F.max(blocks)).first()
    first, last = first or 1, last or 0
    legs = holder_legs(transfers.withColumn("block_number", F.greatest(blocks, F.lit(first)))).where(F.col("holder") != ZERO_ADDRESS)
    per_block = legs.groupBy(*HOLDING, "block_number").agg(*[F.sum(f"v{k}").cast("decimal(38,0)").alias(f"b{k}") for k in _LIMB])
    run = running_sums(per_block, HOLDING, "block_number", [f"b{k}" for k in _LIMB])
    balances = run.select(
        *HOLDING, "block_number", limbs_to_text([F.col(f"b{k}_run").cast("decimal(38,0)") for k in _LIMB]).alias("balance")
    )
    # An amount held from one change to the next weighs its number of blocks.
    held = next_after(balances, HOLDING, "block_number", "until").where(~F.startswith("balance", F.lit("-")) & (F.col("balance") != "0"))
    blocks_held = F.coalesce(F.col("until") - blocks, F.lit(last) - blocks + 1).cast("decimal(19,0)")
    digits = F.lpad("balance", WEIGHT_DIGITS * WEIGHT_LIMBS, "0")
    limbs = [F.substring(digits, WEIGHT_DIGITS * k + 1, WEIGHT_DIGITS).cast("decimal(18,0)") for k in reversed(range(WEIGHT_LIMBS))]
    sums = held.where(blocks_held > 0).groupBy(*HOLDING).agg(*[F.sum(limb * blocks_held).cast("decimal(38,0)").alias(f"w{k}") for k, limb in enumerate(limbs)])
    weights = materialize(sums.select(*HOLDING, _weight_text([F.col(f"w{k}") for k in range(WEIGHT_LIMBS)]).alias("weight")))
    weight = F.col("weight").cast("double")
    totals = materialize(weights.groupBy("contract_address").agg(F.sum(weight).alias("total")))
    return join_small(weights, totals, ["contract_address"]).select(*HOLDING, "weight", (weight / F.col("total")).alias("share"))
