"""Analytics over decoded transfers, with exact 256-bit arithmetic.

Inputs are the rows of :func:`ledgerflow.operators.decode.transfers`
(lower-cased addresses, exact base-10 amounts). Sums use the limb columns of
:mod:`ledgerflow.functions.bignum`, which Spark aggregates map-side, so a
contract or holder with a third of all transfers is pre-combined in every task
before the shuffle. Per-group top-k ranks use a rank filter that Spark turns
into a partial group limit before the shuffle, so a hot group sends at most k
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.functions.bignum import amount_limbs, limbs_order_key, limbs_to_text, sum_limbs
from ledgerflow.operators.decode import is_transfer
from ledgerflow.operators.joins import materialize
from ledgerflow.operators.scan import running_sums


def _text(prefix: str) -> F.Column:
    return limbs_to_text([F.col(f"{prefix}{k}") for k in range(3)])


def holder_legs(transfers: DataFrame, keep: tuple[str, ...] = ("block_number",)) -> DataFrame:
    """Each transfer as two signed legs: +amount to the recipient, -amount from the sender; ``keep`` names columns kept."""
    legs = F.array(
        F.struct(F.col("to_address").alias("holder"), F.lit(1).alias("sign")),
        F.struct(F.col("from_address").alias("holder"), F.lit(-1).alias("sign")),
    )
    exploded = transfers.select("contract_address", *keep, "amount", F.inline(legs))
    return exploded.select(
        "contract_address",
        "holder",
        *keep,
        *[l.alias(f"v{k}") for k, l in enumerate(amount_limbs(F.col("amount"), F.col("sign")))],
    )


def token_balances(transfers: DataFrame) -> DataFrame:
    """Net balance of every holder per contract: received minus sent, exact and signed."""
    legs = holder_legs(transfers)
    sums = legs.groupBy("contract_address", "holder").agg(
        *[F.sum(f"v{k}").cast("decimal(38,0)").alias(f"s{k}") for k in range(3)]
    )
    return sums.select("contract_address", "holder", _text("s").alias("balance"))


def balance_history(transfers: DataFrame) -> DataFrame:
    """Running balance of each holder per contract after every block where it changed."""
    legs = holder_legs(transfers)
    per_block = legs.groupBy("contract_address", "holder", "block_number").agg(
        *[F.sum(f"v{k}").cast("decimal(38,0)").alias(f"b{k}") for k in range(3)]
    )
    run = running_sums(per_block, ["contract_address", "holder"], "block_number", ["b0", "b1", "b2"])
    return run.select(
        "contract_address",
        "holder",
        "block_number",
        limbs_to_text([F.col(f"b{k}_run").cast("decimal(38,0)") for k in range(3)]).alias("balance"),
    )


def token_supply(transfers: DataFrame) -> DataFrame:
    """Minted (from zero), burned (to zero) and net supply per contract."""
    zero = F.lit(ZERO_ADDRESS)
    limbs = amount_limbs(F.col("amount"))
    minted = [F.when(F.col("from_address") == zero, l).otherwise(F.lit(0).cast("decimal(38,0)")) for l in limbs]
    burned = [F.when(F.col("to_address") == zero, l).otherwise(F.lit(0).cast("decimal(38,0)")) for l in limbs]
    sums = transfers.groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("transfers"), *sum_limbs(minted, "m"), *sum_limbs(burned, "b")
    )
    net = [(F.col(f"m{k}") - F.col(f"b{k}")).cast("decimal(38,0)") for k in range(3)]
    return sums.select(
        "contract_address",
        "transfers",
        _text("m").alias("minted"),
        _text("b").alias("burned"),
        limbs_to_text(net).alias("supply"),
    )


def contract_volume(transfers: DataFrame) -> DataFrame:
    """Per contract: transfers, exact volume, distinct senders and recipients, block range."""
    sums = transfers.groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        *sum_limbs(amount_limbs(F.col("amount")), "v"),
        F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("receivers"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return sums.select(
        "contract_address", "transfers", _text("v").alias("volume"), "senders", "receivers",
        "first_block", "last_block",
    )


def block_activity(events: DataFrame) -> DataFrame:
    """Per stored block: logs, transactions, emitting contracts and decoded transfers."""
    return events.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct(F.lower("contract_address")).alias("contracts"),
        F.count_if(is_transfer()).alias("transfers"),
    )


def top_senders(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Per contract, the k senders with the largest exact total sent (ties by address)."""
    sums = transfers.groupBy("contract_address", "from_address").agg(
        F.count(F.lit(1)).alias("transfers"), *sum_limbs(amount_limbs(F.col("amount")), "v")
    )
    top, mid, low = limbs_order_key([F.col(f"v{i}") for i in range(3)])
    keyed = sums.select("*", top.alias("_t"), mid.alias("_m"), low.alias("_l"))
    w = Window.partitionBy("contract_address").orderBy(
        F.desc("_t"), F.desc("_m"), F.desc("_l"), F.asc("from_address")
    )
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "contract_address", "rank", F.col("from_address").alias("sender"), _text("v").alias("sent"), "transfers"
    )


def largest_transfers(transfers: DataFrame, k: int = 5) -> DataFrame:
    """Per contract, the k largest single transfers by exact amount (ties by id)."""
    w = Window.partitionBy("contract_address").orderBy(
        F.desc(F.length("amount")), F.desc("amount"), F.asc("id")
    )
    ranked = transfers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("contract_address", "rank", "id", "from_address", "to_address", "amount")


def address_activity(transfers: DataFrame) -> DataFrame:
    """Per address over all contracts: sent, received, counterparties, contracts, block range."""
    sides = F.array(
        F.struct(
            F.col("from_address").alias("address"),
            F.col("to_address").alias("other"),
            F.lit(1).alias("is_sent"),
        ),
        F.struct(
            F.col("to_address").alias("address"),
            F.col("from_address").alias("other"),
            F.lit(0).alias("is_sent"),
        ),
    )
    rows = transfers.select("contract_address", "block_number", F.inline(sides))
    return rows.groupBy("address").agg(
        F.sum("is_sent").cast("bigint").alias("sent"),
        F.sum(1 - F.col("is_sent")).cast("bigint").alias("received"),
        F.count_distinct(F.when(F.col("other") != F.col("address"), F.col("other"))).alias("counterparties"),
        F.count_distinct("contract_address").alias("contracts"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def transaction_log_counts(events: DataFrame) -> DataFrame:
    """Per stored transaction: logs, transfers, contracts, log index span, first block."""
    return events.groupBy("transaction_hash").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(is_transfer()).alias("transfers"),
        F.count_distinct(F.lower("contract_address")).alias("contracts"),
        F.min("log_index").alias("min_log_index"),
        F.max("log_index").alias("max_log_index"),
        F.min("block_number").alias("block_number"),
    )


def counterparty_pairs(transfers: DataFrame) -> DataFrame:
    """Per contract and directed sender-recipient pair: transfers, exact total, last block."""
    sums = transfers.groupBy("contract_address", "from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        *sum_limbs(amount_limbs(F.col("amount")), "v"),
        F.max("block_number").alias("last_block"),
    )
    return sums.select(
        "contract_address", "from_address", "to_address", "transfers", _text("v").alias("total"), "last_block"
    )


WINDOW_BLOCKS = 300


def block_window_volume(transfers: DataFrame, width: int = WINDOW_BLOCKS) -> DataFrame:
    """Per contract and window of ``width`` blocks: transfers, exact volume, distinct senders."""
    start = (F.col("block_number") - F.pmod(F.col("block_number"), F.lit(width))).alias("window_start")
    sums = transfers.groupBy("contract_address", start).agg(
        F.count(F.lit(1)).alias("transfers"),
        *sum_limbs(amount_limbs(F.col("amount")), "v"),
        F.count_distinct("from_address").alias("senders"),
    )
    return sums.select("contract_address", "window_start", "transfers", _text("v").alias("volume"), "senders")


def holder_concentration(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Per contract: holders with a positive balance, and the share of it held by the top ``k``.

    Balances are exact; the top ``k`` are chosen by exact value (ties by
    address) with a partial group limit before the shuffle, and both totals are
    exact limb sums. ``top_share`` is their ratio as a double.
    """
    legs = holder_legs(transfers)
    sums = legs.groupBy("contract_address", "holder").agg(
        *[F.sum(f"v{i}").cast("decimal(38,0)").alias(f"s{i}") for i in range(3)]
    )
    top, mid, low = limbs_order_key([F.col(f"s{i}") for i in range(3)])
    # After the carry only the top limb holds the sign.
    positive = sums.select("*", top.alias("_t"), mid.alias("_m"), low.alias("_l")).where(
        (F.col("_t") > 0) | ((F.col("_t") == 0) & ((F.col("_m") > 0) | (F.col("_l") > 0)))
    )
    w = Window.partitionBy("contract_address").orderBy(F.desc("_t"), F.desc("_m"), F.desc("_l"), F.asc("holder"))
    ranked = positive.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    limbs = [F.col(f"s{i}") for i in range(3)]
    top_sum = ranked.groupBy("contract_address").agg(*sum_limbs(limbs, "t"))
    all_sum = positive.groupBy("contract_address").agg(F.count(F.lit(1)).alias("holders"), *sum_limbs(limbs, "a"))
    joined = all_sum.join(top_sum, "contract_address")
    total = _text("a")
    held = _text("t")
    return joined.select(
        "contract_address",
        "holders",
        total.alias("positive_supply"),
        held.alias("top_held"),
        F.try_divide(held.cast("double"), total.cast("double")).alias("top_share"),
    )


def token_exchanges(transfers: DataFrame) -> DataFrame:
    """Who gave up which token for which other one within a transaction, and how much of each.

    A trader ends the transaction with less of exactly one token and more of exactly one
    other. Tokens that only pass through do not matter. The block is the largest that the
    transaction's transfers name, since an unreadable one is stored as 0.
    """
    key = ["transaction_hash", "holder"]
    legs = holder_legs(transfers, ("transaction_hash", "block_number"))
    nets = legs.groupBy(*key, "contract_address").agg(
        F.max("block_number").alias("block_number"), *[F.sum(f"v{k}").cast("decimal(38,0)").alias(f"s{k}") for k in range(3)]
    )
    nets = nets.select(*key, "contract_address", "block_number", _text("s").alias("net"))
    sold, bought = F.col("net").startswith("-"), ~F.col("net").startswith("-") & (F.col("net") != "0")
    side = F.struct("contract_address", F.ltrim("net", F.lit("-")).alias("amount"))
    traders = nets.where(F.col("holder") != ZERO_ADDRESS).groupBy(*key).agg(
        F.count_if(sold).alias("n_sold"), F.count_if(bought).alias("n_bought"),
        F.max(F.when(sold, side)).alias("sold"), F.max(F.when(bought, side)).alias("bought"),
    )
    blocks = nets.groupBy("transaction_hash").agg(F.max("block_number").alias("block_number"))
    return traders.where("n_sold = 1 AND n_bought = 1").join(blocks, "transaction_hash").select(
        "transaction_hash",
        F.col("holder").alias("trader"),
        "block_number",
        F.col("sold.contract_address").alias("sold_contract"),
        F.col("sold.amount").alias("sold"),
        F.col("bought.contract_address").alias("bought_contract"),
        F.col("bought.amount").alias("bought"),
    )


def related_contracts(transfers: DataFrame, watched: DataFrame, k: int = 10) -> DataFrame:
    """For each contract of ``watched`` the ``k`` others, none of them watched, that share the most users with it.

    ``watched`` has distinct lower-cased addresses. A user sent or received a transfer of
    the contract.
    """
    parties = transfers.select("contract_address", F.explode(F.array("from_address", "to_address")).alias("user"))
    # Read three times: one row for each contract and user, however many transfers they made.
    used = materialize(parties.where(F.col("user") != ZERO_ADDRESS).distinct())
    watched = watched.select("contract_address")
    mine = used.join(watched, "contract_address", "left_semi")
    others = used.join(watched, "contract_address", "left_anti").withColumnRenamed("contract_address", "related_contract")
    shared = mine.join(others, "user").groupBy("contract_address", "related_contract").agg(F.count(F.lit(1)).alias("shared"))
    order = Window.partitionBy("contract_address").orderBy(F.desc("shared"), "related_contract")
    top = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    users = others.groupBy("related_contract").agg(F.count(F.lit(1)).alias("users"))
    return top.join(users, "related_contract").select("contract_address", "rank", "related_contract", "shared", "users")
