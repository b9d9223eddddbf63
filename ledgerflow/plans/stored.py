"""Jobs over the stored log table: decoding, SQL access, transfer analytics and audits.

Each public function taking ``(spark, data_dir)`` reads the tables from
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.constants import TRANSFER_SIGNATURE, ZERO_ADDRESS
from ledgerflow.functions.hexcodec import has_payload_word, topic_address
from ledgerflow.functions.sqlfuncs import register_decoders, register_staging_view
from ledgerflow.operators import abi, daily, holdings
from ledgerflow.operators import analytics as A
from ledgerflow.operators import decode as D
from ledgerflow.operators.joins import join_small, materialize
from ledgerflow.operators.stats import lower_median
from ledgerflow.plans.store import work_dir
from ledgerflow.session import cut_lineage
from ledgerflow.sources import tables


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.transfers(tables.raw_events(spark, data_dir))


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored log decoded as a transfer, whatever its signature."""
    return D.decode_transfers(tables.raw_events(spark, data_dir))


def decode_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored payload as an exact 256-bit amount, with a 38-digit decimal where it fits."""
    return D.decode_amounts(tables.raw_events(spark, data_dir))


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine token transfers among stored logs, addresses lower-cased."""
    return _transfers(spark, data_dir)


def sql_decoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoders registered as SQL functions, applied by a SQL query over the stored table."""
    register_decoders(spark)
    tables.raw_events(spark, data_dir).createOrReplaceTempView("raw_events")
    return spark.sql(
        """
        SELECT id,
               decode_address_topic(split_part(topics, ',', 2)) AS from_address,
               decode_address_topic(split_part(topics, ',', 3)) AS to_address,
               decode_uint256(raw_data) AS amount
        FROM raw_events
        """
    )


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything selected from the staging view over the stored table."""
    location = work_dir(spark, "staging-schema")
    name = register_staging_view(spark, tables.table_path(data_dir, tables.RAW_EVENTS), location)
    return spark.table(name)


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net balance per contract and holder, exact and signed."""
    return A.token_balances(_transfers(spark, data_dir))


def token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minted, burned and net supply per contract."""
    return A.token_supply(_transfers(spark, data_dir))


def contract_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer count, exact volume, senders, receivers and block range per contract."""
    return A.contract_volume(_transfers(spark, data_dir))


def block_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, transactions, contracts and transfers per stored block."""
    return A.block_activity(tables.raw_events(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest senders by exact total per contract."""
    return A.top_senders(_transfers(spark, data_dir))


def largest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest single transfers per contract."""
    return A.largest_transfers(_transfers(spark, data_dir))


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: transfers sent and received, counterparties, contracts, block range."""
    return A.address_activity(_transfers(spark, data_dir))


def transaction_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored transaction: logs, transfers, contracts, log index span, block."""
    return A.transaction_log_counts(tables.raw_events(spark, data_dir))


def counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and directed pair: transfers, exact total, last block."""
    return A.counterparty_pairs(_transfers(spark, data_dir))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per contract and holder at every block where it changed."""
    return A.balance_history(_transfers(spark, data_dir))


def transfer_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sent amount matched to the received amounts it spends, oldest first, as tax reports need."""
    return holdings.transfer_lots(_transfers(spark, data_dir))


def holding_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each token every holder held and for how long, to share out rewards."""
    return holdings.holding_weights(_transfers(spark, data_dir))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: positive holders and the share of positive balances held by the top ten."""
    return A.holder_concentration(_transfers(spark, data_dir))


def block_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, exact volume and senders per contract and 300-block window."""
    return A.block_window_volume(_transfers(spark, data_dir))


def daily_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and exact volume per contract and UTC day of block time."""
    return daily.daily_transfer_volume(_transfers(spark, data_dir), tables.blocks(spark, data_dir))


def holder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a token's new addresses come back on later days, by the day of their first transfer."""
    return daily.holder_retention(_transfers(spark, data_dir), tables.blocks(spark, data_dir))


def abi_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logs of every event kind as named, typed parameters."""
    return abi.decode_events(tables.raw_events(spark, data_dir), abi.KNOWN_EVENTS, abi.COMMON_LAYOUT)


def transfer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer-signature logs that decode badly or look odd, with the first issue found.

    Issues are read off the raw fields (the amount is NULL exactly when the
    payload holds no whole word, and zero exactly when that word is all zeros),
    so no amount is decoded to classify a row.
    """
    raw = tables.raw_events(spark, data_dir).where(F.lower("event_signature") == TRANSFER_SIGNATURE)
    sender = topic_address("topics", 2)
    recipient = topic_address("topics", 3)
    issue = (
        F.when(~has_payload_word("raw_data"), "no_amount")
        .when(sender.isNull(), "no_sender")
        .when(recipient.isNull(), "no_recipient")
        .when(F.substring("raw_data", 3, 64).rlike("^0+$"), "zero_amount")
        .when(F.lower(sender) == F.lower(recipient), "self_transfer")
        .when(F.length("raw_data") > 66, "extra_data")
    )
    return raw.select("id", "contract_address", issue.alias("issue")).where(F.col("issue").isNotNull())


def watch_set(watched: DataFrame) -> DataFrame:
    """Distinct lower-cased watched addresses, each with its smallest non-null label."""
    return watched.where(F.col("contract_address").isNotNull()).groupBy(
        F.lower("contract_address").alias("contract_address")
    ).agg(F.min("label").alias("label"))


def watched_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers of watched contracts, labelled from the watch list."""
    watch = watch_set(tables.watched_contracts(spark, data_dir))
    return join_small(_transfers(spark, data_dir), watch, ["contract_address"]).select(
        "id", "contract_address", "label", "block_number", "from_address", "to_address", "amount"
    )


def token_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token swaps read from transfers: per transaction and trader, what was sold and what was bought."""
    return A.token_exchanges(_transfers(spark, data_dir))


def related_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts worth watching: for each watched one, the ten unwatched that share most of its users."""
    return A.related_contracts(_transfers(spark, data_dir), watch_set(tables.watched_contracts(spark, data_dir)))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched contract: stored logs, transfers and block range (zeros when silent)."""
    watch = watch_set(tables.watched_contracts(spark, data_dir))
    raw = tables.raw_events(spark, data_dir).select(
        F.lower("contract_address").alias("contract_address"), "event_signature", "block_number"
    )
    mine = join_small(raw, watch.select("contract_address"), ["contract_address"], "left_semi")
    stats = mine.groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.lower("event_signature") == TRANSFER_SIGNATURE).alias("transfers"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return watch.join(stats, "contract_address", "left").select(
        "contract_address",
        "label",
        F.coalesce("logs", F.lit(0)).alias("logs"),
        F.coalesce("transfers", F.lit(0)).alias("transfers"),
        "first_block",
        "last_block",
    )


def contract_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract (any case): its stored logs and the first one by block, log index and hash.

    The first log is a ``min`` over a struct led by the block, combined
    map-side, so a contract with a third of all logs needs no window.
    """
    raw = tables.raw_events(spark, data_dir)
    first = F.min(F.struct("block_number", "log_index", "transaction_hash"))
    return (
        raw.groupBy(F.lower("contract_address").alias("contract_address"))
        .agg(F.count(F.lit(1)).alias("logs"), first.alias("_f"))
        .select(
            "contract_address",
            "logs",
            F.col("_f.block_number").alias("first_block"),
            F.col("_f.transaction_hash").alias("first_transaction"),
            F.col("_f.log_index").alias("first_log_index"),
        )
    )


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches rebuilt from shared ingestion times: size, id range, block range, contracts."""
    return tables.raw_events(spark, data_dir).groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
        F.count_distinct(F.lower("contract_address")).alias("contracts"),
    )


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One violation count per rule of the stored table, in a single scan."""
    raw = tables.raw_events(spark, data_dir)
    required = F.col("id").isNull()
    for c in ("contract_address", "block_number", "transaction_hash", "log_index"):
        required = required | F.col(c).isNull()
    first_topic = F.substring_index(F.col("topics"), ",", 1)
    sig_ok = F.coalesce(F.col("event_signature") == first_topic, F.lit(False)) | (
        F.col("event_signature").isNull() & (F.col("topics") == "")
    )
    payload = F.col("raw_data")
    # The amount decodes exactly when the payload holds a whole word.
    undecodable = payload.isNotNull() & ~payload.isin("", "0x") & ~has_payload_word("raw_data")
    counts = raw.agg(
        F.count_if(required).alias("null_required"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_id"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("transaction_hash", "log_index"))).alias("duplicate_key"),
        F.count_if(F.col("block_number") == 0).alias("zero_block"),
        F.count_if(~sig_ok).alias("signature_mismatch"),
        F.count_if(undecodable).alias("undecodable_amount"),
        F.count_if(F.col("contract_address") != F.lower("contract_address")).alias("mixed_case_address"),
    )
    names = counts.columns
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) AS (check, violations)"))


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: transfers and an estimate of distinct recipients (HyperLogLog++, 1% rsd)."""
    return _transfers(spark, data_dir).groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.approx_count_distinct("to_address", 0.01).alias("receivers_est"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: median, 90th and 99th percentile amount from a mergeable quantile sketch."""
    t = _transfers(spark, data_dir).withColumn("x", F.col("amount").cast("double"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], 10000)
    return t.groupBy("contract_address").agg(F.count(F.lit(1)).alias("transfers"), q.alias("q")).select(
        "contract_address",
        "transfers",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


HEAVY_SHARE = 0.01


def approx_heavy_senders(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders with at least ``share`` of their contract's transfers.

    Counts per (contract, sender) are combined map-side and spill when large, so
    memory per task stays bounded and the counts are exact.
    """
    t = _transfers(spark, data_dir)
    # Written once; the contracts' totals add up the senders' counts.
    per_sender = materialize(
        t.groupBy("contract_address", F.col("from_address").alias("sender")).agg(F.count(F.lit(1)).alias("transfers_est"))
    )
    totals = materialize(per_sender.groupBy("contract_address").agg(F.sum("transfers_est").alias("_n")))
    # One row per contract: broadcast when small, so a hot contract's senders are not shuffled to one task.
    joined = join_small(per_sender, totals, ["contract_address"])
    return joined.where(F.col("transfers_est") >= F.lit(share) * F.col("_n")).select(
        "contract_address", "sender", "transfers_est"
    )


OUTLIER_SCORE = 5.0


def transfer_amount_outliers(spark: SparkSession, data_dir: str, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """Transfers whose log10 amount lies more than ``threshold`` MADs from its contract's median."""
    raw = tables.raw_events(spark, data_dir)
    # Zero amounts have no logarithm; they are the payloads whose first word is all zeros.
    t = D.transfers(raw.where(~F.substring("raw_data", 3, 64).rlike("^0+$")))
    # Several passes read the log amounts; materialise them once in the checkpoint directory.
    x = cut_lineage(t.select("id", "contract_address", F.log10(F.col("amount").cast("double")).alias("x")))
    med = lower_median(x, ["contract_address"], "x", "m")
    dev = join_small(x, materialize(med), ["contract_address"]).withColumn("d", F.abs(F.col("x") - F.col("m")))
    mad = lower_median(dev, ["contract_address"], "d", "mad")
    scored = join_small(dev, materialize(mad), ["contract_address"]).where(F.col("mad") > 0)
    score = (F.col("x") - F.col("m")) / F.col("mad")
    return scored.select("id", "contract_address", score.alias("score")).where(F.abs("score") > threshold)


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The results above restated in DuckDB SQL over views named after the tables,
# used by the tests as an independent statement of what each job returns.
# Amounts are exact through DuckDB's arbitrary-precision BIGNUM: sixty-four hex
# digits folded as acc * 16 + digit, where times 16 is written as sixteen additions.

_SIXTEEN_TIMES = "+".join(["a"] * 16)
AMOUNT_OF_RAW_DATA_SQL = (
    "CASE WHEN raw_data IS NULL OR raw_data IN ('', '0x') THEN NULL "
    "WHEN regexp_full_match(substr(raw_data, 3), '([0-9a-fA-F]{2}){32,}') THEN "
    "list_reduce(list_transform(string_split(substr(raw_data, 3, 64), ''), "
    f"lambda c: ('0x' || c)::int::bignum), lambda a, b: {_SIXTEEN_TIMES} + b)::varchar END"
)
SENDER_OF_TOPICS_SQL = "CASE WHEN length(split_part(topics, ',', 2)) >= 42 THEN '0x' || right(split_part(topics, ',', 2), 40) END"
RECIPIENT_OF_TOPICS_SQL = "CASE WHEN length(split_part(topics, ',', 3)) >= 42 THEN '0x' || right(split_part(topics, ',', 3), 40) END"

DECODE_TRANSFERS_SQL = f"""
SELECT id, {SENDER_OF_TOPICS_SQL} AS from_address, {RECIPIENT_OF_TOPICS_SQL} AS to_address,
       {AMOUNT_OF_RAW_DATA_SQL} AS amount
FROM raw_events
"""

DECODE_AMOUNTS_SQL = f"""
SELECT id, amount, CASE WHEN length(amount) <= 38 THEN amount::DECIMAL(38,0) END AS amount_decimal
FROM (SELECT id, {AMOUNT_OF_RAW_DATA_SQL} AS amount FROM raw_events)
"""

TRANSFERS_SQL = f"""
SELECT * FROM (
  SELECT id, lower(contract_address) AS contract_address, block_number, transaction_hash, log_index,
         lower({SENDER_OF_TOPICS_SQL}) AS from_address, lower({RECIPIENT_OF_TOPICS_SQL}) AS to_address,
         {AMOUNT_OF_RAW_DATA_SQL} AS amount
  FROM raw_events WHERE lower(event_signature) = '{TRANSFER_SIGNATURE}')
WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND amount IS NOT NULL
"""

_T = f"({TRANSFERS_SQL})"

TOKEN_BALANCES_SQL = f"""
SELECT contract_address, holder, sum(v)::varchar AS balance FROM (
  SELECT contract_address, to_address AS holder, amount::bignum AS v FROM {_T}
  UNION ALL
  SELECT contract_address, from_address AS holder, -(amount::bignum) AS v FROM {_T})
GROUP BY contract_address, holder
"""

TOKEN_SUPPLY_SQL = f"""
SELECT contract_address, count(*) AS transfers,
       coalesce(sum(amount::bignum) FILTER (WHERE from_address = '{ZERO_ADDRESS}'), 0::bignum)::varchar AS minted,
       coalesce(sum(amount::bignum) FILTER (WHERE to_address = '{ZERO_ADDRESS}'), 0::bignum)::varchar AS burned,
       (coalesce(sum(amount::bignum) FILTER (WHERE from_address = '{ZERO_ADDRESS}'), 0::bignum)
        - coalesce(sum(amount::bignum) FILTER (WHERE to_address = '{ZERO_ADDRESS}'), 0::bignum))::varchar AS supply
FROM {_T} GROUP BY contract_address
"""

CONTRACT_VOLUME_SQL = f"""
SELECT contract_address, count(*) AS transfers, sum(amount::bignum)::varchar AS volume,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM {_T} GROUP BY contract_address
"""

BLOCK_ACTIVITY_SQL = f"""
SELECT r.block_number, r.logs, r.transactions, r.contracts, coalesce(t.transfers, 0) AS transfers
FROM (SELECT block_number, count(*) AS logs, count(DISTINCT transaction_hash) AS transactions,
             count(DISTINCT lower(contract_address)) AS contracts FROM raw_events GROUP BY block_number) r
LEFT JOIN (SELECT block_number, count(*) AS transfers FROM {_T} GROUP BY block_number) t USING (block_number)
"""

TOP_SENDERS_SQL = f"""
SELECT contract_address, rank::INT AS rank, sender, sent::varchar AS sent, transfers FROM (
  SELECT contract_address, from_address AS sender, sum(amount::bignum) AS sent, count(*) AS transfers,
         row_number() OVER (PARTITION BY contract_address ORDER BY sum(amount::bignum) DESC, from_address) AS rank
  FROM {_T} GROUP BY contract_address, from_address)
WHERE rank <= 10
"""

LARGEST_TRANSFERS_SQL = f"""
SELECT contract_address, rank::INT AS rank, id, from_address, to_address, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_address ORDER BY amount::bignum DESC, id) AS rank FROM {_T})
WHERE rank <= 5
"""

ADDRESS_ACTIVITY_SQL = f"""
SELECT address, sum(is_sent) AS sent, sum(1 - is_sent) AS received,
       count(DISTINCT other) FILTER (WHERE other <> address) AS counterparties,
       count(DISTINCT contract_address) AS contracts, min(block_number) AS first_block, max(block_number) AS last_block
FROM (SELECT from_address AS address, to_address AS other, 1 AS is_sent, contract_address, block_number FROM {_T}
      UNION ALL
      SELECT to_address, from_address, 0, contract_address, block_number FROM {_T})
GROUP BY address
"""

TRANSACTION_LOG_COUNTS_SQL = f"""
SELECT r.transaction_hash, r.logs, coalesce(t.transfers, 0) AS transfers, r.contracts, r.min_log_index,
       r.max_log_index, r.block_number
FROM (SELECT transaction_hash, count(*) AS logs, count(DISTINCT lower(contract_address)) AS contracts,
             min(log_index) AS min_log_index, max(log_index) AS max_log_index, min(block_number) AS block_number
      FROM raw_events GROUP BY transaction_hash) r
LEFT JOIN (SELECT transaction_hash, count(*) AS transfers FROM {_T} GROUP BY transaction_hash) t USING (transaction_hash)
"""

COUNTERPARTY_PAIRS_SQL = f"""
SELECT contract_address, from_address, to_address, count(*) AS transfers, sum(amount::bignum)::varchar AS total,
       max(block_number) AS last_block
FROM {_T} GROUP BY contract_address, from_address, to_address
"""

BLOCK_WINDOW_VOLUME_SQL = f"""
SELECT contract_address, block_number - block_number % 300 AS window_start, count(*) AS transfers,
       sum(amount::bignum)::varchar AS volume, count(DISTINCT from_address) AS senders
FROM {_T} GROUP BY ALL
"""

BALANCE_HISTORY_SQL = f"""
SELECT contract_address, holder, block_number,
       (sum(v) OVER (PARTITION BY contract_address, holder ORDER BY block_number))::varchar AS balance
FROM (SELECT contract_address, holder, block_number, sum(v) AS v FROM (
        SELECT contract_address, to_address AS holder, block_number, amount::bignum AS v FROM {_T}
        UNION ALL
        SELECT contract_address, from_address, block_number, -(amount::bignum) FROM {_T})
      GROUP BY ALL)
"""

TRANSFER_ANOMALIES_SQL = f"""
SELECT id, contract_address, issue FROM (
  SELECT id, contract_address,
    CASE WHEN amount IS NULL THEN 'no_amount' WHEN from_address IS NULL THEN 'no_sender'
         WHEN to_address IS NULL THEN 'no_recipient' WHEN amount = '0' THEN 'zero_amount'
         WHEN lower(from_address) = lower(to_address) THEN 'self_transfer'
         WHEN length(raw_data) > 66 THEN 'extra_data' END AS issue
  FROM (SELECT id, contract_address, raw_data, {SENDER_OF_TOPICS_SQL} AS from_address,
               {RECIPIENT_OF_TOPICS_SQL} AS to_address, {AMOUNT_OF_RAW_DATA_SQL} AS amount
        FROM raw_events WHERE lower(event_signature) = '{TRANSFER_SIGNATURE}'))
WHERE issue IS NOT NULL
"""

_WATCH = "(SELECT lower(contract_address) AS contract_address, min(label) AS label FROM watched_contracts WHERE contract_address IS NOT NULL GROUP BY 1)"

WATCHED_TRANSFERS_SQL = f"""
SELECT t.id, t.contract_address, w.label, t.block_number, t.from_address, t.to_address, t.amount
FROM {_T} t JOIN {_WATCH} w USING (contract_address)
"""

WATCHLIST_COVERAGE_SQL = f"""
SELECT w.contract_address, w.label, count(r.contract_address) AS logs,
       count(*) FILTER (WHERE lower(r.event_signature) = '{TRANSFER_SIGNATURE}') AS transfers,
       min(r.block_number) AS first_block, max(r.block_number) AS last_block
FROM {_WATCH} w LEFT JOIN raw_events r ON lower(r.contract_address) = w.contract_address
GROUP BY w.contract_address, w.label
"""

CONTRACT_FIRST_SEEN_SQL = """
SELECT contract_address, logs, block_number AS first_block, transaction_hash AS first_transaction,
       log_index AS first_log_index
FROM (SELECT lower(contract_address) AS contract_address, block_number, transaction_hash, log_index,
             count(*) OVER (PARTITION BY lower(contract_address)) AS logs,
             row_number() OVER (PARTITION BY lower(contract_address)
                                ORDER BY block_number, log_index, transaction_hash) AS rn
      FROM raw_events)
WHERE rn = 1
"""

LOAD_BATCHES_SQL = """
SELECT ingested_at, count(*) AS rows, min(id) AS min_id, max(id) AS max_id, min(block_number) AS min_block,
       max(block_number) AS max_block, count(DISTINCT lower(contract_address)) AS contracts
FROM raw_events GROUP BY ingested_at
"""

RAW_TABLE_AUDIT_SQL = """
SELECT * FROM (VALUES
 ('null_required', (SELECT count(*) FROM raw_events WHERE id IS NULL OR contract_address IS NULL OR block_number IS NULL
                      OR transaction_hash IS NULL OR log_index IS NULL)),
 ('duplicate_id', (SELECT count(*) - count(DISTINCT id) FROM raw_events)),
 ('duplicate_key', (SELECT count(*) - count(DISTINCT (transaction_hash, log_index)) FROM raw_events)),
 ('zero_block', (SELECT count(*) FROM raw_events WHERE block_number = 0)),
 ('signature_mismatch', (SELECT count(*) FROM raw_events WHERE NOT (coalesce(event_signature = split_part(topics, ',', 1), false)
                           OR (event_signature IS NULL AND topics = '')))),
 ('undecodable_amount', (SELECT count(*) FROM raw_events WHERE raw_data NOT IN ('', '0x')
                           AND NOT regexp_full_match(substr(raw_data, 3), '([0-9a-fA-F]{2}){32,}'))),
 ('mixed_case_address', (SELECT count(*) FROM raw_events WHERE contract_address <> lower(contract_address)))
) AS t("check", violations)
"""

STAGING_VIEW_SQL = f"""
SELECT {SENDER_OF_TOPICS_SQL} AS from_address, {RECIPIENT_OF_TOPICS_SQL} AS to_address,
       {AMOUNT_OF_RAW_DATA_SQL} AS amount
FROM raw_events
"""

SQL_DECODERS_SQL = DECODE_TRANSFERS_SQL

APPROX_HEAVY_SENDERS_SQL = f"""
SELECT contract_address, sender, transfers_est FROM (
  SELECT contract_address, from_address AS sender, count(*) AS transfers_est,
         sum(count(*)) OVER (PARTITION BY contract_address) AS n
  FROM {_T} GROUP BY contract_address, from_address)
WHERE transfers_est >= 0.01 * n
"""
