"""Fixed values of the Ethereum log format that every job agrees on."""

from pyspark.sql import types as T

# keccak256("Transfer(address,address,uint256)"), the first topic of an ERC-20 transfer log.
TRANSFER_SIGNATURE = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# The zero address: mints come from it and burns go to it.
ZERO_ADDRESS = "0x" + "0" * 40

# The zero address as a 32-byte topic word.
ZERO_WORD = "0x" + "0" * 64

# Name of the message topic the collectors publish to.
MESSAGE_TOPIC = "transaction"

# A hex quantity as the loader accepts it: '0x', any leading zeros, then 1 to 16
# hex digits and nothing else. `\z` rather than `$`, which also matches before a
# trailing newline.
HEX_QUANTITY = r"^0x0*[0-9a-fA-F]{1,16}\z"

# The six log fields a reader takes from a message; other fields are ignored.
LOG_FIELDS = ("address", "blockNumber", "transactionHash", "logIndex", "topics", "data")

# Columns of the stored log table, in stored order.
RAW_EVENT_COLUMNS = (
    "id",
    "contract_address",
    "block_number",
    "transaction_hash",
    "log_index",
    "event_signature",
    "topics",
    "raw_data",
    "ingested_at",
)

RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("event_signature", T.StringType()),
        T.StructField("topics", T.StringType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns that must never be null in the stored table.
REQUIRED_COLUMNS = ("contract_address", "block_number", "transaction_hash", "log_index")

# A stored log is identified by this pair.
LOG_KEY = ("transaction_hash", "log_index")
