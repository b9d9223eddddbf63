"""Decoding logs of any event into named, typed parameters.

An event definition lists parameters in order. Indexed ones are read from the
packed topics after the signature, the others from consecutive 32-byte words of
the payload. Everything is one projection over the exploded parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import TRANSFER_SIGNATURE
from ledgerflow.functions.bignum import amount_limbs, limbs_to_text
from ledgerflow.functions.hexcodec import decode_address_topic, with_uint256

TYPES = ("address", "uint256", "int256", "bool", "bytes32")


@dataclass(frozen=True)
class Parameter:
    """One parameter of an event."""

    name: str
    type: str
    indexed: bool = False

    def __post_init__(self):
        if self.type not in TYPES:
            raise ValueError(f"{self.name}: type {self.type} is not one of {', '.join(TYPES)}")


TRANSFER = (Parameter("from", "address", True), Parameter("to", "address", True), Parameter("value", "uint256"))


def _layout(parameters: Sequence[Parameter]) -> Column:
    """The parameters as an array of structs; ``slot`` counts within indexed and other ones apart."""
    taken = {True: 0, False: 0}
    rows = []
    for position, p in enumerate(parameters, 1):
        taken[p.indexed] += 1
        values = {"position": position, "name": p.name, "type": p.type, "indexed": p.indexed, "slot": taken[p.indexed]}
        rows.append(F.struct(*(F.lit(v).alias(k) for k, v in values.items())))
    return F.array(*rows)


def decode_events(
    events: DataFrame, definitions: Mapping[str, Sequence[Parameter]], other: Sequence[Parameter] = ()
) -> DataFrame:
    """One row per log and parameter: ``id``, ``position``, ``name``, ``type``, ``value`` as text.

    ``definitions`` maps event signatures, in any case, to parameters; ``other``
    describes events that it does not list (none: they give no rows). Logs without
    a signature give no rows; missing or incomplete sources give a NULL value.
    """
    layout = _layout(other) if other else F.lit(None)
    for signature, parameters in definitions.items():
        layout = F.when(F.lower("event_signature") == signature.lower(), _layout(parameters)).otherwise(layout)
    rows = events.where(F.col("event_signature").isNotNull()).select("id", "topics", "raw_data", F.inline(layout))
    whole = F.expr("length(raw_data) % 2 = 0 AND try_to_binary(substring(raw_data, 3), 'hex') IS NOT NULL")
    word = F.expr("substring(raw_data, 64 * slot - 61, 64)")
    source = F.when(F.col("indexed"), F.expr("split_part(topics, ',', slot + 1)")).when(
        whole & (F.length(word) == 64), F.concat(F.lit("0x"), word)
    )
    rows = rows.select("id", "position", "name", "type", source.alias("source"))
    is_word = F.col("source").rlike("^0x[0-9a-fA-F]{64}$") & (F.length("source") == 66)
    negative = (F.col("type") == "int256") & F.substring("source", 3, 1).rlike("[89a-fA-F]")
    # A negative number is -(its complement + 1); the complement has every hex digit inverted.
    inverted = F.concat(
        F.lit("0x"), F.translate(F.lower(F.substring("source", 3, 64)), "0123456789abcdef", "fedcba9876543210")
    )
    rows = rows.withColumns({"is_word": is_word, "negative": negative})
    is_number = F.col("type").isin("uint256", "int256") & F.col("is_word")
    digits = F.when(is_number, F.when(F.col("negative"), inverted).otherwise(F.col("source")))
    rows = with_uint256(rows.withColumn("digits", digits), "digits", "number")
    low, mid, high = amount_limbs(F.col("number"), -1)
    below_zero = limbs_to_text([(low - 1).cast("decimal(38,0)"), mid, high])
    value = (
        F.when(F.col("type") == "address", decode_address_topic("source"))
        .when(~F.col("is_word"), F.lit(None))
        .when(F.col("type") == "bytes32", F.lower("source"))
        .when(F.col("type") == "bool", F.col("source").rlike("[1-9a-fA-F]").cast("string"))
        .when(F.col("negative"), below_zero)
        .otherwise(F.col("number"))
    )
    return rows.select("id", "position", "name", "type", value.alias("value"))


# What is known of the stored events: transfers in full, others by a common layout.
KNOWN_EVENTS = {TRANSFER_SIGNATURE: TRANSFER}
COMMON_LAYOUT = (
    Parameter("a", "address", True),
    Parameter("b", "bytes32", True),
    Parameter("c", "int256"),
    Parameter("d", "bool"),
)
