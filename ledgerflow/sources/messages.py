"""Reading log messages: UTF-8 repair and a single-pass JSON parse.

A message is one UTF-8 JSON log object. Readers take six fields with a fixed
schema and ignore the rest; a payload that is not one JSON object yields six
NULLs but keeps its row. The parse runs once per message (``inline`` over a
one-element array stops Catalyst from copying ``from_json`` into every field
reference).

To tell one whole value from anything else, the text is read as the first element of
an array whose second one is a mark. A text that is broken, closes the array itself or
holds several values leaves the mark missing or elsewhere. The mark is random, so that
no text can bring its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.constants import LOG_FIELDS

MARK = f"end_{uuid.uuid4().hex}"


def _log_schema(texts: Sequence[str]) -> T.StructType:
    """The log fields, the retraction flag and the mark. A value of another type than the field's reads as NULL."""
    kinds = {f: T.ArrayType(T.StringType()) if f == "topics" else T.StringType() for f in (*LOG_FIELDS, *texts)}
    return T.StructType([T.StructField(f, t) for f, t in {**kinds, "removed": T.BooleanType(), MARK: T.BooleanType()}.items()])


# JSON as its standard has it: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value with nothing but white space around it."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{MARK}"]')), T.ArrayType(T.StringType()), STRICT_JSON)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == MARK), F.lit(False))


# The four characters JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"


def opens_object(text: Column) -> Column:
    """True when the first character after JSON white space is '{'."""
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def message_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_log_text(df: DataFrame, text: str, more: Sequence[str] = ()) -> DataFrame:
    """Add the six log fields, ``removed_flag`` and ``is_object`` parsed from column ``text``.

    ``is_object`` is true when the text is one whole JSON object. Otherwise all
    six fields are NULL, whatever a lenient parser could salvage. ``more`` names
    further text fields to read.
    """
    framed = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{MARK}":true}}]'))
    read = F.from_json(framed, T.ArrayType(_log_schema(more)), STRICT_JSON)
    parsed = df.select("*", F.inline(F.array(F.struct(read.alias("_values")))))
    log, end = F.get("_values", F.lit(0)), F.get("_values", F.lit(1))
    whole = (F.size("_values") == 2) & end[MARK] & opens_object(F.col(text))
    return parsed.withColumn("is_object", F.coalesce(whole, F.lit(False))).select(
        *df.columns,
        *(F.when(F.col("is_object"), log[f]).alias(f) for f in (*LOG_FIELDS, *more)),
        (F.col("is_object") & F.coalesce(log["removed"], F.lit(False))).alias("removed_flag"),
        "is_object",
    )


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse topic messages (a binary ``value`` column) into the six log fields.

    One output row per message; ``keep`` names the message columns carried along.
    """
    with_text = messages.select(*keep, message_text(F.col("value")).alias("payload"))
    return parse_log_text(with_text, "payload").select(*keep, *LOG_FIELDS)
