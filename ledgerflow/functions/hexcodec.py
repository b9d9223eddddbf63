"""Hex codecs for log fields, written as Spark SQL expressions.

Every decoder here is plain Spark SQL text, so the same definition serves the
DataFrame API (through ``F.expr``) and SQL users (through named SQL functions,
see :mod:`ledgerflow.functions.sqlfuncs`). Everything stays inside the JVM and
whole-stage code generation; malformed input gives NULL under ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In SQL text a backslash must itself be escaped, so `\z` (end of input) is `\\z`.
_HEX_QUANTITY_SQL = "'^0x0*[0-9a-fA-F]{1,16}\\\\z'"

# Output base of the 256-bit conversion: eight decimal digits per output limb.
_OUT_BASE = 10**8
_OUT_DIGITS = 8
_OUT_LIMBS = 10  # 80 digits >= 78, the width of 2**256 - 1
_IN_LIMBS = 8  # eight 32-bit input limbs of eight hex digits each


def hex_quantity_sql(h: str, max_bits: int) -> str:
    """SQL for a hex quantity such as ``0x1f`` read as an integer below ``2**max_bits``.

    NULL when the text is not '0x', leading zeros and 1 to 16 hex digits, or
    when the value does not fit; ``conv`` never sees more than 64 bits, so it
    cannot overflow.
    """
    target = {63: "BIGINT", 31: "INT"}[max_bits]
    return (
        f"CASE WHEN {h} RLIKE {_HEX_QUANTITY_SQL} "
        f"THEN try_cast(conv(substring({h}, 3), 16, 10) AS {target}) END"
    )


def block_number_sql(h: str) -> str:
    """Block number from its hex text; NULL when missing, malformed or beyond 63 bits."""
    return hex_quantity_sql(h, 63)


def log_index_sql(h: str) -> str:
    """Log index from hex text: 0 when missing, '' or '0x'; NULL when malformed or too large."""
    return f"CASE WHEN {h} IS NULL OR {h} IN ('', '0x') THEN 0 ELSE {hex_quantity_sql(h, 31)} END"


def _power_limbs(power: int) -> list[int]:
    """Base-10**8 digits of ``2**power``, least significant first."""
    value = 2**power
    digits = []
    while value:
        digits.append(value % _OUT_BASE)
        value //= _OUT_BASE
    return digits


def uint256_digits_sql(h: str, start: int = 1) -> str:
    """SQL turning 64 hex digits of ``h`` (from position ``start``) into base-10 text.

    The value is split into eight 32-bit limbs read with ``conv``. Output limb
    ``i`` (base 10**8) collects each input limb times the matching base-10**8
    digit of its weight ``2**(32 j)``; every product is below 4.3e17 and every
    column sum below 3.5e18, so plain BIGINT arithmetic is exact. One carry pass
    then yields ten base-10**8 digits, paired into five 16-digit groups that are concatenated and stripped of
    leading zeros. A NULL ``h`` gives NULL. No part of the arithmetic sits in a
    conditional branch, so code generation evaluates each shared subexpression
    (limbs, partial carries) once.
    """
    limbs = []
    for j in range(_IN_LIMBS):
        pos = start + 8 * (_IN_LIMBS - 1 - j)
        limbs.append(f"CAST(conv(substring({h}, {pos}, 8), 16, 10) AS BIGINT)")
    sums: list[list[str]] = [[] for _ in range(_OUT_LIMBS)]
    for j, limb in enumerate(limbs):
        for i, digit in enumerate(_power_limbs(32 * j)):
            if digit:
                sums[i].append(limb if digit == 1 else f"{limb} * {digit}")
    carried = []
    prev = None
    for i in range(_OUT_LIMBS):
        terms = list(sums[i]) or ["0"]
        if prev is not None:
            terms.append(f"({prev}) div {_OUT_BASE}")
        cur = " + ".join(terms)
        carried.append(cur)
        prev = cur
    groups = [
        f"lpad(CAST((({carried[2 * k + 1]}) % {_OUT_BASE}) * {_OUT_BASE} + ({carried[2 * k]}) % {_OUT_BASE} "
        f"AS STRING), {2 * _OUT_DIGITS}, '0')"
        for k in reversed(range(_OUT_LIMBS // 2))
    ]
    stripped = "trim(LEADING '0' FROM concat(" + ", ".join(groups) + "))"
    return f"CASE WHEN {stripped} = '' THEN '0' ELSE {stripped} END"


def payload_word_sql(raw: str) -> str:
    """SQL for the first 64 hex digits of a payload, or NULL when it holds no whole word.

    NULL for NULL, '' and '0x'. Otherwise the first two characters are dropped
    and the rest must be an even number (at least 64) of hex digits of either
    case: an even length of at least 66 and a successful hex-to-binary read.
    """
    return (
        f"CASE WHEN length({raw}) >= 66 AND length({raw}) % 2 = 0 "
        f"AND try_to_binary(substring({raw}, 3), 'hex') IS NOT NULL THEN substring({raw}, 3, 64) END"
    )


def decode_uint256_sql(raw: str) -> str:
    """SQL for the amount held in a log payload, as exact base-10 text.

    Only the first 32 bytes count; a payload without a whole well-formed word
    (see :func:`payload_word_sql`) gives NULL.
    """
    return uint256_digits_sql(f"({payload_word_sql(raw)})", 1)


def decode_address_sql(topic: str) -> str:
    """SQL for the address held in a 32-byte topic word: '0x' and its last 40 characters.

    NULL for NULL or text shorter than 42 characters; case is kept and neither
    hex nor zero padding is checked.
    """
    return f"CASE WHEN length({topic}) >= 42 THEN concat('0x', right({topic}, 40)) END"


def topic_at_sql(packed: str, n: int) -> str:
    """SQL for the n-th (1-based) piece of comma-packed topics; '' past the end."""
    return f"split_part({packed}, ',', {n})"


def _sql_ref(col: str | Column) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("pass a column name")


def block_number(col: str) -> Column:
    """Column: block number decoded from hex text (see :func:`block_number_sql`)."""
    return F.expr(block_number_sql(_sql_ref(col)))


def log_index(col: str) -> Column:
    """Column: log index decoded from hex text (see :func:`log_index_sql`)."""
    return F.expr(log_index_sql(_sql_ref(col)))


def decode_uint256(col: str) -> Column:
    """Column: exact unsigned 256-bit amount of a payload, as base-10 text."""
    return F.expr(decode_uint256_sql(_sql_ref(col)))


def with_uint256(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add column ``out``: the exact amount of payload column ``raw`` (see :func:`decode_uint256_sql`).

    The same arithmetic as the SQL form, laid out as a chain of small
    projections (limbs, then two carries per step) so each step is a separate,
    compact piece of generated code and no carry chain is inlined whole.
    Helper columns are dropped again.
    """
    word = f"_{out}_w"
    step = df.withColumn(word, F.expr(payload_word_sql(_sql_ref(raw))))
    limbs = [f"_{out}_l{j}" for j in range(_IN_LIMBS)]
    step = step.withColumns(
        {
            limbs[j]: F.expr(f"CAST(conv(substring(`{word}`, {1 + 8 * (_IN_LIMBS - 1 - j)}, 8), 16, 10) AS BIGINT)")
            for j in range(_IN_LIMBS)
        }
    )
    sums: list[list[str]] = [[] for _ in range(_OUT_LIMBS)]
    for j in range(_IN_LIMBS):
        for i, digit in enumerate(_power_limbs(32 * j)):
            if digit:
                sums[i].append(f"`{limbs[j]}`" if digit == 1 else f"`{limbs[j]}` * {digit}")
    carried = [f"_{out}_c{i}" for i in range(_OUT_LIMBS)]
    # Two carry steps per projection: the odd step repeats the even step's sum once,
    # which halves the projections without letting any expression grow with the chain.
    for i in range(0, _OUT_LIMBS, 2):
        even = list(sums[i]) or ["0"]
        if i:
            even.append(f"`{carried[i - 1]}` div {_OUT_BASE}")
        even_sql = " + ".join(even)
        odd_sql = " + ".join([*sums[i + 1], f"({even_sql}) div {_OUT_BASE}"])
        step = step.withColumns({carried[i]: F.expr(even_sql), carried[i + 1]: F.expr(odd_sql)})
    # Pairs of base-10**8 digits make five 16-digit groups (each below 10**16).
    groups = ", ".join(
        f"lpad(CAST((`{carried[2 * k + 1]}` % {_OUT_BASE}) * {_OUT_BASE} + `{carried[2 * k]}` % {_OUT_BASE} "
        f"AS STRING), {2 * _OUT_DIGITS}, '0')"
        for k in reversed(range(_OUT_LIMBS // 2))
    )
    text = f"_{out}_t"
    step = step.withColumn(text, F.expr(f"trim(LEADING '0' FROM concat({groups}))"))
    step = step.withColumn(out, F.when(F.col(text) == "", F.lit("0")).otherwise(F.col(text)))
    return step.drop(word, *limbs, *carried, text)


def has_payload_word(col: str) -> Column:
    """Column: true when the payload holds a whole well-formed 32-byte word (the amount decodes)."""
    return F.expr(f"({payload_word_sql(_sql_ref(col))}) IS NOT NULL")


def decode_address_topic(col: str) -> Column:
    """Column: address of a topic word (see :func:`decode_address_sql`)."""
    return F.expr(decode_address_sql(_sql_ref(col)))


def topic_address(packed: str, n: int) -> Column:
    """Column: address decoded from the n-th piece of comma-packed topics."""
    return F.expr(decode_address_sql(topic_at_sql(_sql_ref(packed), n)))
