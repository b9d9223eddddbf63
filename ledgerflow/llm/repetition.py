"""Quality rules: reject texts that are too short or repeat themselves.

Repetition is measured on a suffix array of each text's words. Neighbouring
suffixes with a common prefix form the intervals that stand for the maximal
repeated passages; the union of their spans gives the share of the text that is
repeated, the deepest interval the longest repeat. Texts are sorted together, a
slice of about a megabyte at a time: words carry their text's number, so passages
of different texts never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.storage import bound_batches
from ledgerflow.llm.words import Words, covered, mix, slices, utf8, words_of

# Texts are sorted together in slices of about this many bytes.
SORTED_BYTES = 1_000_000

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of a text's words.

    ``min_words`` and ``max_window_share`` (words in ``window``-word windows found
    twice or more) are the base rules. Of repeats of ``min_repeat`` words or more,
    ``max_covered_share`` limits the words they cover and ``max_longest_share``
    the length of the longest.
    """

    min_words: int = 10
    window: int = 5
    max_window_share: float = 0.20
    min_repeat: int = 3
    max_covered_share: float = 0.40
    max_longest_share: float = 0.25


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``symbols`` and the common prefix length of each suffix with the one before it.

    Prefix doubling: every round sorts the suffixes that still tie by twice as
    many symbols. The ranks of all rounds then give common prefixes by binary
    descent.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1])) if n else np.zeros(0, dtype=bool)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) if n else 0
    levels, width = [rank.astype(np.int32)], 1
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    slots = np.flatnonzero(tied)
    while len(slots):
        suffix = order[slots]
        after = suffix + width
        key = rank[suffix] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        key, suffix = key[by], suffix[by]
        order[slots] = suffix
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        rank[suffix] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))]
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots = slots[tied]
        levels.append(rank.astype(np.int32))
        width *= 2
    common = np.zeros(n, dtype=np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1 if n else np.zeros(0, dtype=np.int64)
    a, b, length = order[pairs - 1], order[pairs], np.zeros(len(pairs), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + length, b + length
        same = (i < n) & (j < n)
        same &= levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)]
        length += same * (1 << k)
    common[pairs] = length
    return order, common


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, how long the longest passage is that starts there and also starts elsewhere in its text."""
    owner = words.owner().astype(np.uint64)
    order, common = suffix_array(mix(words.hashes ^ mix(owner + np.uint64(1))))
    longest = common.copy()
    longest[:-1] = np.maximum(longest[:-1], common[1:])
    out = np.empty(len(order), dtype=np.int64)
    out[order] = longest
    return out


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(column: pa.Array) -> np.ndarray:
    out = []
    for text in column.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, dtype=np.int64)


def measure(column: pa.Array, rules: Rules) -> dict[str, np.ndarray]:
    """Counts and verdicts for a column of texts."""
    bounds, data = utf8(column)
    words = words_of(column)
    n_words, n = words.counts, len(words.hashes)
    repeat = repeat_lengths(words)
    in_window = covered(np.flatnonzero(repeat >= rules.window), rules.window, n)
    n_repeat = _per_text(in_window, words.first)
    long = np.flatnonzero(repeat >= rules.min_repeat)
    n_covered = _per_text(covered(long, repeat[long], n), words.first)
    longest = np.zeros(len(n_words), dtype=np.int64)
    np.maximum.at(longest, words.owner()[long], repeat[long])
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > round(100 * rules.max_window_share) * n_words)
    repetitive = (n_covered > rules.max_covered_share * n_words) | (longest > rules.max_longest_share * n_words)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    return {
        "n_words": n_words,
        "word_chars": _per_text(~blank & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": _repeated_lines(column),
        "n_repeat_words": n_repeat,
        "n_covered_words": n_covered,
        "longest_repeat": longest,
        "base_failed": base_failed,
        "kept": ~(base_failed | repetitive),
    }


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """One row of counts and verdicts per document, repeated rows included.

    Null and empty texts have no words and fail the base rules. Columns besides
    the id and the text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SORTED_BYTES):
            found = measure(batch.column("text"), rules)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v) for v in found.values())], ["doc_id", *found]
            )

    bound_batches(docs.sparkSession)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return source.mapInArrow(
        run, f"doc_id {kind}, {counts}, n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
    )


def keep_good(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, SORTED_BYTES):
            yield batch.filter(pa.array(measure(batch.column(text_col), rules)["kept"]))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for every document."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
