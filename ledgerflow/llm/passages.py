"""Removal of passages that a corpus repeats, word for word.

A passage is a window of consecutive words whose sequence also starts somewhere
else. Windows that are equal have equal smallest phrases, so only phrases that are
the smallest of some window need counting. The work goes in four steps:

1. Count those phrases across the corpus; the recurring ones are few.
2. Deal documents to buckets, each with the recurring phrases found in it. A bucket
   compiles them to an Aho-Corasick automaton and streams its documents through it
   once, which locates every place where a repeated window can be.
3. Confirm: compare the windows at those places across the corpus.
4. Take the words of confirmed windows out of every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import bound_batches
from ledgerflow.llm.words import Words, covered, mix, slices, window_hashes, window_starts, words_of

# Words of a phrase. The automaton reads words as 21-bit numbers, three to a BIGINT.
PHRASE = 6
_SYMBOL = np.uint64((1 << 21) - 1)


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - size + width], values[size - width :]) if size > width else values


def smallest_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that hash lowest in some window: their positions and their words packed in two numbers."""
    n = len(words.hashes)
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return none, none, none
    phrase, span = window_hashes(words.hashes, PHRASE) >> np.uint64(1), window - PHRASE + 1
    least = np.zeros(n - window + 1, dtype=np.uint64)
    inside = window_starts(words, window)
    least[inside] = _slide(phrase, span, np.minimum)[inside] + np.uint64(1)
    # A phrase is the smallest of some window if the largest minimum around it is its own.
    edge = np.zeros(span - 1, dtype=np.uint64)
    at = np.flatnonzero(_slide(np.concatenate((edge, least, edge)), span, np.maximum) == phrase + np.uint64(1))
    symbol = (words.hashes & _SYMBOL).astype(np.int64)
    a, b = ((symbol[at + k] << 42) | (symbol[at + k + 1] << 21) | symbol[at + k + 2] for k in (0, 3))
    return at, a, b


def recurring(
    batches: Iterator[pa.RecordBatch], keys: list[str], known: Callable[[pa.Table], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Rows whose key another row shares, from batches sorted by key, and rows ``known`` to recur."""
    held: pa.RecordBatch | None = None
    held_shared = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        same = np.ones(rows.num_rows - 1, dtype=bool)
        for key in keys:
            value = rows.column(key).to_numpy()
            same &= value[1:] == value[:-1]
        shared = np.zeros(rows.num_rows, dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        shared |= known(rows)
        shared[0] |= held_shared
        yield from rows.slice(0, rows.num_rows - 1).filter(pa.array(shared[:-1])).to_batches()
        held, held_shared = rows.slice(rows.num_rows - 1).to_batches()[0], bool(shared[-1])
    if held is not None and held_shared:
        yield held


def once(batch: pa.RecordBatch, seen: int | None = None) -> pa.RecordBatch:
    """The first row of each text in a batch, without the text ``seen`` before it."""
    key = batch.column("_text").to_numpy()
    _, first = np.unique(key, return_index=True)
    return batch.take(pa.array(np.sort(first[key[first] != seen] if seen is not None else first)))


def compile_phrases(a: np.ndarray, b: np.ndarray) -> ahocorasick.Automaton:
    """The automaton of phrases given as packed words."""
    found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    mask = int(_SYMBOL)
    for x, y in {*zip(a.tolist(), b.tolist(), strict=True)}:
        found.add_word((x >> 42, (x >> 21) & mask, x & mask, y >> 42, (y >> 21) & mask, y & mask))
    if len(found):
        found.make_automaton()
    return found


def places(words: Words, automaton: ahocorasick.Automaton, window: int) -> np.ndarray:
    """Starts of the windows whose smallest phrase is one of the automaton's: no other window can be repeated."""
    symbol = (words.hashes & _SYMBOL).tolist()
    hits = [at - PHRASE + 1 for at, _ in automaton.iter(tuple(symbol))] if len(automaton) and len(symbol) >= window else []
    if not hits:
        return np.zeros(0, dtype=np.int64)
    phrase, span = window_hashes(words.hashes, PHRASE) >> np.uint64(1), window - PHRASE + 1
    listed = np.full(len(phrase), np.iinfo(np.uint64).max)
    listed[hits] = phrase[hits]
    starts = window_starts(words, window)
    return starts[_slide(listed, span, np.minimum)[starts] == _slide(phrase, span, np.minimum)[starts]]


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Repeated windows per text: ``_text`` (its hash), ``_starts``, and ``_copied`` where several documents hold it.

    All windows of a copied text are repeated, so each text needs looking at only once.
    """
    buckets = 4 * docs.rdd.getNumPartitions()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield once(batch)

    texts = docs.select("_text", "text").mapInArrow(distinct, "_text long, text string")
    source = texts.withColumn("bucket", F.pmod("_text", F.lit(buckets)).cast("int"))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            at, a, b = smallest_phrases(words, window)
            bucket = batch.column("bucket").to_numpy()[words.owner()[at]]
            key = mix(mix(a.view(np.uint64)) ^ b.view(np.uint64)) ^ mix(bucket.astype(np.uint64))
            _, one, times = np.unique(key, return_index=True, return_counts=True)
            columns = [pa.array(x) for x in (bucket[one].astype(np.int32), a[one], b[one], times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "a", "b", "times"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left, right, automaton, seen = None, [], [], None, None
        for batch in slices(batches, "text"):
            bucket = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
            for i, j in zip(cuts, cuts[1:], strict=False):
                if bucket[i] != current:
                    current, left, right, automaton = bucket[i], [], [], None
                part = batch.slice(i, j - i)
                is_phrase = part.column("a").is_valid()
                listed = part.filter(is_phrase)
                if listed.num_rows:
                    left.append(listed.column("a").to_numpy())
                    right.append(listed.column("b").to_numpy())
                texts = once(part.slice(listed.num_rows), seen)  # phrases come first
                if not texts.num_rows or not left:
                    continue
                seen = texts.column("_text")[texts.num_rows - 1].as_py()
                automaton = automaton or compile_phrases(np.concatenate(left), np.concatenate(right))
                words = words_of(texts.column("text"))
                at = places(words, automaton, window)
                owner = words.owner()[at]
                row = pa.array(owner)
                columns = [texts.column("_text").take(row)]
                start, found = (at - words.first[owner]).astype(np.int32), window_hashes(words.hashes, window)[at]
                # Windows that recur right here are marked by a negative start. One keeps its hash for
                # other buckets to meet; the rest spread out, so a very common window fills no task.
                _, first, same, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                here = times[same] > 1
                spread = here.copy()
                spread[first] = False
                found[spread] = mix(found[spread] + at[spread].astype(np.uint64))
                columns += [pa.array(np.where(here, -start - 1, start)), pa.array(found.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["_text", "start", "window"])

    counted = source.select("bucket", "text").mapInArrow(phrases, "bucket int, a long, b long, times int")
    known = (
        counted.repartition("a", "b")
        .sortWithinPartitions("a", "b")
        .mapInArrow(lambda batches: recurring(batches, ["a", "b"], lambda t: t.column("times").to_numpy() > 1), counted.schema)
        .select("bucket", "a", "b")
    )
    found = (
        source.unionByName(known, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.col("a").isNull(), "_text")
        .mapInArrow(locate, "_text long, start int, window long")
    )
    starts = (
        found.repartition("window")
        .sortWithinPartitions("window")
        .mapInArrow(lambda batches: recurring(batches, ["window"], lambda t: t.column("start").to_numpy() < 0), found.schema)
        .withColumn("start", F.when(F.col("start") < 0, -F.col("start") - 1).otherwise(F.col("start")))
        .groupBy("_text")
        .agg(F.collect_list("start").alias("_starts"))
    )
    copied = docs.groupBy("_text").count().where("count > 1").select("_text", F.lit(True).alias("_copied"))
    return starts.join(copied, "_text", "full")


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, text_col: str = "text", report: str = "passage_report"
) -> DataFrame:
    """``docs`` without the words of repeated windows, and a struct ``report`` of n_words and n_removed.

    The words that stay are joined by single spaces; a text that loses nothing and
    a null text are returned as they are. Windows are judged on the input: every
    copy of a passage goes, also within one document. Repeated rows are copies of each
    other. An empty table gives an empty result. Other columns may have any name; one
    named as ``report`` is replaced.
    """
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != report]
    # Numbered names cannot meet those used here.
    columns = [f"c{i}" for i in range(len(names))]
    text = columns[names.index(text_col)]
    keyed = docs.select(*names).toDF(*columns).withColumn("_text", F.xxhash64(text))
    found = repeated_windows(keyed.select("_text", F.col(text).alias("text")), window)
    joined = keyed.join(found, "_text", "left").select(*columns, "_starts", F.coalesce("_copied", F.lit(False)).alias("_copied"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = words_of(batch.column(text))
            starts = batch.column("_starts")
            of = np.repeat(np.arange(batch.num_rows), starts.value_lengths().fill_null(0).to_numpy())
            gone = covered(words.first[of] + starts.flatten().to_numpy(), window, len(words.hashes))
            copied = batch.column("_copied").to_numpy(zero_copy_only=False) & (words.counts >= window)
            gone |= np.repeat(copied, words.counts)
            total = np.concatenate(([0], np.cumsum(gone)))
            removed = total[words.first[1:]] - total[words.first[:-1]]
            texts = batch.column(text).to_pylist()
            data = words.data.tobytes() if removed.any() else b""
            for i in np.flatnonzero(removed).tolist():
                own = np.arange(words.first[i], words.first[i + 1])
                own = own[~gone[own]]
                spans = zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)
                texts[i] = b" ".join([data[a:b] for a, b in spans]).decode()
            made = pa.StructArray.from_arrays([pa.array(words.counts), pa.array(removed)], ["n_words", "n_removed"])
            kept = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, made], [*columns, "report"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("_starts", "_copied"))
    return joined.mapInArrow(cut, f"{kinds}, report struct<n_words: long, n_removed: long>").toDF(*names, report)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated 35-word passages: word counts and a digest."""
    out = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    blank = "[ \\t\\n\\x0B\\f\\r]+"
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "))
    return out.select("doc_id", "passage_report.*", F.sha2(words, 256).alias("kept_sha256"))
