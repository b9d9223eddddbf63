"""Compressing vectors to short codes: each part of a vector becomes the index of a codebook entry.

A vector is cut into equal parts, and each part position has a small codebook that is
fitted in rounds: parts go to their nearest entry, entries move to the mean of their
parts. Components are whole numbers, so every sum is exact and no result depends on how
rows are spread over tasks.

The nearest entries are found along a trie of the distinct parts. Sorted parts are the
trie's leaves in depth-first order. Going down one dimension adds its squared difference
to the distances of all entries, once for all parts that begin alike. A leaf holds the
finished distances: the smallest is its entry, and the number of vectors with this part
is its weight in the entry's new mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import bound_batches, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Rows whose parts form one trie, and leaves whose distances are held at a time.
ROWS_PER_TRIE = 65_536
LEAVES = 8_192
# Whole components below this keep every squared distance within 64 bits.
LARGEST = 2**28


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Rows of ``size`` components, each multiplied by the scale and rounded down."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(flat * SCALE)
    if (np.abs(scaled) >= LARGEST).any():
        raise ValueError(f"a component of {LARGEST // SCALE:,} or more is too large to compress exactly")
    return scaled.astype(np.int64).reshape(-1, size)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entry and squared distance of each leaf of the trie over ``parts``.

    Returns the distinct parts, how often each occurs, which of them each row has, and
    their entries (the lower index on ties) and distances.
    """
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    # The first dimension in which a row differs from the one before it: there its path leaves the shared one.
    fork = np.full(len(parts), parts.shape[1])
    fork[0] = 0
    differs = ordered[1:] != ordered[:-1]
    fork[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), parts.shape[1])
    is_leaf = fork < parts.shape[1]
    leaves, forks = ordered[is_leaf], fork[is_leaf]
    leaf_of = np.empty(len(parts), dtype=np.int64)
    leaf_of[order] = np.cumsum(is_leaf) - 1
    nearest, distance = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    for start in range(0, len(leaves), LEAVES):
        some, forked = leaves[start : start + LEAVES], forks[start : start + LEAVES].copy()
        forked[0] = 0
        sums, parent = np.zeros((1, len(entries)), dtype=np.int64), np.zeros(len(some), dtype=np.int64)
        for depth in range(some.shape[1]):
            # The nodes of this depth: leaves whose path is new here or further up.
            new = np.flatnonzero(forked <= depth)
            sums = sums[parent[new]] + (some[new, depth, None] - entries[None, :, depth]) ** 2
            parent = np.cumsum(forked <= depth) - 1
        nearest[start : start + LEAVES] = sums.argmin(axis=1)
        distance[start : start + LEAVES] = sums.min(axis=1)
    return leaves, np.bincount(leaf_of, minlength=len(leaves)), leaf_of, nearest, distance


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ROWS_PER_TRIE rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_PER_TRIE:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _vectors(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table.column("vector").chunks)


def fit_codebooks(vectors: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` (part, entry, place) after some rounds of moving entries to the mean of their parts.

    Tasks return sums, one row for each entry at most; entries without parts stay.
    """
    positions, _, width = books.shape
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
            for table in _slices(batches):
                rows = whole_numbers(_vectors(table), positions * width)
                for p in range(positions):
                    leaves, weight, _, nearest, _ = nearest_entries(rows[:, p * width : (p + 1) * width], books[p])
                    np.add.at(total[p], nearest, leaves * weight[:, None])
                    np.add.at(n[p], nearest, weight)
            part, entry = np.nonzero(n)
            columns = [pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

        found = vectors.select("vector").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        places = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)]
        books = books.copy()
        # One row for each entry of each codebook at most.
        for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *places).collect():
            books[r["part"], r["entry"]] = [r[f"t{i}"] // r["n"] for i in range(width)]
    return books


def compress(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Codes of all vectors: vec_id, code, error, label_error, codebooks_sha256.

    ``code`` has two hex digits for each part. ``error`` is the squared distance between
    the vector's whole components and its entries, ``label_error`` its sum over all
    vectors with the same label, nulls together. The codebooks start as the parts of the
    vectors with the smallest ids, as many as there are.

    Left out are null vectors, those with a null or non-finite component, and those whose
    length differs from that of the vector with the smallest id, which must divide into
    ``parts``. Rows that repeat an id are rows of their own. Other columns do not matter,
    and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    source = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector"), vectors[label_col].alias("label"))
    kept = source.where(F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf"))) & (F.size("vector") > 0))
    first = kept.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == width)
    start = [r["vector"] for r in first if len(r["vector"]) == width]
    books = whole_numbers(pa.array(start, pa.list_(pa.float64())), width).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    books = fit_codebooks(kept, books, rounds if first else 0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches):
            rows, size = whole_numbers(_vectors(table), width), width // parts
            codes, error = np.zeros((len(rows), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for p in range(parts):
                _, _, leaf, nearest, distance = nearest_entries(rows[:, p * size : (p + 1) * size], books[p])
                codes[:, p] = nearest[leaf]
                error += distance[leaf]
            text = pa.array([c.tobytes().hex() for c in codes])
            columns = [pa.concat_arrays(table.column("vec_id").chunks), text, pa.array(error), pa.concat_arrays(table.column("label").chunks)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "code", "error", "label"])

    kinds = dict(kept.dtypes)
    codes = stored(kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, code string, error long, label {kinds['label']}"))
    by_label = stored(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.flatten().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["same"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of sixteen bytes, with 64 entries to a codebook."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
