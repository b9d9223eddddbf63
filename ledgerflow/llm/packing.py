"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; the pieces are dealt at random to
groups of a bounded size, and each group is packed on its own. A best-fit start
is improved by local search: documents move or change places (one for one, two
for one) between underfull sequences whenever that raises the sum of squared
fills, until the emptiest sequences have none left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import encoded, vocabulary_path
from ledgerflow.llm.storage import bound_batches, stored

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Pieces packed together; a group leaves about one sequence that is not full.
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, into the fullest bin with room."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # bit r of rooms: some bin has room for exactly r more tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i] = b
        room -= size
        with_room[room].append(b)
        rooms |= 1 << room
    return bins


def exchanges(lengths: np.ndarray, own: list[int]) -> dict[int, tuple[int, ...]]:
    """Every length that one or two items of a bin make up, with items that do; single items come first."""
    alike: dict[int, list[int]] = {}
    for i in own:
        alike.setdefault(int(lengths[i]), []).append(i)
    found: dict[int, tuple[int, ...]] = {size: (items[0],) for size, items in alike.items()}
    for i, j in combinations([i for items in alike.values() for i in items[:2]], 2):
        found.setdefault(int(lengths[i] + lengths[j]), (i, j))
    return found


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by exchanges that raise the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    stuck: set[int] = set()
    while np.count_nonzero(fill) > fewest:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
        sources = [b for b in open_bins[np.argsort(fill[open_bins], kind="stable")].tolist() if b not in stuck]
        if not sources:
            break
        source = sources[0]
        others = np.flatnonzero((fill[bins] < capacity) & (bins != source))
        moved = False
        own = np.flatnonzero(bins == source).tolist()
        for size, taken in exchanges(lengths, own).items():
            room = capacity - fill
            targets = np.flatnonzero((room >= size) & (fill >= fill[source]) & (fill > 0) & (np.arange(len(fill)) != source))
            if len(targets):  # a plain move, into the fullest bin with room
                to = int(targets[np.argmax(fill[targets])])
                back = None
            else:
                gain = size - lengths[others]
                # The fuller bin must gain, or the sum of squares would not rise.
                good = (gain > 0) & (gain <= room[bins[others]]) & (fill[bins[others]] + gain > fill[source])
                if not good.any():
                    continue
                back = int(others[good][np.argmax(gain[good])])
                to = int(bins[back])
            gained = size - (int(lengths[back]) if back is not None else 0)
            bins[list(taken)] = to
            if back is not None:
                bins[back] = source
            fill[to] += gained
            fill[source] -= gained
            moved = True
            break
        if moved:
            stuck.discard(source)
        else:
            stuck.add(source)
    return bins


def token_pieces(docs: DataFrame, path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document's ids, the end mark included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch, found in encoded(batches, path):
            row, piece, length, crc = [], [], [], []
            for i, ids in enumerate(found):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            start = np.array(piece, dtype=np.int64) * capacity
            columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    bound_batches(docs.sparkSession)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    path: str,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Null and empty texts are a single end mark. Repeated rows are packed as often
    as they occur. An empty table gives an empty result. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, path, capacity, id_col, text_col))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        total = np.cumsum(lengths[order]) - lengths[order]
        opens = np.concatenate(([True], np.diff(bins[order]) != 0))
        offset = np.empty(len(bins), dtype=np.int64)
        offset[order] = total - np.maximum.accumulate(np.where(opens, total, 0))
        sequence = (table.column("_group")[0].as_py() << 32) + bins
        return table.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    # The row's place in the written table deals it out: the same again when a task is repeated.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("_group").applyInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path())
