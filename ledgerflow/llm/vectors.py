"""Near-duplicate vectors by sorted projection passes.

Every pass gives each vector a code of random projections' signs, first sign
first, and sorts all vectors by it. Vectors at a small angle agree on most signs,
so they tend to lie close together in some pass; each is compared with a fixed
number of neighbours, and the pairs that really are similar are united across
passes. The more vectors there are, the more passes it takes to find a pair. Equal
vectors are one member with a weight, however many there are. Links are then
counted in full inside each united group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import release_memory
from ledgerflow.operators.graph import connected_components

# Chance that a pair just similar enough is found though no third vector connects it.
RECALL = 0.99
NEIGHBOURS = 24
SIGNS = 62


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each key in turn, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
    del held
    release_memory()


def unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``size`` components in double precision at length one, and which rows are such vectors."""
    lengths = column.value_lengths().fill_null(-1).to_numpy()
    good = lengths == size
    rows = np.zeros((len(column), size))
    flat = column.filter(pa.array(good)).flatten()
    rows[good] = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    good &= np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    rows[~good] = 0
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300), good


def sign_codes(rows: np.ndarray, turn: int) -> np.ndarray:
    """The signs of pass ``turn`` as one number, compared from the first sign on."""
    planes = np.random.default_rng(turn).standard_normal((rows.shape[1], SIGNS))
    return ((rows @ planes > 0).astype(np.int64) << np.arange(SIGNS - 1, -1, -1)).sum(axis=1)


def passes_needed(vectors: int, least: float, neighbours: int, recall: float) -> int:
    """Passes after which a lone pair at a cosine of ``least`` has been neighbours with a chance of ``recall``.

    Two vectors differ in each sign with a chance of their angle over pi. What lies
    between their codes grows with the number of vectors, so the passes do as well.
    Codes of the other vectors are taken as evenly spread.
    """
    draws = np.random.default_rng(0)
    differ = draws.random((20_000, SIGNS)) < np.arccos(least) / np.pi
    one = draws.random(differ.shape) < 0.5
    places = 0.5 ** np.arange(1, SIGNS + 1)
    between = np.maximum(np.abs(one @ places - (one ^ differ) @ places) * vectors, 1e-9)
    # The number in between has a Poisson distribution; it must be below ``neighbours``.
    chances = [np.exp(k * np.log(between) - between - lgamma(k + 1)) for k in range(neighbours)]
    met = min(max(float(np.sum(chances, axis=0).mean()), 1 / len(between)), 1 - 1e-9)
    return max(1, int(np.ceil(np.log(1 - recall) / np.log(1 - met))))


def similar_pairs(vectors: DataFrame, least: float, passes: int, neighbours: int) -> DataFrame:
    """Pairs (src, dst) of ``id`` with a cosine of ``least`` or more that are neighbours in some pass."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().fill_null(0).to_numpy()
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows, good = unit_rows(batch.column("vector"), size)
                kept = batch.filter(pa.array(good))
                for turn in range(passes if kept.num_rows else 0):
                    columns = [pa.array(np.full(kept.num_rows, size * passes + turn)), pa.array(sign_codes(rows[good], turn))]
                    yield pa.RecordBatch.from_arrays([*columns, *(kept.column(c) for c in ("id", "vector"))], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Similar neighbours of a partition as (src, dst), and the rows at the ends of its runs, without them."""
        for group, ends in by_turn(batches, neighbours):
            rows, _ = unit_rows(group.column("vector"), len(group.column("vector")[0]))
            ids, src, dst = group.column("id").to_numpy(), [], []
            for step in range(1, min(neighbours, len(ids) - 1) + 1):
                near = np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= least
                src.append(ids[:-step][near])
                dst.append(ids[step:][near])
            pairs = [pa.array(np.concatenate([*x, np.zeros(0, dtype=np.int64)])) for x in (src, dst)]
            empty = [pa.nulls(len(pairs[0]), field.type) for field in ends.schema]
            yield pa.RecordBatch.from_arrays([*pairs, *empty], ["src", "dst", *names])
            if ends.num_rows:
                none = pa.nulls(ends.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, *ends.columns], ["src", "dst", *names])

    names = ["turn", "code", "id", "vector"]
    row = f"turn long, code long, id long, vector {vectors.schema['vector'].dataType.simpleString()}"
    order = ["turn", "code", F.xxhash64("id")]  # the id parts vectors that share a code, however many there are
    ordered = vectors.mapInArrow(code, row).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(compare, f"src long, dst long, {row}"))
    # Neighbours on two sides of a partition's border meet among the ends of that pass.
    ends = found.where("turn is not null").select(*names).repartition("turn").sortWithinPartitions(*order)
    across = ends.mapInArrow(compare, f"src long, dst long, {row}")
    return found.unionByName(across).where("src is not null").select("src", "dst").distinct()


def by_turn(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Runs of one pass, each beginning with the last ``overlap`` rows of the run before it.

    With each run come the rows known by then to be among the first or last
    ``overlap`` of their pass in this partition, every one of them once.
    """
    last: pa.RecordBatch | None = None
    seen = 0
    for batch in batches:
        turn = batch.column("turn").to_numpy()
        cuts = [0, *(np.flatnonzero(turn[1:] != turn[:-1]) + 1).tolist(), len(turn)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            run = batch.slice(a, b - a)
            if last is not None and last.column("turn")[0].as_py() == turn[a]:
                ends = run.slice(0, max(0, overlap - seen))
                run = pa.Table.from_batches([last, run]).combine_chunks().to_batches()[0]
            else:
                if last is not None:
                    yield last.slice(0, 1), last.slice(max(0, last.num_rows - max(0, seen - overlap)))
                ends, seen = run.slice(0, overlap), 0
            seen += b - a
            yield run, ends
            last = run.slice(max(0, run.num_rows - overlap))
    if last is not None:
        yield last.slice(0, 1), last.slice(max(0, last.num_rows - max(0, seen - overlap)))


def count_links(members: DataFrame, least: float) -> DataFrame:
    """For members (component, id, vector, weight) of united groups: ``id`` and the weight of all that are similar, itself included.

    Angles obey the triangle inequality, so members close to the group's centre are
    similar to all others without a comparison. Only the outer ones are compared,
    with each other.
    """
    reach = float(np.arccos(least)) - 1e-7

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, _ = unit_rows(batch.column("vector"), len(batch.column("vector")[0]))
            groups, which = np.unique(batch.column("component").to_numpy(), return_inverse=True)
            n, total = np.zeros(len(groups), dtype=np.int64), np.zeros((len(groups), rows.shape[1]))
            np.add.at(n, which, batch.column("weight").to_numpy())
            np.add.at(total, which, rows)
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(list(total)), pa.array(n)], ["component", "total", "n"])

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size = len(batch.column("vector")[0])
            rows, _ = unit_rows(batch.column("vector"), size)
            centre, _ = unit_rows(batch.column("centre"), size)
            angle = np.arccos(np.clip(np.einsum("ij,ij->i", rows, centre), -1, 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), pa.array(angle)], names)

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "component"):
            vectors = group.column("vector").combine_chunks()
            rows, _ = unit_rows(vectors, len(vectors[0]))
            weight = group.column("weight").to_numpy()
            near = np.concatenate([(rows[i : i + 512] @ rows.T >= least) @ weight for i in range(0, len(rows), 512)])
            columns = [group.column("id").combine_chunks(), pa.array(near + group.column("inner").to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_links"])

    names = ["component", "id", "vector", "weight", "n", "angle"]
    kind = members.schema["vector"].dataType.simpleString()
    parts = members.mapInArrow(sums, "component long, total array<double>, n long")
    cells = parts.select("component", "n", F.posexplode("total").alias("at", "value")).groupBy("component", "at")
    centres = (
        cells.agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
        .groupBy("component")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("cells"), F.max("n").alias("n"))
        .select("component", F.col("cells.value").alias("centre"), "n")
    )
    placed = stored(
        members.join(centres, "component").mapInArrow(angles, f"component long, id long, vector {kind}, weight long, n long, angle double")
    )
    widest = placed.groupBy("component").agg(F.max("angle").alias("widest"))
    sorted_out = placed.join(widest, "component").withColumn("close", F.col("angle") + F.col("widest") <= reach)
    close = sorted_out.where("close").select("id", F.col("n").alias("n_links"))
    inner = sorted_out.groupBy("component").agg(F.sum(F.when(F.col("close"), F.col("weight")).otherwise(0)).alias("inner"))
    far = sorted_out.where("not close").select("component", "id", "vector", "weight").join(inner, "component")
    compared = far.repartition("component").sortWithinPartitions("component").mapInArrow(outer, "id long, n_links long")
    return close.unionByName(compared)


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.9,
    recall: float = RECALL,
    neighbours: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``least`` or more. Null and zero vectors, and those
    with a null or non-finite component, link with nothing; so do vectors of
    different length. ``component_id`` is the smallest id reachable by links, and
    that vector is the one kept. Rows that repeat an id and its vector get the same
    answer. A similar pair that no other vector connects is found with a chance of
    ``recall`` or more, however many vectors there are.
    """
    source = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"))
    keyed = source.select("id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    finite = F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf")))
    usable = keyed.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = usable.distinct().groupBy("a", "b", "vector").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()))
    passes = passes_needed(classes.count(), least, neighbours, recall)
    pairs = stored(similar_pairs(classes, least, passes, neighbours).where("src <> dst"))
    groups = connected_components(pairs).select(F.col("vertex").alias("id"), "component")
    united = stored(classes.join(groups, "id").select("component", "id", "first", "vector", "weight"))
    links = count_links(united, least)
    smallest = united.groupBy("component").agg(F.min("first").alias("smallest"))
    named = united.select("id", "component").join(smallest, "component").join(links, "id").select("id", "smallest", "n_links")
    answers = classes.join(named, "id", "left").select(
        "a", "b", F.coalesce("smallest", "first").alias("component"), (F.coalesce("n_links", "weight") - 1).alias("n_links")
    )
    found = keyed.select("id", F.when(F.col("id").isNotNull(), F.col("a")).alias("a"), "b").join(answers, ["a", "b"], "left")
    return found.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
