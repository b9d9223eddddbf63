"""Approximate nearest neighbours with a hierarchical navigable small-world graph for each shard.

Distinct vectors are dealt to shards by hash. A shard's graph has layers: the lowest
holds all its vectors, each higher one a random sixteenth of the one below. In a layer
every vector is linked to near ones that lie in different directions, and, as it was
linked when the layer held fewer vectors, to some far ones. Links are stored as arrays
of positions with a fixed width, next to the vectors.

A search walks down from the top layer, always to the neighbour nearest to the query,
and then widens in the lowest layer, where it keeps the best vectors seen until none of
them leads to a better one. Every query visits all shards, whose results are merged.

With more vectors a shard grows by their square root, so that linking a vector and
searching all shards take about the same time at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.storage import bound_batches, stored
from ledgerflow.llm.vectors import unit_rows

NEAREST = 5
QUERY_STEP = 50
# Links of a vector: those it chooses when it is added, and all it may have with those that chose it.
CHOSEN = 16
LINKS = 32
# Near vectors that a new one chooses its links from.
CANDIDATES = 64
LAYER_STEP = 16
# Vectors that a search keeps in view, at least and for each square root of the shard's size. More of them
# find more true neighbours and take longer; this many find over 95 % where vectors are spread in all directions.
LEAST_IN_VIEW = 64
IN_VIEW_GROWTH = 1.5
# Vectors in view whose links one step of a search follows.
FOLLOWED = 4
# Rows of a shard for each square root of the table's rows, and the most that a task holds.
SHARD_GROWTH = 35
LARGEST_SHARD = 200_000
BLOCK = 512
SEARCHED_AT_ONCE = 256

INDEX = "shard int, layer int, place int, id long, vector {vector}, links array<int>"


def link_layer(rows: np.ndarray) -> np.ndarray:
    """Links of each vector of a layer: positions, -1 where there are fewer.

    ``rows`` are unit vectors in random order. They are added block by block, and each
    chooses among the nearest of those that are there by then.
    """
    chosen = np.full((len(rows), CHOSEN), -1, dtype=np.int32)
    start = 0
    while start < len(rows):
        # Small blocks first: early vectors choose among few, which gives the far links.
        end = min(len(rows), start + min(BLOCK, max(CHOSEN, start // 2)))
        near = rows[start:end] @ rows[:end].T
        near[np.arange(end - start), np.arange(start, end)] = -np.inf
        width = min(CANDIDATES, end - 1)
        if width:
            some = np.argpartition(-near, width - 1, axis=1)[:, :width]
            order = np.argsort(-np.take_along_axis(near, some, axis=1), axis=1, kind="stable")
            some = np.take_along_axis(some, order, axis=1)
            chosen[start:end] = choose(rows, some, np.take_along_axis(near, some, axis=1))
        start = end
    return add_return_links(rows, chosen)


def choose(rows: np.ndarray, some: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, those that are nearer to it than to any chosen before."""
    vectors = rows[some]
    between = np.einsum("nad,nbd->nab", vectors, vectors)
    # How near each candidate comes to the ones chosen so far.
    closest = np.full(some.shape, -np.inf, dtype=rows.dtype)
    picked = np.full((len(some), CHOSEN), -1, dtype=np.int32)
    count = np.zeros(len(some), dtype=np.int64)
    for c in range(some.shape[1]):
        take = np.flatnonzero((near[:, c] > closest[:, c]) & (count < CHOSEN) & np.isfinite(near[:, c]))
        picked[take, count[take]] = some[take, c]
        count[take] += 1
        closest[take] = np.maximum(closest[take], between[take, c])
    return picked


def add_return_links(rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen links, then as many of the nearest vectors that chose this one as fit."""
    source, place = np.nonzero(chosen >= 0)
    target = chosen[source, place].astype(np.int64)
    a, b = np.concatenate([source, target]), np.concatenate([target, source])
    returned = np.repeat([False, True], len(source))
    nearness = np.concatenate([np.einsum("ij,ij->i", rows[a[i : i + 65_536]], rows[b[i : i + 65_536]]) for i in range(0, len(a), 65_536)] or [np.zeros(0)])
    _, first = np.unique(a * len(rows) + b, return_index=True)  # links that both sides chose
    a, b, returned, nearness = a[first], b[first], returned[first], nearness[first]
    order = np.lexsort((-nearness, returned, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((len(rows), LINKS), -1, dtype=np.int32)
    links[a[rank < LINKS], rank[rank < LINKS]] = b[rank < LINKS]
    return links


def search(rows: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int, in_view: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the nearest vectors found for each query, nearest first, and their cosines; -1 where none is left."""

    def cosines(who: np.ndarray, places: np.ndarray) -> np.ndarray:
        found = np.einsum("nld,nd->nl", rows[places], queries[who])
        return np.where(places >= 0, found, -np.inf)

    everyone = np.arange(len(queries))
    at = np.zeros(len(queries), dtype=np.int64)
    best = queries @ rows[0]
    for links in layers[:0:-1]:
        moving = everyone
        while len(moving):
            places = links[at[moving]]
            found = cosines(moving, places)
            top = found.argmax(axis=1)
            value = found[np.arange(len(moving)), top]
            better = value > best[moving]
            moving = moving[better]
            at[moving], best[moving] = places[better, top[better]], value[better]
    view, value = np.full((len(queries), in_view), -1), np.full((len(queries), in_view), -np.inf, dtype=rows.dtype)
    view[:, 0], value[:, 0] = at, best
    done = view < 0
    seen = np.zeros((len(queries), len(rows) + 1), dtype=bool)
    seen[:, -1] = True  # the place of missing links
    seen[everyone, at] = True
    moving = everyone
    while len(moving):
        # The best few in view that were not followed yet.
        open_ = np.where(done[moving], -np.inf, value[moving])
        next_ = np.argpartition(-open_, FOLLOWED - 1, axis=1)[:, :FOLLOWED]
        live = np.isfinite(np.take_along_axis(open_, next_, axis=1))
        going = live.any(axis=1)
        moving, next_, live = moving[going], next_[going], live[going]
        if not len(moving):
            break
        done[moving[:, None], next_] = True
        places = np.where(live[:, :, None], layers[0][view[moving[:, None], next_]], -1).reshape(len(moving), -1)
        places = np.sort(places, axis=1)
        places[:, 1:][places[:, 1:] == places[:, :-1]] = -1
        places[seen[moving[:, None], places]] = -1
        seen[moving[:, None], places] = True
        all_places = np.concatenate([view[moving], places], axis=1)
        all_values = np.concatenate([value[moving], cosines(moving, places)], axis=1)
        all_done = np.concatenate([done[moving], places < 0], axis=1)
        kept = np.argpartition(-all_values, in_view - 1, axis=1)[:, :in_view]
        view[moving], value[moving], done[moving] = (np.take_along_axis(x, kept, axis=1) for x in (all_places, all_values, all_done))
    order = np.argsort(-value, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(view, order, axis=1), np.take_along_axis(value, order, axis=1)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where the shard changes."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size at length one, in single precision: exact cosines follow for the few that are found."""
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return unit_rows(column, len(column[0]))[0].astype(np.float32)


def build_index(vectors: DataFrame) -> DataFrame:
    """The graph of every shard, one row for each vector and layer, from vectors (shard, id, vector).

    A shard is held by one task. Its rows are ordered by hash, so building it again gives
    the same graph.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def layers(table: pa.Table) -> Iterator[pa.RecordBatch]:
            rows, size, layer = _unit(table.column("vector")), table.num_rows, 0
            while layer == 0 or size > 1:
                for start, links in _pieces(link_layer(rows[:size])):
                    part = table.slice(start, len(links)).combine_chunks()
                    same = [pa.array(np.full(len(links), x, dtype=np.int32)) for x in (part.column("shard")[0].as_py(), layer)]
                    place = pa.array(np.arange(start, start + len(links), dtype=np.int32))
                    flat = pa.ListArray.from_arrays(np.arange(0, links.size + 1, LINKS, dtype=np.int32), links.ravel())
                    vector = pa.concat_arrays(part.column("vector").chunks)
                    if layer:
                        vector = pa.nulls(len(links), vector.type)
                    yield pa.RecordBatch.from_arrays([*same, place, pa.concat_arrays(part.column("id").chunks), vector, flat], names)
                size, layer = size // LAYER_STEP, layer + 1

        held: list[pa.RecordBatch] = []
        for batch in _by_shard(batches):
            if held and held[0].column("shard")[0] != batch.column("shard")[0]:
                yield from layers(pa.Table.from_batches(held))
                held = []
            held.append(batch)
        if held:
            yield from layers(pa.Table.from_batches(held))

    names = ["shard", "layer", "place", "id", "vector", "links"]
    kind = vectors.schema["vector"].dataType.simpleString()
    order = ["shard", F.xxhash64("id")]
    return vectors.repartition("shard").sortWithinPartitions(*order).mapInArrow(build, INDEX.format(vector=kind))


def _pieces(links: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(links), 10_000):
        yield start, links[start : start + 10_000]


def search_index(index: DataFrame, queries: DataFrame, count: int, in_view: int | None = None) -> DataFrame:
    """The ``count`` nearest vectors that each shard finds for its queries (shard, id, vector): query, id, score.

    A task holds one shard's graph and streams the queries past it. ``in_view`` sets how
    widely it searches; by default that follows from the shard's size.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        graph = None
        for batch in _by_shard(batches):
            is_query = batch.column("layer").to_numpy() < 0
            border = int(np.argmax(is_query)) if is_query.any() else len(is_query)
            if border:
                if graph is not None or (held and held[0].column("shard")[0] != batch.column("shard")[0]):
                    held, graph = [], None
                held.append(batch.slice(0, border))
            if border == len(is_query):
                continue
            if graph is None:
                table, held = pa.Table.from_batches(held), []
                layer = table.column("layer").to_numpy()
                links = pa.concat_arrays(table.column("links").chunks).flatten().to_numpy().reshape(-1, LINKS)
                lowest = table.filter(pa.array(layer == 0)).combine_chunks()
                vector = pa.concat_arrays(lowest.column("vector").chunks)
                graph = lowest.column("id").to_numpy(), vector, _unit(vector), [links[layer == i] for i in range(layer.max() + 1)]
            ids, vector, rows, layers = graph
            width = in_view or max(LEAST_IN_VIEW, int(IN_VIEW_GROWTH * len(rows) ** 0.5))
            asked = batch.slice(border)
            for start in range(0, asked.num_rows, SEARCHED_AT_ONCE):
                some = asked.slice(start, SEARCHED_AT_ONCE)
                places, _ = search(rows, layers, _unit(some.column("vector")), count, width)
                who, rank = np.nonzero(places >= 0)
                found = places[who, rank]
                columns = [some.column("id").take(pa.array(who)), pa.array(ids[found])]
                score = exact_cosines(some.column("vector").take(pa.array(who)), vector.take(pa.array(found)))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], ["query", "id", "score"])

    asked = queries.select(
        "shard", F.lit(-1).alias("layer"), F.lit(0).alias("place"), "id", "vector", F.lit(None).cast("array<int>").alias("links")
    )
    rows = index.unionByName(asked)
    # Layers from the lowest up, then the queries.
    order = ["shard", F.col("layer") < 0, "layer", "place"]
    return rows.repartition("shard").sortWithinPartitions(*order).mapInArrow(find, "query long, id long, score double")


def exact_cosines(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Cosines of the vectors of two columns, pair by pair, in double precision."""
    x, y = (v.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(v), -1) for v in (a, b))
    if not x.size:
        return np.zeros(0)
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))  # squares of very large or small values fit
    return np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = NEAREST,
    in_view: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each row of ``queries`` the ``count`` nearest ones of ``vectors`` found: query_id, rank, vec_id, score.

    Both have the same two columns. Nearness is the cosine; of equally near vectors the one
    with the smaller id comes first. A query does not find its own id, and gets fewer rows
    where there are fewer others. Null and zero vectors and those with a null or non-finite
    component take no part, nor do null ids; vectors of different length never meet. Rows
    that repeat an id and its vector count once. Other columns do not matter, and empty
    tables give an empty result.
    """
    spark = vectors.sparkSession
    bound_batches(spark)

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(frame[id_col].cast("long").alias("id"), frame[vector_col].alias("vector"))
        finite = F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    # Equal vectors are one place in a graph, with the few smallest ids that any query can need.
    by_id = Window.partitionBy("vector").orderBy("id")
    members = usable(vectors).withColumn("_rank", F.row_number().over(by_id)).where(F.col("_rank") <= count + 1)
    places = stored(members.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    places = stored(places.withColumn("id", F.monotonically_increasing_id()).withColumn("size", F.size("vector")))

    # Shards of each vector length, numbered on from one length to the next.
    first, shards = 0, []
    for r in places.groupBy("size").count().orderBy("size").collect():
        rows = min(LARGEST_SHARD, int(SHARD_GROWTH * r["count"] ** 0.5) + 1)
        shards.append((r["size"], first, -(-r["count"] // rows)))
        first += shards[-1][2]
    dealt = F.broadcast(spark.createDataFrame(shards, "size int, first int, shards int"))  # a row for each length
    shard = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards"))).cast("int")
    index = stored(build_index(places.join(dealt, "size").select(shard.alias("shard"), "id", "vector")))

    asked = usable(queries)
    distinct = stored(asked.select("vector").distinct().withColumn("id", F.monotonically_increasing_id()).withColumn("size", F.size("vector")))
    everywhere = F.explode(F.sequence("first", F.col("first") + F.col("shards") - 1)).alias("shard")
    found = search_index(index, distinct.join(dealt, "size").select(everywhere, "id", "vector"), count + 1, in_view)

    # The best places of all shards, then the best ids in them; one more than asked for, as a query may find itself.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= count + 1)
    ids = merged.join(places.select("id", "ids"), "id").select("query", F.explode("ids").alias("vec_id"), "score")
    listed = ids.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("all"))
    answers = distinct.join(stored(listed), distinct["id"] == F.col("query")).select("vector", F.slice("all", 1, count + 1).alias("all"))
    mine = asked.join(answers, "vector").select(
        F.col("id").alias("query_id"), F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("id")), 1, count).alias("all")
    )
    return mine.select("query_id", F.posexplode("all").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.far")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
