"""Exact join of documents whose word n-grams overlap, by Jaccard similarity.

Jaccard distance is a metric, so documents near each other lie at nearly the same
distance from any third one. Unrelated documents all lie at distance one, though,
and no pivot tells them apart. The join therefore works on two levels:

1. Blocks. The universe of n-grams is cut into a few more parts than two linked
   sets can differ in, so linked sets agree on several parts in full. Sets that
   agree on as many share a block; everything else is too far away to link. One
   passage in common is seldom enough, so blocks stay small however many there are.
2. Regions. In a block, pivots create Voronoi regions. A document within twice the
   linking distance of the border joins the neighbouring region too (the triangle
   inequality allows no more), and regions are split again until they are small
   and joined exactly.

Equal sets are one member, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.storage import bound_batches, stored
from ledgerflow.llm.words import mix, release_memory, slices, window_hashes, window_starts, words_of
from ledgerflow.operators.graph import connected_components

# Ratio between the bounds of neighbouring size classes.
CLASS_RATIO = 1.3
# A part that more sets than this agree on is common: its sets are not paired up.
FEW_SETS = 16
# Regions up to this many sets are joined directly; larger ones are split around so many pivots.
REGION_SETS = 128
PIVOTS = 8
# N-grams compared in one step; bounds the memory of a comparison, not its reach.
GRAMS_AT_ONCE = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and the bounds of each text's share.

    A text with fewer words than an n-gram has one: its whole sequence.
    """
    found = words_of(column, lower_ascii=True)
    counts = found.counts
    starts = window_starts(found, words)
    owner, grams = [found.owner()[starts]], [window_hashes(found.hashes, words)[starts]]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            owner.append(short)
            grams.append(mix(window_hashes(found.hashes, n)[found.first[short]] + np.uint64(n)))
    text, gram = np.concatenate(owner), np.concatenate(grams)
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return gram[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class SizeClasses:
    """Classes of set sizes, and the number of parts that sets of a class are cut into."""

    def __init__(self, percent: int, largest: int):
        low = [1]
        while low[-1] <= largest:
            low.append(max(low[-1] + 1, int(low[-1] * CLASS_RATIO)))
        self.low = np.array(low)
        top = self.low[1:] - 1
        # Linked sets, the smaller of size n, differ in (100 - percent) / percent * n elements at most.
        differ = top * (100 - percent) // percent
        self.spare = differ // 5 + (differ > 0)
        self.parts = differ + 1 + self.spare
        # Of the spare parts, so many are left out by each set; linked sets agree on more than ``agree`` of the others.
        self.small = (2 * self.spare + 1) // 3
        self.agree = self.spare - self.small

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, side="right") - 1


def part_signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the parts of each set: (index of the set, signature).

    Linked sets have ``spare + 1`` equal parts or more. Each set leaves out its
    ``small`` smallest parts, which say little. Equal parts come in the same order in
    both, so more than ``agree`` equal ones are left. The lowest byte of a signature is
    the size class.
    """
    sizes = np.diff(bounds)
    if not len(grams):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    classes = SizeClasses(percent, int(sizes.max()))
    least = -(-sizes * percent // 100)
    own, lowest = classes.of(np.maximum(sizes, 1)), classes.of(np.maximum(least, 1))
    out_set, out_signature = [], []
    for step in range(int((own - lowest).max()) + 1):
        sets = np.flatnonzero((sizes > 0) & (own - step >= lowest))
        size_class = own[sets] - step
        parts = classes.parts[size_class]
        offset = np.cumsum(parts) - parts
        length = sizes[sets]
        inner = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        gram = grams[np.repeat(bounds[sets], length) + inner]
        high = (mix(gram + np.uint64(7)) >> np.uint64(32)).astype(np.int64)
        cell = np.repeat(offset, length) + ((high * np.repeat(parts, length)) >> 32)
        order = np.argsort(cell, kind="stable")
        count = np.bincount(cell, minlength=int(parts.sum()))
        total = _sums(mix(gram[order]), np.concatenate(([0], np.cumsum(count))))
        owner = np.repeat(np.arange(len(sets)), parts)
        rank = np.empty(len(owner), dtype=np.int64)
        rank[np.lexsort((total, count, owner))] = np.arange(len(owner)) - np.repeat(offset, parts)
        kept = rank >= np.repeat(classes.small[size_class], parts)
        which = (np.arange(len(owner)) - np.repeat(offset, parts)).astype(np.uint64)
        place = np.repeat(size_class, parts).astype(np.uint64) * np.uint64(1 << 40) + which
        out_set.append(sets[owner[kept]])
        signature = mix(total[kept] ^ mix(place[kept])) & ~np.uint64(255)
        out_signature.append(signature | np.repeat(size_class, parts)[kept].astype(np.uint64))
    return np.concatenate(out_set), np.concatenate(out_signature)


def sharing_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Which sets agree on a part, from rows (part, node) sorted by both: (src, dst, part, spare).

    The sets of a part are paired up where they are few. Of a common part, each set makes
    a row without ``dst``. Linked sets make more than ``spare`` rows as a pair, or agree on
    more than ``spare`` common parts.
    """
    agree = SizeClasses(percent, 1 << 40).agree
    held, told = np.zeros((2, 0), dtype=np.int64), 0  # the last part's rows, and how many of them are told already

    def found(rows: np.ndarray, told: int) -> pa.RecordBatch:
        part, node = rows
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        size = np.diff(np.append(first, len(part)))
        common = np.repeat(size > FEW_SETS, size)
        one = [np.flatnonzero(common[told:]) + told]
        two = []
        for step in range(1, min(FEW_SETS, len(part))):
            near = np.flatnonzero((part[step:] == part[:-step]) & ~common[step:])
            one.append(near)
            two.append(near + step)
        pairs = np.concatenate(two) if two else np.zeros(0, dtype=np.int64)
        one, alone = np.concatenate(one), len(one[0])
        without = np.arange(len(one)) < alone
        least = agree[part[one] & 255]
        columns = [
            pa.array(node[one]),
            pa.array(np.concatenate((np.zeros(alone, dtype=np.int64), node[pairs])), mask=without),
            pa.array(part[one], mask=~without),
            pa.array(np.where(without, least - least // 2, least // 2)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["src", "dst", "part", "spare"])

    for batch in batches:
        rows = np.concatenate((held, np.stack([batch.column(c).to_numpy() for c in ("part", "node")])), axis=1)
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        rows = rows[:, new]
        if not rows.shape[1]:
            continue
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if rows.shape[1] - last > FEW_SETS:  # common for certain, so its rows need not wait for the rest
            yield found(rows, told)
            held, told = rows[:, -FEW_SETS - 1 :], FEW_SETS + 1
        else:
            if last:
                yield found(rows[:, :last], told)
            held, told = rows[:, last:], 0
    if held.shape[1] > told:
        yield found(held, told)


class Region:
    """Sets of one block, with the steps of the metric join."""

    def __init__(self, grams: np.ndarray, bounds: np.ndarray, percent: int):
        self.sizes, self.percent = np.diff(bounds), percent
        # N-grams found once in the block are in no intersection; only the others are numbered and held.
        ordered = np.sort(grams)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        del ordered
        universe = again[np.concatenate(([True], again[1:] != again[:-1]))] if len(again) else again
        held, count = [np.zeros(0, dtype=np.int32)], np.zeros(len(self.sizes) + 1, dtype=np.int64)
        for a in range(0, len(grams) if len(universe) else 0, GRAMS_AT_ONCE):
            part = grams[a : a + GRAMS_AT_ONCE]
            place = np.minimum(np.searchsorted(universe, part), len(universe) - 1).astype(np.int32)
            known = universe[place] == part
            held.append(place[known])
            owner = np.searchsorted(bounds, a + np.flatnonzero(known), side="right")
            count += np.bincount(owner, minlength=len(count))
        self.ids, self.bounds = np.concatenate(held), np.cumsum(count)
        self.mark = np.zeros(len(universe), dtype=bool)
        self.reach = 1 - percent / 100 + 1e-9
        self.parent = np.arange(len(self.sizes))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def shared(self, one: int, members: np.ndarray) -> np.ndarray:
        """Number of elements that each member has in common with set ``one``."""
        own = self.ids[self.bounds[one] : self.bounds[one + 1]]
        self.mark[own] = True
        out = np.empty(len(members), dtype=np.int64)
        length = self.bounds[members + 1] - self.bounds[members]
        ends = np.cumsum(length)
        at = 0
        while at < len(members):
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + GRAMS_AT_ONCE, side="right")))
            last = ends[at:to] - done
            first = last - length[at:to]
            inner = np.arange(int(last[-1])) + np.repeat(self.bounds[members[at:to]] - first, length[at:to])
            total = np.zeros(len(inner) + 1, dtype=np.int32)
            np.cumsum(self.mark[self.ids[inner]], out=total[1:])
            out[at:to] = total[last] - total[first]
            at = to
        self.mark[own] = False
        return out

    def distance(self, one: int, members: np.ndarray) -> np.ndarray:
        shared = self.shared(one, members)
        return 1 - shared / (self.sizes[members] + self.sizes[one] - shared)

    def join(self, members: np.ndarray) -> None:
        """Link the members of a region, splitting it around pivots while that makes it smaller."""
        work = [members]
        while work:
            region = work.pop()
            if len(region) > REGION_SETS:
                pivots = region[np.linspace(0, len(region) - 1, PIVOTS).astype(int)]
                away = np.stack([self.distance(int(p), region) for p in pivots])
                inside = away - away.min(axis=0) <= 2 * self.reach
                parts = {part.tobytes(): region[part] for part in inside if part.any()}
                if all(len(part) <= 0.7 * len(region) for part in parts.values()):
                    work += parts.values()
                    continue
            self.direct(region)

    def direct(self, region: np.ndarray) -> None:
        """Grow each component from one member; linked members leave the rest that is still searched."""
        pivot = self.distance(int(region[0]), region)
        order = np.argsort(pivot, kind="stable")
        rest, away = region[order], pivot[order]
        while len(rest):
            queue = [(int(rest[0]), float(away[0]))]
            rest, away = rest[1:], away[1:]
            while queue and len(rest):
                one, at = queue.pop()
                a, b = np.searchsorted(away, (at - self.reach, at + self.reach + 1e-9))
                if a == b:
                    continue
                near = rest[a:b]
                shared = self.shared(one, near)
                linked = 100 * shared >= self.percent * (self.sizes[near] + self.sizes[one] - shared)
                if linked.any():
                    for other, d in zip(near[linked].tolist(), away[a:b][linked].tolist(), strict=True):
                        self.parent[self.root(other)] = self.root(one)
                        queue.append((other, d))
                    stays = np.ones(len(rest), dtype=bool)
                    stays[a:b] = ~linked
                    rest, away = rest[stays], away[stays]


def sets_by_block(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys (row, first, named), n-grams and bounds of the sets of each block in turn, from batches sorted by block.

    Texts are let go slice by slice; of a large block only the hashes are held.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    block = None

    def gathered() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, sizes = (np.concatenate([part[k] for part in held]) for k in (0, 2))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        grams, at = np.empty(bounds[-1], dtype=np.uint64), 0
        held.reverse()
        while held:  # each part is let go once it is copied
            part = held.pop()[1]
            grams[at : at + len(part)] = part
            at += len(part)
        return keys, grams, bounds

    for batch in slices(batches, "text"):
        grams, bounds = shingle_sets(batch.column("text"), words)
        keys = np.stack([batch.column(c).to_numpy() for c in ("row", "first", "named")], axis=1)
        blocks = batch.column("block").to_numpy().copy()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and blocks[a] != block:
                yield gathered()
            block = blocks[a]
            held.append((keys[a:b], grams[bounds[a] : bounds[b]].copy(), np.diff(bounds[a : b + 1])))
    if held:
        yield gathered()
    release_memory()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, written once, with a key ``_row`` that no two rows share, whatever their ids are."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def agreeing_sets(source: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (src, dst) of sets that connect all linked ones, and few others; a set is named by a hash of its n-grams."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = shingle_sets(batch.column("text"), words)
            owner, signature = part_signatures(grams, bounds, percent)
            node = _sums(mix(grams + np.uint64(1)), bounds)[owner]
            _, one = np.unique(signature ^ mix(node), return_index=True)  # copies in this slice count once
            columns = [pa.array(x[one].view(np.int64)) for x in (signature, node)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "node"])

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours in the sorted list of each common part's sets: enough to connect them all."""
        last = np.zeros((2, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((last, np.stack([batch.column(c).to_numpy() for c in ("part", "node")])), axis=1)
            link = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
            pairs = np.unique(np.stack((rows[1, :-1][link], rows[1, 1:][link])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])
            last = rows[:, -1:]

    signatures = source.mapInArrow(parts, "part long, node long")
    sharing = stored(
        signatures.repartition("part").sortWithinPartitions("part", "node").mapInArrow(
            lambda batches: sharing_sets(batches, percent), "src long, dst long, part long, spare long"
        )
    )
    agreeing = sharing.where("dst IS NOT NULL").groupBy("src", "dst", "spare").count().where("count > spare").select("src", "dst")
    # Linked sets that agree on common parts still do when each set leaves out its first ``spare`` ones.
    place = F.row_number().over(Window.partitionBy("src", "spare").orderBy("part"))
    common = sharing.where("dst IS NULL").withColumn("place", place).where("place > spare").select("part", F.col("src").alias("node"))
    chained = common.repartition("part").sortWithinPartitions("part", "node").mapInArrow(chains, "src long, dst long")
    return agreeing.unionByName(chained).distinct()


def components(source: DataFrame, words: int, percent: int) -> DataFrame:
    """For rows (row, doc_id, text) with a ``row`` of their own: ``row``, ``doc_id``, ``n_shingles``, ``component`` and ``component_id``.

    ``component`` is the same for rows that links connect; ``component_id`` is the
    smallest id among them, null if none has one.
    """
    bound_batches(source.sparkSession)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = shingle_sets(batch.column("text"), words)
            a, b = (_sums(mix(grams + np.uint64(salt)), bounds).view(np.int64) for salt in (1, 2))
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(a), pa.array(b)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "a", "b"])

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, grams, bounds in sets_by_block(batches, words):
            region = Region(grams, bounds, percent)
            del grams
            region.join(np.arange(len(keys)))
            root = np.array([region.root(i) for i in range(len(keys))])
            smallest, named = np.full(len(root), np.iinfo(np.int64).max), np.zeros(len(root), dtype=np.int64)
            np.minimum.at(smallest, root, keys[:, 1])
            np.maximum.at(named, root, keys[:, 2])
            ids = pa.array(smallest[root], mask=named[root] == 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[root, 0]), ids], ["row", "component", "component_id"])

    members = stored(source.mapInArrow(sets, "row long, doc_id long, n_shingles long, a long, b long"))
    classes = members.where("n_shingles > 0").groupBy("a", "b").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"))
    pairs = stored(agreeing_sets(source, words, percent))  # read more than once below
    blocks = connected_components(pairs).select(F.col("vertex").alias("a"), F.col("component").alias("block"))
    chosen = classes.join(blocks, "a").select(
        "row",
        "block",
        F.coalesce("first", F.lit((1 << 63) - 1)).alias("first"),
        F.col("first").isNotNull().cast("long").alias("named"),
    )
    near = (
        chosen.join(source, "row")
        .select("block", "row", "first", "named", "text")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(regions, "row long, component long, component_id long")
    )
    found = classes.join(near, "row", "left").select(
        "a",
        "b",
        F.coalesce("component", "row").alias("component"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("component_id")).alias("component_id"),
    )
    wordless = F.col("n_shingles") == 0
    return members.join(found, ["a", "b"], "left").select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(wordless, F.col("row")).otherwise(F.col("component")).alias("component"),
        F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word n-grams share ``percent``
    hundredths of their union; ``component_id`` is the smallest id reachable by
    links. Documents without words have no n-grams and link with nothing. Rows with
    a null id link like others but never name a component.
    """
    rows = numbered(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")))
    return components(rows.withColumnRenamed("_row", "row"), words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-copies, columns unchanged: of each component one row stays, of those with the smallest id."""
    rows = numbered(docs)
    source = rows.select(F.col("_row").alias("row"), rows[id_col].cast("long").alias("doc_id"), rows[text_col].alias("text"))
    groups = stored(components(source, words, percent))
    first = F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("row")))
    kept = groups.groupBy("component").agg(first.alias("row"))
    copies = groups.join(kept, "row", "left_anti").select(F.col("row").alias("_row"))
    return rows.join(copies, "_row", "left_anti").drop("_row")


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
