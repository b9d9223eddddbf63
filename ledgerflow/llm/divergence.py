"""How much the vocabulary of each source differs from the others of its language.

Every source gives each term of its language a smoothed share of its text, in parts of
a thousand million. Two sources are as far apart as the sum, over all terms, of their
shares' squared difference over their sum. That value depends on the two counts of a
term alone, so the terms are kept as bit sets, one for each source and count: an AND of
two sets and a count of its bits tell how many terms have this pair of counts. Terms
that a source lacks are the complement of its sets.

The bit sets come in blocks of 64 terms of about the same frequency. Few counts occur
in a block, and blocks are compared independently in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.storage import bound_batches, stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE = 1_000_000_000
# Terms that are numbered together, in the order of their frequency.
TERMS_PER_BUCKET = 8_192
# Bytes of text whose terms a worker counts together.
COUNTED_BYTES = 12_000_000

# Bytes of UTF-8 as letters in lower case, or blanks: only letters A to Z and characters beyond ASCII form terms.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

COUNTS = "lang string, term string, sources array<string>, n array<long>, total long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by source, and its documents, a row for each term and language of some texts.

    The null term stands for the sources themselves, whether they have terms or not.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.column("text").nbytes for b in held) >= COUNTED_BYTES:
            yield _count(pa.Table.from_batches(held))
            held = []
    if any(b.num_rows for b in held):
        yield _count(pa.Table.from_batches(held))


def _count(table: pa.Table) -> pa.RecordBatch:
    split = [text.as_buffer().to_pybytes().translate(_LETTERS).split() for text in table.column("text")]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    coded = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    del split
    names = [table.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source")]
    lang, source = (x.indices.to_numpy().astype(np.int64) for x in names)
    # Number 0 is the null term, once in each document.
    words, sources = len(coded.dictionary) + 1, len(names[1].dictionary)
    document = np.concatenate([np.arange(len(sizes)), np.repeat(np.arange(len(sizes)), sizes)])
    word = np.concatenate([np.zeros(len(sizes), dtype=np.int64), coded.indices.to_numpy().astype(np.int64) + 1])
    each, times = np.unique(document * words + word, return_counts=True)
    document, word = each // words, each % words
    cells, cell = np.unique((lang[document] * words + word) * sources + source[document], return_inverse=True)
    n, docs = np.bincount(cell, weights=times).astype(np.int64), np.bincount(cell)
    rows, first = np.unique(cells // sources, return_index=True)
    ends = pa.array([*first, len(cells)], pa.int32())
    terms = pa.concat_arrays([pa.nulls(1, pa.binary()), coded.dictionary]).take(pa.array(rows % words))
    columns = [
        names[0].dictionary.take(pa.array(rows // words)),
        terms.cast(pa.string()),
        pa.ListArray.from_arrays(ends, names[1].dictionary.take(pa.array(cells % sources))),
        pa.ListArray.from_arrays(ends, pa.array(n)),
        pa.array(np.add.reduceat(n, first)),
        pa.array(np.add.reduceat(docs, first)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "sources", "n", "total", "docs"])


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def add_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of gaps for each pair of sources, from bit sets sorted by language and block.

    Rows: lang, block, size (terms in the block), source, share, and bits, the terms that
    have this share. A row without bits holds the share of all terms the source lacks.
    """

    def sums(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("source")
        names, first = np.unique(np.asarray(rows.column("source").to_pylist(), dtype=object), return_index=True)
        bits = rows.column("bits").fill_null(0).to_numpy().view(np.uint64)
        absent = np.asarray(rows.column("bits").is_null())
        present = np.bitwise_or.reduceat(bits, first)
        everything = np.uint64(2 ** rows.column("size")[0].as_py() - 1)
        bits = np.where(absent, everything & ~np.repeat(present, np.diff([*first, len(bits)])), bits)
        shares = rows.column("share").to_numpy()
        total = np.zeros((len(names), len(names)), dtype=np.int64)
        for i, (a, b) in enumerate(zip(first, [*first[1:], len(bits)], strict=True)):
            # All pairs of sets of this source and any other, a cell of counts each.
            cells = np.bitwise_count(bits[a:b, None] & bits[None, :]).astype(np.int64)
            total[i] = np.add.reduceat((cells * gap(shares[a:b, None], shares[None, :])).sum(axis=0), first)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.array([rows.column("lang")[0].as_py()] * len(one), pa.string())
        pairs = [pa.array(names[one], pa.string()), pa.array(names[other], pa.string()), pa.array(total[one, other])]
        return pa.RecordBatch.from_arrays([lang, *pairs], ["lang", "source", "item", "value"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = list(zip(batch.column("lang").to_pylist(), batch.column("block").to_pylist(), strict=True))
        start = 0
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at] != keys[start]:
                if held and (held[0].column("lang")[0].as_py(), held[0].column("block")[0].as_py()) != keys[start]:
                    yield sums(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, at - start))
                start = at
    if held:
        yield sums(pa.Table.from_batches(held))


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term with ``count`` occurrences among ``total`` and ``terms`` kept terms.

    The division by hand, a few digits at a time, stays within 64 bits.
    """
    whole, first, rest = f"({total} + 2 * terms)", 100_000, SHARE // 100_000
    scaled = f"(({count} + 2) * {first}L)"
    return F.expr(f"1 + {scaled} div {whole} * {rest}L + {scaled} % {whole} * {rest}L div {whole}")


def source_divergence(
    documents: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has a row for every other
    source of the language. Part ``term`` has the ``top_terms`` terms that the source uses
    more than its language does, by the gap between the two shares. Only terms in
    ``least_documents`` documents of the language count. Null texts, languages and sources
    read as empty ones; a source without terms is compared like any other. Ties go to the
    smaller item. Rows that repeat count again, other columns do not matter, and an empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(
        *(F.coalesce(documents[c].cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source")))
    )
    # Texts of one source together: a worker then meets a term of it once, not in every slice. Large sources
    # are spread over tasks by the texts' hash.
    grouped = texts.repartitionByRange("lang", "source", F.xxhash64("text"))
    counts = stored(grouped.mapInArrow(count_terms, COUNTS))
    # Terms of each language, and what it and its sources hold of them.
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("total").alias("in_lang"), F.sum("docs").alias("docs"))
    terms = stored(terms.where(F.col("docs") >= least_documents).drop("docs"))
    cells = counts.join(terms, ["lang", "term"]).select("lang", "term", "in_lang", F.inline(F.arrays_zip("sources", "n")).alias("source", "n"))
    kept = stored(cells.groupBy("lang", "source", "term", "in_lang").agg(F.sum("n").alias("n")))
    # Stored, so that Spark knows how small it is and does not gather all terms of a language to join it.
    langs = stored(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total")))
    found = counts.where("term is null").select("lang", F.explode("sources").alias("source")).distinct()
    groups = found.join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left"
    )
    groups = stored(groups.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]))

    # A term's place: frequent terms first within buckets of a bounded size, 64 to a block.
    bucket = F.expr(f"cast(pmod(xxhash64(term), 1 + terms div {TERMS_PER_BUCKET}) as long)")
    order = Window.partitionBy("lang", "bucket").orderBy(F.desc("in_lang"), "term")
    placed = terms.join(langs.select("lang", "terms"), "lang").withColumn("bucket", bucket).withColumn("at", F.row_number().over(order) - 1)
    placed = stored(placed.select("lang", "term", F.expr(f"bucket * {TERMS_PER_BUCKET}L + at div 64").alias("block"), F.expr("at % 64").cast("int").alias("bit")))
    blocks = placed.groupBy("lang", "block").agg(F.count("*").cast("int").alias("size"))
    sets = kept.drop("in_lang").join(placed, ["lang", "term"]).groupBy("lang", "block", "source", "n").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    sets = sets.unionByName(blocks.join(groups, "lang").select("lang", "block", "source", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("bits")))
    sized = sets.join(groups, ["lang", "source"]).join(blocks, ["lang", "block"])
    rows = sized.select("lang", "block", "size", "source", _share("n", "total").alias("share"), "bits")
    sums = rows.repartition("lang", "block").sortWithinPartitions("lang", "block").mapInArrow(
        add_up_pairs, "lang string, source string, item string, value long"
    )
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    marked = kept.join(groups, ["lang", "source"]).where("n > 0").select(
        "lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("in_lang", "lang_total").alias("q")
    )
    marked = marked.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        pairs.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair")),
        marked.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, language by language, and the terms that mark each."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
